"""Models that impute missing capacities and layouts in the setups feed.

Every fifth room record is flagged as ``held_out``: it is scored but excluded from training, so
the output can also be used to evaluate a model on unseen rooms.
"""

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    exp,
    floor,
    isnotnull,
    lit,
    log,
    median,
    regexp_extract_all,
    xxhash64,
)

from roomloom.functions.casts import positive_or_null
from roomloom.functions.text import normalize_ascii_letters, ascii_lower
from roomloom.operators.relational import join_lookup
from roomloom.plans.catalog.deliveries import read_current_rooms, read_room_setups
from roomloom.plans.feeds.layout import RUN_ROOM_KEY
from roomloom.plans.planning.capacity import read_measured_rooms
from roomloom.sources.plain_tables import save_table
from roomloom.sources.workspace import materialize, resolve_output_folder

_HOLDOUT_MODULUS = 5
_NUM_HASH_FEATURES = 1 << 10
# Ratios are binned on a log scale; each bin is about 8% wide.
_BINS_PER_UNIT = 12


def _is_holdout() -> Column:
    return (col("record_id") % _HOLDOUT_MODULUS == 0).alias("held_out")


def _with_normalized_name(setups: DataFrame) -> DataFrame:
    """Add ``plain_name``, the setup name normalized to lowercase letters to group its variants."""
    return setups.withColumn("plain_name", normalize_ascii_letters(col("setup_name")))


def fit_guest_densities(training_set: DataFrame) -> DataFrame:
    """Estimate guests per square foot by setup name, by normalized name and overall.

    The density is the median, which minimizes absolute log error and is robust to outliers such as
    a capacity of 2025 parsed from ``20/25``. Rounding the log to three decimals bounds the number
    of distinct values that the median aggregation has to track.
    """
    log_density = F.round(log(col("capacity") / col("area")), 3)
    name_rollup = _with_normalized_name(training_set).rollup("plain_name", "setup_name")
    return name_rollup.agg(
        exp(median(log_density)).alias("density"), count("*").alias("support")
    )


def with_capacity_estimate(
    df: DataFrame, model: DataFrame, min_support: int = 5
) -> DataFrame:
    """Add ``estimate`` from the most specific density meeting ``min_support``, or the overall one."""
    supported = model.where(col("support") >= min_support)
    by_name = supported.where("setup_name IS NOT NULL").selectExpr(
        "setup_name", "density AS own"
    )
    by_normalized_name = supported.where("setup_name IS NULL").selectExpr(
        "plain_name", "density AS related"
    )
    overall_density = model.where("plain_name IS NULL").select("density").scalar()
    joined = join_lookup(
        join_lookup(_with_normalized_name(df), by_name, ["setup_name"]),
        by_normalized_name,
        ["plain_name"],
    )
    estimate = col("area") * coalesce("own", "related", overall_density)
    return joined.select(*df.columns, estimate.alias("estimate"))


def estimate_setup_capacity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the capacity of each current room's layouts from the room's area.

    The model is written to the ``capacity_model`` table and read back for scoring.
    """
    rooms = read_measured_rooms(spark, data_dir).select(
        *RUN_ROOM_KEY, "record_id", "area"
    )
    setups = read_room_setups(rooms, data_dir, isnotnull("setup_name"))
    examples = materialize(
        setups.groupBy("record_id", "area", "setup_name").agg(
            F.max(positive_or_null(col("capacity"))).alias("capacity"), _is_holdout()
        )
    )
    densities = fit_guest_densities(
        examples.where("NOT held_out AND capacity IS NOT NULL")
    )
    model = save_table(
        densities, f"{resolve_output_folder(spark, output)}/capacity_model"
    )
    return with_capacity_estimate(examples, model).drop("area")


def _layout_features() -> Column:
    """Build feature tokens from a setup's description and its binned seating density."""
    description = ascii_lower(coalesce("setup_description", lit("")))
    tokens = array_distinct(regexp_extract_all(description, lit(r"\p{L}+"), 0))
    capacity = positive_or_null(col("capacity"))

    def bin_capacity_ratio(prefix: str, size_col: str) -> Column:
        ratio = capacity / positive_or_null(col(size_col).cast("double"))
        return concat(lit(f"{prefix}:"), floor(log(ratio) * _BINS_PER_UNIT))

    density_bin = coalesce(
        bin_capacity_ratio("area", "areaInSquareFeet"),
        bin_capacity_ratio("guests", "maximumOccupancy"),
    )
    return array_compact(array_append(tokens, density_bin))


def _read_layout_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct setups of every current room, with their feature tokens in ``clues``."""
    room_cols = ["record_id", "areaInSquareFeet", "maximumOccupancy"]
    setup_cols = ["layout", "setup_description", "capacity"]
    rooms = read_current_rooms(spark, data_dir).select(*RUN_ROOM_KEY, *room_cols)
    return (
        read_room_setups(rooms, data_dir)
        .withColumn("layout", ascii_lower(col("setup_name")))
        .select(*room_cols, *setup_cols)
        .distinct()
        .select(
            "record_id", *setup_cols, _is_holdout(), _layout_features().alias("clues")
        )
    )


def classify_setup_type(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    training_rows: int = 8_000,
) -> DataFrame:
    """Predict each current setup's layout from its description and capacity to label unnamed setups.

    A naive Bayes model is trained on at most ``training_rows`` labelled setups, sampled by hash, and
    then scores every setup. The limit bounds the class count and thus the model size (8 KB per class).
    The model is saved to a new folder under ``layout_models`` and reloaded for scoring.
    """
    examples = materialize(_read_layout_examples(spark, data_dir))
    output_cols = examples.drop("clues").columns
    labelled = examples.where("NOT held_out AND layout IS NOT NULL")
    training_set = labelled.orderBy(xxhash64(*output_cols), *output_cols).limit(
        training_rows
    )
    if training_set.isEmpty():
        return examples.select(
            *output_cols, lit(None).cast("string").alias("predicted_layout")
        )

    stages = [
        StringIndexer(inputCol="layout", outputCol="label"),
        HashingTF(
            inputCol="clues", outputCol="features", numFeatures=_NUM_HASH_FEATURES
        ),
        NaiveBayes(smoothing=0.1, probabilityCol="", rawPredictionCol=""),
    ]
    model_path = (
        f"{resolve_output_folder(spark, output)}/layout_models/{uuid.uuid4().hex}"
    )
    Pipeline(stages=stages).fit(training_set).save(model_path)
    indexer, hashing_tf, classifier = PipelineModel.load(model_path).stages
    label_converter = IndexToString(inputCol="prediction", outputCol="predicted_layout")
    label_converter.setLabels(indexer.labels)
    predictions = label_converter.transform(
        classifier.transform(hashing_tf.transform(examples))
    )
    return predictions.select(*output_cols, "predicted_layout")
