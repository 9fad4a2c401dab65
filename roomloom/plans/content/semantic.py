"""Embedding stage using a trained model: either a word vector table or a text encoder.

Each text is split into words or passages, whose vectors are pooled into an L2-normalized weighted
mean. The whole text therefore contributes, regardless of the model's maximum input length.
"""

import pkgutil
from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import array_to_vector, predict_batch_udf, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    array_size,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import ArrayType, FloatType

from roomloom import settings
from roomloom.functions.vectors import DIMENSIONS, tokens
from roomloom.operators.relational import join_lookup
from roomloom.plans.content.parsing import parse_files
from roomloom.sources.plain_tables import save_table
from roomloom.sources.workspace import materialize, resolve_output_folder

# Takes an array of texts and returns a matrix with one row per text.
Encoder = Callable[[np.ndarray], np.ndarray]

_CONTEXT_WORDS = 3
_NONZEROS_PER_WORD = 5
_WEIGHT_SCALE = 1 << 20
# Broadcast overhead per word, excluding its vector.
_WORD_BYTES = 64


def encode_passages(
    texts: DataFrame, load_encoder: Callable[[], Encoder], passage_words: int = 200
) -> DataFrame:
    """Embed each ``body`` in passages. ``load_encoder`` is called once per Python worker."""
    pattern = lit(rf"\S++(?: \S++){{0,{passage_words - 1}}}+")
    passages = texts.select(
        "upload_id", explode(regexp_extract_all("body", pattern, 0))
    )
    encode = predict_batch_udf(
        load_encoder, return_type=ArrayType(FloatType()), batch_size=64
    )
    # Inference dominates the cost, so rebalance to spread a long text's passages across tasks.
    rebalanced = passages.toDF("upload_id", "passage").hint("rebalance")
    weighted = rebalanced.select(
        "upload_id", encode("passage"), size(split("passage", " "))
    )
    return _pool_embeddings(weighted.toDF("upload_id", "vector", "weight"))


def average_word_vectors(texts: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Embed each ``body`` by averaging the ``vector`` of each in-vocabulary lowercase ``word``.

    A shuffle join on word would spread each text across tasks, each emitting a full-length partial
    sum for it. To limit this, broadcast the vectors of as many frequent words as fit, and use a
    shuffle join only for the remaining words.
    """
    spark = texts.sparkSession
    model = word_vectors.select("word", "vector")
    bodies = texts.select("upload_id", "body")
    words = bodies.repartition(
        settings.get_shuffle_partitions(spark), "upload_id"
    ).select("upload_id", explode(tokens(col("body"))).alias("word"))
    counts = words.groupBy("upload_id", "word").agg(count("*").alias("weight"))
    vocab_size, dimensions = model.agg(count("*"), F.max(array_size("vector"))).first()
    bytes_per_word = _WORD_BYTES + 8 * (dimensions or 0)
    max_broadcast_words = (
        settings.limit(spark, settings.MAX_BROADCAST_BYTES) // bytes_per_word
    )
    if vocab_size <= max_broadcast_words:
        return _pool_embeddings(counts.join(broadcast(model), "word"))
    ranked = words.groupBy("word").count().orderBy(desc("count"), "word")
    top_words = broadcast(materialize(ranked.limit(max_broadcast_words).select("word")))
    frequent_vectors = counts.join(
        broadcast(model.join(top_words, "word", "left_semi")), "word"
    )
    rare_vectors = counts.join(top_words, "word", "left_anti").join(model, "word")
    return _pool_embeddings(frequent_vectors.unionByName(rare_vectors))


def _normalize_vectors(df: DataFrame) -> DataFrame:
    l2_norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
    norms = array_repeat(l2_norm, size("vector"))
    normalized = zip_with(
        "vector", norms, lambda x, norm: zeroifnull(try_divide(x, norm))
    )
    return df.withColumn("vector", normalized.cast("array<float>"))


def _pool_embeddings(vectors: DataFrame) -> DataFrame:
    weighted_sum = Summarizer.sum(
        array_to_vector(col("vector")), col("weight").cast("double")
    )
    pooled = vectors.groupBy("upload_id").agg(
        vector_to_array(weighted_sum).alias("vector")
    )
    return _normalize_vectors(pooled).withColumnRenamed("vector", "embedding")


def train_word_vectors(texts: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Train a ``vector`` for every ``word`` in ``body`` using random indexing (Sahlgren, 2005).

    Each word is hashed to a sparse, signed index vector. Its embedding sums the index vectors in
    its context window, including its own, and downweights frequent neighbours, so words in similar
    contexts get similar vectors. The model is a regular table; integer sums make it deterministic.
    """
    offsets = explode(sequence(lit(0), lit(_CONTEXT_WORDS))).alias("step")
    words = texts.select(tokens(col("body")).alias("words")).select(
        "words", posexplode("words").alias("place", "word")
    )
    frequencies = words.groupBy(col("word").alias("neighbour")).agg(
        count("*").alias("overall")
    )
    # Co-occurrence is symmetric, so count each pair once, in alphabetical order.
    pair_columns = "word", "neighbour"
    is_repeated_word = (col("step") > 0) & (col("word") == col("neighbour"))
    pairs = (
        words.select("*", offsets)
        .withColumn("neighbour", get("words", col("place") + col("step")))
        .where(isnotnull("neighbour"))
        .groupBy(
            least(*pair_columns).alias("first"), greatest(*pair_columns).alias("second")
        )
        .agg(F.sum(when(is_repeated_word, 2).otherwise(1)).alias("count"))
    )
    neighbour = when(col("word") == col("first"), col("second")).otherwise(col("first"))
    pair_word = explode(array_distinct(array("first", "second")))
    cooccurrences = pairs.withColumn("word", pair_word).select(
        "word", neighbour.alias("neighbour"), "count"
    )
    weight = ceil(col("count") / sqrt("overall") * _WEIGHT_SCALE)
    index_hash = xxhash64("neighbour", "mark")
    sparse_vectors = (
        join_lookup(cooccurrences, frequencies, ["neighbour"], "inner")
        .withColumn("mark", explode(lit(list(range(_NONZEROS_PER_WORD)))))
        .groupBy("word", pmod(index_hash, dimensions).alias("position"))
        .agg(F.sum(when(index_hash < 0, -weight).otherwise(weight)).alias("total"))
        .groupBy("word")
        .agg(
            map_from_entries(collect_list(struct("position", "total"))).alias("totals")
        )
    )
    positions = sequence(lit(0), lit(dimensions - 1))
    dense = transform(positions, lambda position: zeroifnull(col("totals")[position]))
    return _normalize_vectors(
        sparse_vectors.select("word", dense.cast("array<double>").alias("vector"))
    )


def embed_files_with_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    word_vectors: str | None = None,
    encoder: str | None = None,
) -> DataFrame:
    """Embed the parsed content files with a trained model and save ``semantic_vectors``.

    Pass either ``word_vectors``, the path to a Parquet table of ``word`` and ``vector``, or
    ``encoder``, the ``module:function`` that loads an :data:`Encoder`. If neither is set, word
    vectors are trained on the files and saved as ``word_vectors``. A file's embedding is null only
    if it has no words, or all of them are out of vocabulary for the supplied word vectors.
    """
    if word_vectors and encoder:
        raise ValueError("Give word vectors or an encoder, not both")
    output = resolve_output_folder(spark, output)
    files = parse_files(spark, data_dir, output)
    if encoder:
        vectors = encode_passages(files, pkgutil.resolve_name(encoder))
    elif word_vectors:
        vectors = average_word_vectors(files, spark.read.parquet(word_vectors))
    else:
        trained_vectors = save_table(
            train_word_vectors(files), f"{output}/word_vectors"
        )
        vectors = average_word_vectors(files, trained_vectors)
    embedded = files.drop("body").join(vectors, "upload_id", "left")
    return save_table(embedded, f"{output}/semantic_vectors")
