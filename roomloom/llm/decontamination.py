"""Benchmark decontamination: find training documents that overlap with test items.

Each n-gram of ``window`` words in an item is run as a phrase query against the corpus's positional
index; a shorter item is a single phrase. A document word covered by any match counts as a *hit*,
and a document is contaminated when its percentage of hit words reaches ``threshold_pct``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    flatten,
    get,
    least,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    transform,
)

from roomloom.llm.corpus import (
    digest,
    doc_id,
    doc_key,
    pack_rows_with_key,
    text_or_empty,
)
from roomloom.llm.positional_index import (
    TERM,
    PositionalIndex,
    build_index,
    phrase_matches,
    extract_terms,
)
from roomloom.operators.relational import broadcast_if_small, disable_broadcast
from roomloom.sources.workspace import ScratchSpace, materialize

WINDOW_SIZE = 13
THRESHOLD_PERCENT = 5


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the ``terms`` of each n-gram per ``item_id``; equal n-grams share a ``query_id``."""
    length = least(size("words"), lit(window))
    positions = sequence(col("first"), col("first") + length - 1)
    return (
        benchmark.select(
            col("item_id").cast("string"), extract_terms(text_or_empty()).alias("words")
        )
        .where(size("words") > 0)
        .withColumn("first", explode(sequence(lit(0), size("words") - length)))
        .select(
            "item_id",
            transform(positions, lambda pos: get("words", pos)).alias("terms"),
        )
        .withColumn("query_id", F.hex(digest(concat_ws(" ", "terms"))))
        .distinct()
    )


def _find_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    threshold_pct: int,
    index: PositionalIndex | None,
) -> DataFrame:
    """Return ``n_hit``, ``item_ids`` and ``contaminated`` for each ``doc_key`` with a match."""
    if window < 1:
        raise ValueError("window must be at least 1")
    with ScratchSpace(docs.sparkSession) as scratch:
        ngrams = scratch.table(_build_benchmark_windows(benchmark, window))
        phrases = scratch.table(ngrams.select("query_id", "terms").distinct())
        index = index or build_index(docs, scratch.folder())
        matches = scratch.table(phrase_matches(index, phrases, scratch))
        hit_positions = array_distinct(
            flatten(collect_list(sequence("start", col("end") - 1)))
        )
        hit_counts = matches.groupBy("doc_key", "n_words").agg(
            size(hit_positions).cast("long").alias("n_hit")
        )
        matched_items = (
            matches.join(broadcast_if_small(ngrams.drop("terms")), "query_id")
            .groupBy("doc_key")
            .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        )
        is_contaminated = (
            col("n_hit") * 100 >= col("n_words").cast("long") * threshold_pct
        )
        return materialize(
            hit_counts.join(matched_items, "doc_key")
            .withColumn("contaminated", is_contaminated)
            .drop("n_words")
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_SIZE,
    threshold_pct: int = THRESHOLD_PERCENT,
    index: PositionalIndex | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated``.

    ``benchmark`` has ``item_id`` and ``text`` columns. ``item_ids`` lists the distinct matched
    items, sorted as strings. Pass a prebuilt ``index`` of ``docs`` to reuse it across benchmarks;
    otherwise one is built for this call.

    Null or empty text has no words: such documents are clean, and such items match nothing.
    Every row is scored on its own text, even if its ID is null or duplicated. Items that share
    an ID count as one, and an item with a null ID contributes hits but is not listed.
    """
    n_words = regexp_count(text_or_empty(), lit(TERM)).cast("long").alias("n_words")
    hits = disable_broadcast(
        _find_benchmark_hits(docs, benchmark, window, threshold_pct, index)
    )
    return (
        docs.select(doc_key(), doc_id(), n_words)
        .join(hits, "doc_key", "left")
        .select(
            "doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("contaminated", lit(False)).alias("contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_SIZE,
    threshold_pct: int = THRESHOLD_PERCENT,
    index: PositionalIndex | None = None,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, preserving all columns."""
    hits = _find_benchmark_hits(docs, benchmark, window, threshold_pct, index)
    contaminated_keys = broadcast_if_small(hits.where("contaminated").select("doc_key"))
    return (
        pack_rows_with_key(docs)
        .join(contaminated_keys, "doc_key", "left_anti")
        .select("row.*")
    )
