"""Find each word's best fuzzy match within two edits, without an all-pairs comparison.

Two edits leave one third of a word intact, so only words that share such a segment are compared.
When a segment is so frequent that this would cost more than generating a word's deletion variants,
those are used instead. Either way, the cost per word depends on its length rather than on the
vocabulary size, and the result is exact: both indexes only prune words that cannot be the best match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    when,
    xxhash64,
)

from roomloom.operators.relational import join_lookup, disable_broadcast
from roomloom.sources.workspace import materialize

MAX_EDITS = 2


def find_best_fuzzy_matches(words: DataFrame) -> DataFrame:
    """Return each ``word`` with the smallest ``rank`` within two edits and the ``distance`` to it.

    ``words`` holds distinct words with distinct ranks of any sortable type, and is read several
    times. Edits are insertions, deletions and substitutions of code points.
    """
    index = _hash_segments(words, slack=0).select(
        "segment", "size", _candidate_struct()
    )
    probes = _hash_segments(words, slack=MAX_EDITS).select("segment", "rank", "word")
    hot_segments = (
        index.groupBy("segment", "size").count().where("count > pow(size, 2)")
    )
    if hot_segments.isEmpty():
        candidates = _join_candidates(probes, index, "segment")
    else:
        hot_segment_words = (
            join_lookup(probes, hot_segments, ["segment"], "left_semi")
            .drop("segment")
            .distinct()
        )
        segment_candidates = _join_candidates(
            probes,
            join_lookup(index, hot_segments, ["segment"], "left_anti"),
            "segment",
        )
        candidates = segment_candidates.union(
            _match_by_deletions(materialize(hot_segment_words))
        )

    distance = levenshtein("word", "candidate.word", MAX_EDITS).alias("distance")
    matches = candidates.select("word", "candidate.rank", distance).where(
        "distance >= 0"
    )
    best_matches = matches.groupBy("word").agg(
        F.min(struct("rank", "distance")).alias("best")
    )
    return best_matches.select("word", "best.*")


def _candidate_struct() -> Column:
    return struct("rank", "word").alias("candidate")


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return explode(sequence(lit(first), lit(last)))


def _join_candidates(probes: DataFrame, index: DataFrame, join_key: str) -> DataFrame:
    return join_lookup(probes, disable_broadcast(index), [join_key], "inner").select(
        "word", "candidate"
    )


def _hash_segments(words: DataFrame, slack: int) -> DataFrame:
    """Hash each word's three segments for every length and position offset up to ``slack``."""
    length = F.length("word")
    num_segments = MAX_EDITS + 1
    width = floor(col("size") / num_segments).cast("int")
    segment_text = col("word").substr(col("part") * width + col("shift") + 1, width)
    return (
        words.withColumn("size", _explode_range(length - slack, length + slack))
        .withColumn("part", _explode_range(0, num_segments - 1))
        .withColumn("shift", _explode_range(-slack, slack))
        .withColumn("segment", xxhash64("size", "part", segment_text))
    )


def _match_by_deletions(words: DataFrame) -> DataFrame:
    """Find candidates that share a variant with up to two characters deleted (symmetric delete).

    Words with the same variant and deletion positions differ only at those positions. A word that
    matches one of them through that variant matches all of them, so only the best is indexed.
    """

    def delete_char(text: Column, position_col: str) -> Column:
        return when(
            col(position_col) > 0, overlay(text, lit(""), position_col, 1)
        ).otherwise(text)

    variants = (
        words.withColumn("second", _explode_range(0, F.length("word")))
        .withColumn("first", _explode_range(0, greatest(col("second") - 1, lit(0))))
        .withColumn("rest", delete_char(delete_char(col("word"), "second"), "first"))
    )
    index = variants.groupBy("rest", "first", "second").agg(
        F.min(_candidate_struct()).alias("candidate")
    )
    return _join_candidates(variants.select("word", "rest"), index, "rest")
