"""Remove lines that are exact or near duplicates of an earlier line in the corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count_if,
    get,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from roomloom.llm.corpus import WORD, digest, doc_id, doc_key
from roomloom.llm.edit_join import TILE_CHARS, find_near_duplicate_lines
from roomloom.operators.relational import broadcast_if_small, join_lookup
from roomloom.sources.workspace import COMPACT_WRITE_OPTIONS, ScratchSpace, materialize

MAX_EDITS = 2
MIN_LENGTH = 30
# Paragraph-length lines are near duplicates if they are at least 95% similar.
CHARS_PER_EDIT = 20

_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "false",
}
# monotonically_increasing_id() stores the row number within a partition in its lowest bits.
_ROW_BITS = 33


def _split_lines(text_col: str) -> Column:
    return split(col(text_col).cast("string"), "\n")


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per ``line`` that contains a word, with its corpus position in ``place``."""
    position = struct(isnull("doc_id").alias("no_id"), "doc_id", "doc_key", "line_no")
    # Fast path: most lines start with a word, so they need not be decoded for the regex.
    has_word = (F.ascii("line") > ord(" ")) | col("line").rlike(WORD)
    return (
        docs.select(doc_id(), doc_key(), "text")
        .select(
            "doc_id",
            "doc_key",
            posexplode(_split_lines("text")).alias("line_no", "line"),
        )
        .where(has_word)
        .select("line", length("line").alias("length"), position.alias("place"))
    )


def _materialize_by_length(lines: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Write lines sorted by length so that length filters can skip Parquet pages.

    Adds each line's ``digest`` and a compact, unique ``line_key``.
    """
    path = scratch.folder()
    key_columns = {
        "digest": digest(col("line")),
        "line_key": monotonically_increasing_id(),
    }
    lines = lines.sortWithinPartitions("length").withColumns(key_columns)
    lines.write.options(**COMPACT_WRITE_OPTIONS, **_SMALL_PAGE_OPTIONS).parquet(path)
    stored = lines.sparkSession.read.schema(lines.schema).parquet(path)
    partition_id = shiftright("line_key", _ROW_BITS)
    row_idx = col("line_key") % (1 << _ROW_BITS)
    max_partition_rows = stored.agg(F.max(row_idx) + 1).first()[0] or 0
    return stored.withColumn("line_key", partition_id * max_partition_rows + row_idx)


def _find_exact_duplicates(lines: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return every occurrence of a line after its first, with the first's position in ``earlier``.

    Most lines are unique, so counting hashes filters them out before any positions are shuffled.
    """
    candidates = lines.drop("line").withColumn("hash", xxhash64("digest"))
    duplicate_hashes = scratch.table(
        candidates.groupBy("hash").count().where("count > 1").select("hash")
    )
    candidates = scratch.table(
        candidates.join(broadcast_if_small(duplicate_hashes), "hash", "left_semi").drop(
            "hash"
        )
    )
    first_occurrences = candidates.groupBy("digest").agg(
        F.min(struct("place", "line_key")).alias("first")
    )
    return scratch.table(
        join_lookup(candidates, first_occurrences, ["digest"], "inner")
        .where(col("line_key") != col("first.line_key"))
        .select("line_key", "length", "place", col("first.place").alias("earlier"))
    )


def _find_duplicates(docs: DataFrame, scratch: ScratchSpace, *limits: int) -> DataFrame:
    """Return the rows of :func:`repeated_lines`, possibly repeated for duplicate input rows."""
    lines = _materialize_by_length(_explode_lines(docs), scratch)
    duplicates = _find_exact_duplicates(lines, scratch)
    # Include length in the join key so that length filters also prune the duplicates side.
    join_keys = ["line_key", "length"]
    distinct_lines = lines.join(
        broadcast_if_small(duplicates.select(*join_keys)), join_keys, "left_anti"
    )
    near_duplicates = scratch.table(
        find_near_duplicate_lines(distinct_lines, scratch, *limits)
    )
    exact_duplicates = duplicates.where("place != earlier").selectExpr(
        "place", "earlier", "true AS is_exact"
    )
    return exact_duplicates.unionByName(
        near_duplicates.withColumn("is_exact", lit(False))
    ).select(
        "place.doc_key",
        "place.doc_id",
        "place.line_no",
        "is_exact",
        col("earlier.doc_id").alias("first_doc_id"),
        col("earlier.line_no").alias("first_line_no"),
    )


def repeated_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_length: int = MIN_LENGTH,
    tile_chars: int = TILE_CHARS,
    chars_per_edit: int = CHARS_PER_EDIT,
) -> DataFrame:
    """Return each line that :func:`dedup_lines` removes, with the first line that it duplicates.

    The columns are ``doc_key``, ``doc_id``, ``line_no`` (zero-based), ``is_exact``,
    ``first_doc_id`` and ``first_line_no``. The last two identify the first exact match if there is
    one, otherwise the first near match.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        duplicates = _find_duplicates(
            docs, scratch, max_edits, min_length, chars_per_edit, tile_chars
        )
        return materialize(duplicates.distinct())


def dedup_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_length: int = MIN_LENGTH,
    tile_chars: int = TILE_CHARS,
    chars_per_edit: int = CHARS_PER_EDIT,
) -> DataFrame:
    """Deduplicate lines across the corpus.

    Returns each row's ``doc_id``, original ``n_lines``, removal counts ``n_exact`` and ``n_near``,
    and deduplicated ``text``.

    Lines are ordered by ``doc_id`` and then by line number. A line is removed if it is an exact or
    near duplicate of any earlier line, even one that was itself removed. Near duplicates both have
    at least ``min_length`` characters and an edit distance of at most ``max_edits`` or one edit per
    ``chars_per_edit`` characters of the longer line, whichever is greater. ``tile_chars`` limits
    how much a task compares at once and does not affect the result.

    Lines without words are always kept. A null text stays null and has no lines. Rows with the same
    id and text count as one document and produce identical output. Other rows that share an id are
    ordered by hash, and null ids sort last.
    """
    n_near = count_if(~col("is_exact")).alias("n_near")
    with ScratchSpace(docs.sparkSession) as scratch:
        removals = materialize(
            _find_duplicates(
                docs, scratch, max_edits, min_length, chars_per_edit, tile_chars
            )
            .groupBy("doc_key")
            .agg(collect_set("line_no").alias("removed"), n_near)
            .withColumn("n_exact", size("removed") - col("n_near"))
        )

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), "removed")
        return array_join(transform(retained_indices, lambda i: get(lines, i)), "\n")

    # Bind the lines as a lambda argument so the text is split once however the plan is optimized.
    deduplicated_text = transform(array("lines"), rebuild_text)[0]
    return (
        docs.select(doc_key(), doc_id(), col("text").cast("string"))
        .join(broadcast_if_small(removals), "doc_key", "left")
        .withColumn("lines", _split_lines("text"))
        .select(
            "doc_id",
            coalesce(array_size("lines"), lit(0)).cast("long").alias("n_lines"),
            coalesce("n_exact", lit(0)).alias("n_exact"),
            coalesce("n_near", lit(0)).alias("n_near"),
            when(isnull("removed"), col("text"))
            .otherwise(deduplicated_text)
            .alias("text"),
        )
    )
