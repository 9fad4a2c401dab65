"""Edit-distance self-join of lines using segment partitioning.

See Li, Deng, Wang and Feng, "Pass-Join: A Partition-based Method for Similarity Joins", VLDB 2011.

k edits cannot affect all k + 1 segments of a line, so any line within k edits contains one of them
unchanged, near its original position. Each line is indexed by a length-dependent number of segments
and probes the index for lines of equal or greater length. This step shuffles only hashes and
positions, which stay packed until a prefilter has dropped those with no match. Lines that share a
segment bucket are then fetched and compared.

Lines generated from the same template skew the buckets of its fixed segments. Those with enough
rare short segments are rejoined on these segments, and any bucket still too large for one task is
split into tiles.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    ceil,
    col,
    count_if,
    explode,
    expr,
    floor,
    inline,
    isnull,
    least,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from roomloom import settings
from roomloom.llm.batches import SLICE_BYTES
from roomloom.llm.edit_segments import EditTolerance, extract_grams
from roomloom.llm.edit_sieve import sifted_grams
from roomloom.llm.edit_tiles import TILE_KEYS, near_repeats_in
from roomloom.operators.relational import (
    broadcast_if_small,
    join_lookup,
    disable_broadcast,
)
from roomloom.sources.workspace import ScratchSpace

TILE_CHARS = 1 << 21

# Fixed overhead added to each line's character count, which caps the number of lines per tile.
_LINE_WEIGHT = 128
_SHORT_SEGMENT_LENGTH = 5
_NUM_PASSES = 6
_MIN_PASS_CHARS = 16 << 20
# Packed rows are large, so a default-sized batch would hold a task's entire input.
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def _bucket_members(
    segments: DataFrame, probes: DataFrame, tolerance: EditTolerance
) -> DataFrame:
    """Return the distinct lines of each indexed ``segment`` bucket that has more than one line.

    Segments with the same gram share a bucket if their line lengths and positions are similar, so a
    probe matches few index rows no matter how frequent its gram is.
    """
    length = col("head") + col("tail")
    sides = ("head", "tail")
    region = floor(log(length) * 10) * 16 + floor(col("head") / length * 16)
    single_key = when(F.min("line_key") == F.max("line_key"), F.min("line_key"))
    index = segments.groupBy("gram", region.alias("region")).agg(
        single_key.alias("only"),
        F.max(length).alias("length"),
        *(F.min(side).alias(f"least_{side}") for side in sides),
        *(F.max(side).alias(f"most_{side}") for side in sides),
    )
    head_gap, tail_gap = (
        expr(f"greatest(0, least_{s} - {s}, {s} - most_{s})") for s in sides
    )
    member_pair = array(
        struct("line_key", "indexed"),
        struct(col("only").alias("line_key"), lit(True).alias("indexed")),
    )
    return _deduplicate_members(
        probes.join(disable_broadcast(index), "gram")
        .where(~col("only").eqNullSafe(col("line_key")) & (length <= col("length")))
        .where(head_gap + tail_gap <= tolerance.column(col("length")))
        .select(
            xxhash64("gram", "region").alias("segment"), "length", inline(member_pair)
        )
        .where("line_key IS NOT NULL")
    )


def _deduplicate_members(members: DataFrame) -> DataFrame:
    return members.groupBy("segment", "line_key").agg(
        F.max("length").alias("length"), bool_or("indexed").alias("indexed")
    )


def _merge_buckets(members: DataFrame) -> DataFrame:
    """Merge buckets with the same minimum key to avoid comparing a pair once per shared segment."""
    min_keys = members.groupBy("segment").agg(F.min("line_key").alias("least"))
    with_min_key = join_lookup(members, min_keys, ["segment"], "inner")
    return _deduplicate_members(with_min_key.withColumn("segment", col("least")))


def _plan_passes(lines: DataFrame) -> tuple[list[tuple[int, int, int]], type]:
    """Split line lengths into ``(min, max, total chars)`` ranges with roughly equal totals.

    Also return the key dtype: ``uint32`` if every key fits, otherwise ``int64``.
    """
    length = col("length")
    fits_uint32 = col("line_key").between(0, np.iinfo(np.uint32).max)
    aggs = (
        F.min(length),
        F.max(length),
        F.sum(length).alias("chars"),
        bool_and(fits_uint32),
    )
    histogram = sorted(lines.groupBy(floor(log(length) * 50)).agg(*aggs).collect())
    chars_per_pass = max(
        _MIN_PASS_CHARS, sum(row.chars for row in histogram) / _NUM_PASSES
    )
    ranges, total_chars = {}, 0
    for _, min_len, max_len, chars, _ in histogram:
        range_min, _, range_chars = ranges.get(
            total_chars // chars_per_pass, (min_len, max_len, 0)
        )
        ranges[total_chars // chars_per_pass] = range_min, max_len, range_chars + chars
        total_chars += chars
    key_type = np.uint32 if all(row[-1] for row in histogram) else np.int64
    return list(ranges.values()) or [(0, 0, 0)], key_type


def _build_buckets(
    lines: DataFrame, scratch: ScratchSpace, tolerance: EditTolerance
) -> DataFrame:
    """Build buckets one length range at a time, so only that range's probes are on disk."""
    (ranges, key_type), folder = _plan_passes(lines), scratch.folder()
    for min_len, max_len, chars in ranges:
        candidates = lines.where(
            col("length").between(min_len - int(tolerance.at(min_len)), max_len)
        )
        matches = sifted_grams(
            candidates, tolerance, max_len, chars, key_type, join=True
        )
        matches = matches.withColumn("gram", when(isnull("segment"), col("gram")))
        with settings.changed(lines.sparkSession, _BATCH_BYTES_CONF, str(SLICE_BYTES)):
            matches.write.parquet(folder, mode="append")
    all_matches = lines.sparkSession.read.schema(matches.schema).parquet(folder)
    joined = all_matches.where("segment IS NOT NULL")
    probes = all_matches.where("segment IS NULL")
    members = joined.selectExpr(
        "segment", "line_key", "head + tail AS length", "indexed"
    )
    if not probes.isEmpty():
        probe_members = scratch.table(
            _bucket_members(probes.where("indexed"), probes, tolerance)
        )
        members = members.unionByName(_merge_buckets(probe_members))
    return scratch.table(_deduplicate_members(members))


def _compute_tile_grids(members: DataFrame, tile_chars: int) -> DataFrame:
    """Size each bucket's tile grid: ``rows`` for all lines and ``columns`` for indexed lines."""

    def count_chunks(count: Column) -> Column:
        return least(count, ceil(count * (F.max("length") + _LINE_WEIGHT) / tile_chars))

    n_lines = when(F.count("*") > 1, F.count("*")).otherwise(0)
    dims = count_chunks(n_lines).alias("rows"), count_chunks(count_if("indexed")).alias(
        "columns"
    )
    grids = members.groupBy("segment").agg(n_lines.alias("n_lines"), *dims)
    return grids.where("rows > 0 AND columns > 0")


def _split_skewed_buckets(
    members: DataFrame,
    skewed_buckets: DataFrame,
    lines: DataFrame,
    scratch: ScratchSpace,
    tolerance: EditTolerance,
    size: int,
) -> DataFrame:
    """Reindex lines in skewed buckets by their k + 1 rarest segments, since any k + 1 suffice.

    Near-duplicates have too few segments that are rare in their bucket. Reindexing would only match
    them with the same lines again, once per segment, so they stay in their original buckets.
    """
    skewed_members = join_lookup(members, skewed_buckets, ["segment"], "inner")
    sizes = scratch.table(
        skewed_members.groupBy("line_key").agg(F.max("n_lines").alias("n_lines"))
    )
    sizes = broadcast_if_small(sizes)
    texts = scratch.table(
        lines.join(sizes, "line_key", "left_semi").select("line_key", "line")
    )
    grams = extract_grams(texts, tolerance, run=size).withColumn("indexed", lit(False))
    disjoint = grams.where(col("head") % size == 0)
    with_counts = join_lookup(
        disjoint, grams.groupBy("gram").count(), ["gram"], "inner"
    )
    window = Window.partitionBy("line_key")
    n_required = tolerance.column(expr("head + tail")) + 1
    rank = row_number().over(window.orderBy("count", "head"))
    n_rare = F.count("*").over(window)
    rarest = scratch.table(
        with_counts.join(sizes, "line_key")
        .where(2 * col("count") <= col("n_lines"))
        .withColumn("indexed", (rank <= n_required) & (n_required <= n_rare))
        .where("indexed")
        .select(*grams.columns)
    )
    if rarest.isEmpty():
        return members
    probes = join_lookup(
        grams, broadcast_if_small(rarest.select("gram")), ["gram"], "left_semi"
    )
    new_members = scratch.table(
        _bucket_members(rarest, probes.unionByName(rarest), tolerance)
    )
    reindexed_keys = rarest.select("line_key").distinct().withColumn("moved", lit(True))
    old_members = (
        join_lookup(
            join_lookup(members, skewed_buckets, ["segment"]),
            reindexed_keys,
            ["line_key"],
        )
        .withColumn("indexed", expr("indexed AND (n_lines IS NULL OR moved IS NULL)"))
        .select(*members.columns)
    )
    return scratch.table(
        old_members.unionByName(_rekey_buckets(_merge_buckets(new_members)))
    )


def _rekey_buckets(members: DataFrame) -> DataFrame:
    """Rehash bucket IDs to avoid colliding with a skewed bucket that has the same minimum key."""
    return members.withColumn("segment", xxhash64("segment"))


def _tiled(members: DataFrame, tile_chars: int) -> DataFrame:
    """Assign each bucket's lines to tile grid rows and its indexed lines to grid columns.

    A line is ``probing`` in its own row and ``indexed`` in its own column, so each probing/indexed
    pair occurs in exactly one tile.
    """

    def assigned_index(axis: str) -> Column:
        return pmod(xxhash64("line_key"), col(axis))

    def all_indices(axis: str) -> Column:
        return sequence(lit(0), col(axis) - 1)

    rows = when(col("indexed"), all_indices("rows")).otherwise(
        array(assigned_index("rows"))
    )
    columns = when(col("row") == assigned_index("rows"), all_indices("columns"))
    return (
        join_lookup(
            members, _compute_tile_grids(members, tile_chars), ["segment"], "inner"
        )
        .withColumn("row", explode(rows))
        .withColumn(
            "column", explode(columns.otherwise(array(assigned_index("columns"))))
        )
        .withColumn(
            "indexed", col("indexed") & (col("column") == assigned_index("columns"))
        )
        .select(
            *TILE_KEYS,
            "line_key",
            "indexed",
            (col("row") == assigned_index("rows")).alias("probing"),
        )
    )


def find_near_duplicate_lines(
    lines: DataFrame,
    scratch: ScratchSpace,
    max_edits: int,
    min_length: int,
    chars_per_edit: int,
    tile_chars: int = TILE_CHARS,
) -> DataFrame:
    """Find lines that are near-duplicates of a different, earlier line.

    The edit distance threshold is ``max_edits``, or one edit per ``chars_per_edit`` characters of
    the longer line, whichever is greater.

    ``lines`` is scanned multiple times. It must have one row per distinct non-null ``line``, with
    its ``length``, a ``place`` of any orderable type, and a unique ``line_key`` of type long; keys
    that fit in 32 bits are cheaper. The result has each line's ``place`` and, as ``earlier``, the
    minimum ``place`` of its near-duplicates. Lines shorter than ``min_length`` are ignored.
    """
    if not 0 <= max_edits < min_length:
        raise ValueError("max_edits must be at least 0 and below min_length")
    if chars_per_edit < 2:
        raise ValueError("chars_per_edit must be at least 2")
    tolerance = EditTolerance(max_edits, chars_per_edit)
    place_type = lines.schema["place"].dataType
    schema = StructType().add("place", place_type).add("earlier", place_type)
    lines = lines.where(col("length") >= min_length)
    members = _build_buckets(lines, scratch, tolerance)
    member_keys = broadcast_if_small(
        scratch.table(members.select("line_key").distinct())
    )
    candidates = lines.join(member_keys, "line_key", "left_semi").select(
        "line_key", "line", "place"
    )
    skewed_buckets = _compute_tile_grids(members, tile_chars).where("rows > 1")
    if not skewed_buckets.isEmpty():
        candidates = scratch.table(candidates)
        skewed_buckets = broadcast_if_small(
            scratch.table(skewed_buckets.select("segment", "n_lines"))
        )
        size = min(_SHORT_SEGMENT_LENGTH, int(tolerance.run(np.array(min_length))))
        members = _split_skewed_buckets(
            members, skewed_buckets, candidates, scratch, tolerance, size
        )
    return (
        _tiled(members, tile_chars)
        .join(disable_broadcast(candidates), "line_key")
        .repartition(settings.get_shuffle_partitions(lines.sparkSession), *TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "place")
        .mapInArrow(partial(near_repeats_in, tolerance=tolerance), schema)
        .groupBy("place")
        .agg(F.min("earlier").alias("earlier"))
    )
