"""Mix sources to target weights using a low-discrepancy schedule of fixed-size blocks.

Each source is a stream of shuffled documents, repeated until it reaches its target and split into
blocks with a fixed word count. The schedule follows the van der Corput sequence: each slot is
assigned to the source whose cumulative weight interval contains the slot's point, and a source's
n-th slot holds its n-th block. The weights therefore hold throughout the mix, not only in total.
Only built-in DataFrame functions are used, and no source has to fit in a single task.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    call_function,
    col,
    conv,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    lpad,
    regexp_count,
    reverse,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from roomloom import settings
from roomloom.llm.corpus import WORD, doc_id, text_or_empty
from roomloom.llm.offsets import with_offsets
from roomloom.operators.relational import broadcast_if_small, join_lookup
from roomloom.sources.workspace import ScratchSpace, materialize

_POINTS_PER_RUN = 1 << 12


class Mix(NamedTuple):
    """The result of mixing sources: per-document statistics and the training schedule.

    Attributes:
        documents: One row per input row, with ``doc_id``, ``source``, ``size``, the source's
            ``source_size`` and ``target``, and ``taken`` (words sampled, including repeats).
        pieces: The word spans that make up the blocks: ``slot``, ``place`` (offset in the block),
            ``source``, ``doc_id``, ``epoch``, ``first_word`` and ``n_words``. Sort by ``slot`` and
            ``place`` for the training order; slot numbers are not contiguous.

    Both also include ``shuffle_key``, which distinguishes rows that share an id.
    """

    documents: DataFrame
    pieces: DataFrame


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _shuffle_key(seed: int) -> Column:
    return xxhash64(lit(seed), text_or_empty("doc_id"), text_or_empty()).alias(
        "shuffle_key"
    )


def _div(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    with ScratchSpace(docs.sparkSession) as scratch:
        sources = scratch.table(docs.select(_source_column()).distinct())
        ranked = with_offsets(
            sources, scratch, [asc_nulls_last("source")], {"rank": lit(1)}
        )
        weight = get(lit(list(cycle)), (col("rank") % len(cycle)).cast("int"))
        return materialize(ranked.select("source", weight.alias("weight")))


def _with_targets(sources: DataFrame, fraction: float, max_epochs: int) -> DataFrame:
    """Add ``target`` word counts by water-filling, redistributing capped sources' excess by weight."""
    cap = col("source_size") * max_epochs
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_estimate = (
            (total_words * fraction - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_estimate <= words_per_weight:
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        words_per_weight = next_estimate


def _schedule_blocks(sources: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Assign a ``slot`` to each ``source`` and ``block``.

    The first 2^k van der Corput points are exactly the multiples of 2^-k, so an interval sized to a
    source's block count contains one point per block. Bit reversal is its own inverse, so the slots
    whose points fall in an interval can be computed directly, without a range join.
    """
    n_blocks = col("n_blocks")
    first_point = col("first_point")
    run_start = col("run")
    n_bits = max(1, (sources.agg(F.sum(n_blocks)).first()[0] or 0).bit_length())
    active_sources = sources.where(n_blocks > 0)
    intervals = with_offsets(
        active_sources, scratch, ["source"], {"first_point": n_blocks}
    )
    last_point = first_point + n_blocks - 1
    points = sequence(run_start, least(run_start + _POINTS_PER_RUN - 1, last_point))
    bit_reversed = conv(reverse(lpad(F.bin("point"), n_bits, "0")), 2, 10).cast("long")
    slots = scratch.table(
        intervals.withColumn(
            "run", explode(sequence(first_point, last_point, lit(_POINTS_PER_RUN)))
        )
        .repartition(settings.get_shuffle_partitions(sources.sparkSession), "run")
        .select("source", explode(points).alias("point"))
        .select("source", bit_reversed.alias("slot"))
    )
    return with_offsets(slots, scratch, ["slot"], {"block": lit(1)}, within=["source"])


def _split_into_blocks(
    streams: DataFrame, max_epochs: int, block_words: int
) -> DataFrame:
    """Locate each document in its source's stream per epoch and split it at block boundaries."""
    begin, end = col("begin"), col("end")
    block_begin = col("block") * block_words
    piece_begin = greatest(begin, block_begin)
    blocks = sequence(_div(begin, block_words), _div(end - 1, block_words))
    return (
        streams.withColumn("epoch", explode(lit(list(range(max_epochs)))))
        .withColumn("begin", col("epoch") * col("source_size") + col("offset"))
        .withColumn("end", least(begin + col("size"), col("quota")))
        .where(begin < end)
        .withColumn("block", explode(blocks))
        .withColumn("place", piece_begin - block_begin)
        .withColumn("first_word", piece_begin - begin)
        .withColumn("n_words", least(end, block_begin + block_words) - piece_begin)
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> Mix:
    """Sample ``fraction`` times the corpus word count, split by the ``weight`` of each ``source``.

    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed
    by weight. Each source contributes its target rounded to a whole word, so only its last block
    may be partial.

    Null is treated as a separate source. Sources without a positive weight contribute nothing, and
    multiple weights for a source are summed. A null or empty text has size 0. Duplicate rows count
    as separate documents, and null ids are allowed. The result is deterministic for the same rows
    and ``seed``, regardless of partitioning.
    """
    if fraction < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "share must not be negative; max_epochs and block_words must be positive"
        )
    word_count = regexp_count(text_or_empty(), lit(WORD)).cast("long").alias("size")
    with ScratchSpace(docs.sparkSession) as scratch:
        doc_sizes = scratch.table(
            docs.select(doc_id(), _source_column(), _shuffle_key(seed), word_count)
        )
        source_sizes = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        source_weights = weights.groupBy(_source_column()).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        weighted = join_lookup(source_sizes, source_weights, ["source"])
        weighted = scratch.table(
            weighted.withColumn("weight", greatest("weight", lit(0.0)))
        )
        sources = (
            _with_targets(weighted, fraction, max_epochs)
            .withColumn("quota", F.round("target").cast("long"))
            .withColumn("n_blocks", _div(col("quota") + block_words - 1, block_words))
        )
        order_by = ["shuffle_key", "doc_id", "size"]
        shuffled = with_offsets(
            doc_sizes, scratch, order_by, {"offset": col("size")}, ["source"]
        )
        streams = scratch.table(
            join_lookup(shuffled, broadcast_if_small(sources), ["source"])
        )
        blocks = _split_into_blocks(streams, max_epochs, block_words)
        pieces = materialize(
            join_lookup(
                blocks, _schedule_blocks(sources, scratch), ["source", "block"], "inner"
            ).select(
                "slot",
                "place",
                "source",
                *order_by,
                "offset",
                "epoch",
                "first_word",
                "n_words"
            )
        )
        join_keys = ["source", "offset", "size"]
        sampled_words = pieces.groupBy(*join_keys).agg(F.sum("n_words").alias("taken"))
        documents = join_lookup(streams, sampled_words, join_keys).fillna(0, "taken")
        columns = [
            "doc_id",
            "source",
            "shuffle_key",
            "size",
            "source_size",
            "target",
            "taken",
        ]
        return Mix(
            materialize(documents.select(*columns)), pieces.drop("offset", "size")
        )


def resample(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Emit each input row as many times as :func:`mix_sources` samples it, possibly zero.

    The document truncated by a source's target counts if at least half of it is sampled. Repeats
    are distributed as evenly as possible among rows with the same id, source and text.
    """
    join_keys = ["doc_id", "source", "shuffle_key"]
    mix = mix_sources(docs, weights, fraction, max_epochs, seed=seed)
    n_repeats = F.round(try_divide("taken", "size")).cast("long")
    repeat_counts = mix.documents.groupBy(*join_keys).agg(
        F.sum(n_repeats).alias("repeats"), count("*").alias("twins")
    )
    keyed_docs = docs.select(
        struct("*").alias("row"), doc_id(), _source_column(), _shuffle_key(seed)
    )
    sampled = join_lookup(
        keyed_docs, repeat_counts.where("repeats > 0"), join_keys, "inner"
    )
    numbered_docs = sampled.where("twins = 1").withColumn("twin", lit(0))
    if not repeat_counts.where("twins > 1").isEmpty():
        with ScratchSpace(docs.sparkSession) as scratch:
            duplicates = scratch.table(sampled.where("twins > 1"))
            order_by = [xxhash64(col("row").cast("string"))]
            numbered_duplicates = with_offsets(
                duplicates, scratch, order_by, {"twin": lit(1)}, join_keys
            )
            numbered_docs = numbered_docs.unionByName(materialize(numbered_duplicates))
    n_copies = expr("cast((repeats + twins - 1 - twin) div twins as int)")
    return numbered_docs.select("row", explode(array_repeat(lit(0), n_copies))).select(
        "row.*"
    )
