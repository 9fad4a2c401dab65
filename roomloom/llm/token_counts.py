"""An exact histogram of token lengths, and statistics derived from its suffix sums.

The corpus is tokenized once. Totals, quantiles and token counts after truncation to any context
limit are then computed from the histogram alone, which has one row per distinct length.
"""

from collections.abc import Iterator, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, when

from roomloom.llm.batches import slice_text_batches
from roomloom.llm.corpus import doc_id, text_or_empty
from roomloom.llm.offsets import with_offsets
from roomloom.llm.tokenizing import SharedEncoder
from roomloom.sources.workspace import ScratchSpace, materialize


def token_lengths(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return each row's ``doc_id`` and the ``n_tokens`` of its full text (0 for null text)."""
    encoder = SharedEncoder(docs.sparkSession, tokenizer)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, "text"):
            _, offsets = encoder.get().encode(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": np.diff(offsets)}
            )

    texts = docs.select(doc_id(), text_or_empty().alias("text"))
    return texts.mapInArrow(count_tokens, "doc_id long, n_tokens long")


def length_histogram(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return one row per distinct length ``n_tokens``, with its document count ``n_docs``.

    ``docs_at_least`` and ``tokens_at_least`` sum over this and all greater lengths. ``quantile`` is
    the fraction of documents up to this length, and ``truncated_tokens`` is the corpus token count
    with this length as the context limit. Every row repeats ``total_docs`` and ``total_tokens``.

    All input rows are counted, including duplicates and rows with a null id. Null and empty texts
    have length 0. An empty corpus yields an empty histogram.
    """
    length = col("n_tokens")
    docs_at_least = col("docs_at_least")
    sums = {"longer_docs": col("n_docs"), "longer_tokens": col("n_docs") * length}
    with ScratchSpace(docs.sparkSession) as scratch:
        lengths = token_lengths(docs, tokenizer)
        counts = scratch.table(
            lengths.groupBy("n_tokens").agg(count("*").alias("n_docs"))
        )
        totals = counts.agg(*map(F.sum, sums.values())).first()
        total_docs, total_tokens = (lit(total).cast("long") for total in totals)
        dropped_tokens = col("tokens_at_least") - length * docs_at_least
        return materialize(
            with_offsets(counts, scratch, [length.desc()], sums)
            .withColumn("docs_at_least", col("longer_docs") + sums["longer_docs"])
            .withColumn("tokens_at_least", col("longer_tokens") + sums["longer_tokens"])
            .withColumn("quantile", (total_docs - col("longer_docs")) / total_docs)
            .withColumn("truncated_tokens", total_tokens - dropped_tokens)
            .withColumns({"total_docs": total_docs, "total_tokens": total_tokens})
            .drop(*sums)
        )


def length_quantiles(histogram: DataFrame, fractions: Sequence[float]) -> DataFrame:
    """Return the smallest length whose cumulative share of documents reaches each ``fraction``."""
    decimals = lit([Decimal(str(fraction)) for fraction in fractions]).cast(
        "array<decimal(16,15)>"
    )
    cumulative_docs = col("total_docs") - col("docs_at_least") + col("n_docs")
    return (
        histogram.withColumn("fraction", explode(decimals))
        .where(cumulative_docs >= col("fraction") * col("total_docs"))
        .groupBy(col("fraction").cast("double").alias("fraction"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return corpus totals after truncation to each ``context_limit``.

    ``truncated_tokens`` counts the remaining tokens, and ``cut_docs`` the truncated documents.
    """
    limit = col("context_limit")
    longer_docs, longer_tokens = (
        coalesce(F.max(when(col("n_tokens") > limit, col(suffix_sum))), lit(0))
        for suffix_sum in ("docs_at_least", "tokens_at_least")
    )
    remaining_tokens = F.max("total_tokens") - longer_tokens + limit * longer_docs
    return (
        histogram.withColumn(
            "context_limit", explode(lit(list(limits)).cast("array<long>"))
        )
        .groupBy("context_limit")
        .agg(remaining_tokens.alias("truncated_tokens"), longer_docs.alias("cut_docs"))
    )
