"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is a Parquet table of postings ``(term, doc_key, position)``. Each task writes the
postings of its own documents as one segment, clustered by term, so the build needs no shuffle and
a frequent term's posting list is spread across all segments. Searches start from their rarest
terms. Only built-in DataFrame functions are used.
"""

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    forall,
    get,
    inline,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from roomloom.llm.corpus import doc_id, doc_key, text_or_empty
from roomloom.operators.relational import (
    broadcast_if_small,
    join_lookup,
    disable_broadcast,
)
from roomloom.sources.workspace import ScratchSpace, materialize

# A term is a run of ASCII letters, digits and non-ASCII characters. Delimiters are listed one by
# one because Java uses a lookup table for listed characters but tests ranges sequentially.
TERM = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


class PositionalIndex(NamedTuple):
    """The stored ``postings`` and the ``documents`` (doc_key, doc_id, text) they reference."""

    postings: DataFrame
    documents: DataFrame


def _fold_ascii_case(text: Column) -> Column:
    """Lowercase only A to Z, using the much faster ``lower`` when the text is pure ASCII."""
    fallback = translate(text, ascii_uppercase, ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(fallback)


def extract_terms(text: Column) -> Column:
    """Tokenize a text into index terms."""
    return regexp_extract_all(_fold_ascii_case(text), lit(TERM), 0)


def _select_documents(docs: DataFrame) -> DataFrame:
    return docs.select(doc_key(), doc_id(), text_or_empty().alias("text"))


def build_index(docs: DataFrame, folder: str | None = None) -> PositionalIndex:
    """Write the postings for all documents to a new folder. Positions are zero-based."""
    documents = _select_documents(docs)
    raw_terms = regexp_extract_all("text", lit(TERM), 0)
    postings = (
        documents.select("doc_key", posexplode(raw_terms).alias("position", "term"))
        .select(_fold_ascii_case(col("term")).alias("term"), "doc_key", "position")
        .sortWithinPartitions(F.hash("term"))
    )
    return PositionalIndex(materialize(postings, folder), documents)


def open_index(docs: DataFrame, folder: str) -> PositionalIndex:
    """Load the index that :func:`build_index` wrote for these documents."""
    return PositionalIndex(
        docs.sparkSession.read.parquet(folder), _select_documents(docs)
    )


def _get_postings(index: PositionalIndex, terms: DataFrame) -> DataFrame:
    distinct_terms = broadcast_if_small(terms.select("term").distinct())
    return index.postings.join(distinct_terms, "term", "left_semi")


def _select_rarest_terms(
    index: PositionalIndex, queries: DataFrame, max_terms: int
) -> DataFrame:
    """Return each query's ``rarest`` terms, dropping queries with a term not in the corpus."""
    terms = queries.select("query_id", posexplode("terms").alias("offset", "term"))
    frequencies = (
        _get_postings(index, terms).groupBy("term").agg(count("*").alias("frequency"))
    )
    by_frequency = sort_array(collect_list(struct("frequency", "offset", "term")))
    return (
        join_lookup(terms, frequencies, ["term"])
        .groupBy("query_id")
        .agg(F.slice(by_frequency, 1, max_terms).alias("rarest"))
        .where(col("rarest")[0]["frequency"].isNotNull())
    )


def phrase_matches(
    index: PositionalIndex,
    queries: DataFrame,
    scratch: ScratchSpace,
    n_posting_lists: int = 3,
) -> DataFrame:
    """Find every exact phrase match of each query's ``terms``.

    The posting lists of a query's rarest terms are shifted back by their offsets in the phrase and
    intersected. The few remaining start positions are verified against the text, which is cheaper
    than joining the long posting lists of the other terms.

    ``queries`` must have a unique ``query_id`` and is read several times. The result has one row
    per ``query_id``, ``doc_key`` and ``start``, with the ``doc_id``, the exclusive ``end`` and the
    document's ``n_words``. A query without terms has no matches.
    """
    plans = scratch.table(_select_rarest_terms(index, queries, n_posting_lists))
    postings = scratch.table(_get_postings(index, plans.select(inline("rarest"))))
    rarest = col("rarest")[0]
    starts = postings.join(
        broadcast_if_small(plans), col("term") == rarest["term"]
    ).select(
        "query_id",
        "rarest",
        "doc_key",
        (col("position") - rarest["offset"]).alias("start"),
    )
    for rank in range(1, n_posting_lists):
        entry = coalesce(get("rarest", rank), rarest)
        expected = {"term": entry["term"], "position": col("start") + entry["offset"]}
        starts = starts.withColumns(expected).join(
            disable_broadcast(postings), ["doc_key", "position", "term"], "left_semi"
        )
    candidates = scratch.table(
        starts.where("start >= 0")
        .join(broadcast_if_small(queries.select("query_id", "terms")), "query_id")
        .groupBy("doc_key")
        .agg(collect_set(struct("query_id", "start", "terms")).alias("candidates"))
    )
    phrase_length = size("terms")
    return (
        index.documents.join(
            broadcast_if_small(candidates.select("doc_key")), "doc_key", "semi"
        )
        .join(disable_broadcast(candidates), "doc_key")
        .select(
            "doc_key", "doc_id", "candidates", extract_terms(col("text")).alias("words")
        )
        .select("doc_key", "doc_id", "words", inline("candidates"))
        .where(
            forall(
                transform("terms", _term_matches_at_offset), lambda is_match: is_match
            )
        )
        .withColumns({"end": col("start") + phrase_length, "n_words": size("words")})
        .select("query_id", "doc_key", "doc_id", "start", "end", "n_words")
        .distinct()
    )


def _term_matches_at_offset(term: Column, offset: Column) -> Column:
    return term.eqNullSafe(get("words", col("start") + offset))


def proximity_matches(
    index: PositionalIndex, queries: DataFrame, scratch: ScratchSpace, span: int
) -> DataFrame:
    """Find windows of ``span`` words that contain all distinct ``terms`` of a query, in any order.

    Every matching window contains the query's rarest term, so the other posting lists are probed
    only near that term's postings. Each query term position that starts a matching window yields
    one row: ``query_id``, ``doc_key``, ``doc_id``, ``start`` and the earliest ``end``.
    """
    if span < 1:
        raise ValueError("span must be at least 1")
    position = col("position")
    anchor = col("anchor")
    start = col("start")
    query_terms = queries.select("query_id", array_distinct("terms").alias("terms"))
    plans = scratch.table(
        _select_rarest_terms(index, query_terms, 1)
        .join(query_terms, "query_id")
        .select("query_id", "terms", col("rarest")[0]["term"].alias("term"))
    )
    postings = _get_postings(index, plans.select(explode("terms").alias("term")))
    postings = postings.withColumn("zone", floor(position / span))
    probes = (
        postings.join(broadcast_if_small(plans), "term")
        .withColumnRenamed("position", "anchor")
        .withColumn("zone", explode(sequence(col("zone") - 1, col("zone") + 1)))
        .withColumn("n_terms", size("terms"))
        .withColumn("term", explode("terms"))
    )
    nearby_postings = (
        probes.join(disable_broadcast(postings.distinct()), ["doc_key", "zone", "term"])
        .where(F.abs(position - anchor) < span)
        .groupBy("query_id", "doc_key", "anchor", "n_terms")
        .agg(collect_set(struct("position", "term")).alias("near"))
    )
    window_keys = ["query_id", "doc_key", "start", "n_terms"]
    return (
        nearby_postings.withColumn("start", explode("near.position"))
        .where(start <= anchor)
        .select(*window_keys, inline("near"))
        .where(position.between(start, start + span - 1))
        .groupBy(*window_keys, "term")
        .agg(F.min(position).alias("position"))
        .groupBy(*window_keys)
        .agg(count("*").alias("found"), (F.max(position) + 1).alias("end"))
        .where("found = n_terms")
        .join(index.documents.select("doc_key", "doc_id").distinct(), "doc_key")
        .select("query_id", "doc_key", "doc_id", "start", "end")
    )
