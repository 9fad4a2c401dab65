"""Exact Jaccard similarity self-join on word shingles, using T-occurrence search.

Identical texts are deduplicated before the join. Texts that share a prefix shingle are assigned to
the same *cell* (candidate block), keyed by its *leader*: the text with the highest fraction of
shared shingles. Each task builds an inverted index over the cell's texts and queries it with
DivideSkip to find the pairs that meet the required overlap.

A large cell is split into chunks. The first pass searches each chunk independently, together with
the leader and a few texts sampled from other chunks, which resolves a large group of near
duplicates in linear time. The second pass searches only the texts still outside the cell's largest
group against all chunks, so no edge between different groups is missed.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    array_union,
    asc_nulls_last,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from roomloom import settings
from roomloom.llm.batches import to_record_batches, iter_sorted_groups
from roomloom.llm.corpus import (
    digest,
    doc_id,
    doc_key,
    pack_rows_with_key,
    text_or_empty,
)
from roomloom.llm.divide_skip import InvertedLists
from roomloom.llm.shingle_prefixes import profile_texts
from roomloom.operators import graph_joins
from roomloom.operators.relational import (
    join_lookup,
    disable_broadcast,
    get_top_n_per_key,
)
from roomloom.sources.workspace import ScratchSpace, materialize

SHINGLE_WIDTH = 5
THRESHOLD = 0.8
CHUNK_SHINGLES = 1 << 20

# Fixed overhead added to each text's shingle count, which bounds the number of texts per chunk.
_TEXT_WEIGHT = 256
_MIN_TEXTS_PER_CHUNK = 64
_TEXTS_PER_PROBE = 8
_TILE_KEYS = ("leader", "chunk", "query_chunk")
_LINK_SCHEMA = pa.schema(dict.fromkeys(["source", "target", "overlap"], pa.int64()))


class _TileText(NamedTuple):
    """A text in a tile. Texts in the same ``group`` are already connected and are not compared."""

    text_no: int
    group: int
    n_shingles: int
    shared: bytes
    indexed: bool
    searched: bool


def _find_links_in_tile(
    texts: list[_TileText], threshold: Fraction, spanning: bool
) -> Iterator[dict]:
    """Match each query against earlier indexed texts, by descending fraction of shared shingles."""
    texts.sort(key=lambda text: (not text.indexed, -len(text.shared) / text.n_shingles))
    n_indexed = sum(text.indexed for text in texts)
    if not n_indexed:
        return
    shingle_sets = [np.frombuffer(text.shared, np.uint64) for text in texts]
    index = InvertedLists(shingle_sets[:n_indexed])
    sizes = np.array([text.n_shingles for text in texts])
    n_shared = np.array([len(shared) for shared in shingle_sets])
    groups = np.array([text.group for text in texts])
    numerator, denominator = (threshold / (1 + threshold)).as_integer_ratio()
    for i, text in enumerate(texts):
        if not text.searched:
            continue
        preceding = slice(min(i, n_indexed))
        min_overlap = -(-(sizes[preceding] + sizes[i]) * numerator // denominator)
        is_candidate = np.minimum(n_shared[preceding], n_shared[i]) >= min_overlap
        is_candidate &= groups[preceding] != groups[i]
        if not is_candidate.any():
            continue
        for j, overlap in index.search(
            shingle_sets[i], int(min_overlap[is_candidate].min()), is_candidate
        ):
            if overlap >= min_overlap[j]:
                yield {
                    "source": text.text_no,
                    "target": texts[j].text_no,
                    "overlap": overlap,
                }
                if spanning:
                    groups[groups == groups[i]] = groups[j]
                    is_candidate &= groups[preceding] != groups[i]


class _SimilaritySearch:
    """Assigns texts to cells and runs the within-chunk and cross-chunk search passes."""

    def __init__(
        self,
        docs: DataFrame,
        scratch: ScratchSpace,
        width: int,
        threshold: float,
        chunk_shingles: int,
    ) -> None:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        self._scratch = scratch
        self._chunk_shingles = chunk_shingles
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self.texts = profile_texts(docs, scratch, width, self._threshold)

        n_shared = octet_length("shared") / 8
        postings = self.texts.select(
            "text_no",
            "n_leading",
            "prefix",
            (n_shared + _TEXT_WEIGHT).alias("weight"),
            (n_shared / col("n_shingles")).alias("commonness"),
        ).select("*", posexplode("prefix").alias("rank", "token"))
        # A matching pair's rarest shared shingle is among the leading shingles of its smaller text.
        has_candidates = (count("*") > 1) & bool_or(col("rank") < col("n_leading"))
        leader = F.max(struct("commonness", "text_no"))["text_no"]
        token_leaders = postings.groupBy("token").agg(
            leader.alias("leader"), has_candidates.alias("useful")
        )
        cell_postings = join_lookup(
            postings, token_leaders.where("useful"), ["token"], "inner"
        )
        members = scratch.table(
            cell_postings.select("leader", "text_no", "weight").distinct()
        )
        sized_members = self._measured(members, "n_texts", "fewest_chunks")
        self.members = scratch.table(
            sized_members.withColumn("n_chunks", _n_chunks(lit(1)))
        )

    def _measured(
        self, members: DataFrame, count_col: str, min_chunks_col: str
    ) -> DataFrame:
        """Add each cell's text count and the minimum number of chunks needed to hold its texts."""
        min_chunks = least(count("*"), ceil(F.sum("weight") / self._chunk_shingles))
        aggregations = count("*").alias(count_col), min_chunks.alias(min_chunks_col)
        return join_lookup(
            members, members.groupBy("leader").agg(*aggregations), ["leader"]
        )

    def within_chunks(self, spanning: bool) -> DataFrame:
        """Find edges within each chunk, including the leader and texts sampled from other chunks."""
        probe_chunk = pmod(
            xxhash64("text_no", "leader"), col("n_chunks") * _TEXTS_PER_PROBE
        )
        chunks = (
            when(col("text_no") == col("leader"), _all_chunks("n_chunks"))
            .when(
                probe_chunk < col("n_chunks"),
                array_union(_assigned_chunk("n_chunks"), array(probe_chunk)),
            )
            .otherwise(_assigned_chunk("n_chunks"))
        )
        singletons = self.members.withColumn("group", col("text_no"))
        return self._search(
            _tiled(singletons, chunks, array(lit(0)), True, True), spanning
        )

    def across_chunks(
        self, members: DataFrame, queries: DataFrame, spanning: bool
    ) -> DataFrame:
        """Match ``queries`` against all ``members`` in the same cell but a different ``group``."""
        queries = self._scratch.table(
            self._measured(queries, "n_queries", "n_query_chunks")
        )
        queries = queries.withColumn("n_chunks", _n_chunks(col("n_queries")))
        query_cells = queries.select("leader", "n_chunks", "n_query_chunks").distinct()
        candidates = join_lookup(
            members.drop("n_chunks"), query_cells, ["leader"], "inner"
        )
        index_side = _tiled(
            candidates,
            _assigned_chunk("n_chunks"),
            _all_chunks("n_query_chunks"),
            True,
            False,
        )
        query_side = _tiled(
            queries,
            _all_chunks("n_chunks"),
            _assigned_chunk("n_query_chunks"),
            False,
            True,
        )
        return self._search(index_side.unionByName(query_side), spanning)

    def _search(self, tiled: DataFrame, spanning: bool) -> DataFrame:
        threshold = self._threshold

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tiles = iter_sorted_groups(batches, _TILE_KEYS, _TileText._fields)
            edges = (
                edge
                for tile in tiles
                for edge in _find_links_in_tile(
                    [_TileText(*row) for row in tile], threshold, spanning
                )
            )
            return to_record_batches(edges, _LINK_SCHEMA)

        shingle_sets = self.texts.where("shared IS NOT NULL").select(
            "text_no", "n_shingles", "shared"
        )
        return self._scratch.table(
            tiled.join(disable_broadcast(shingle_sets), "text_no")
            .repartition(
                settings.get_shuffle_partitions(tiled.sparkSession), *_TILE_KEYS
            )
            .sortWithinPartitions(*_TILE_KEYS)
            .mapInArrow(search_partition, from_arrow_schema(_LINK_SCHEMA))
        )


def _n_chunks(n_replicated: Column) -> Column:
    """Return a cell's chunk count, given that ``n_replicated`` texts are copied to every chunk."""
    preferred_chunks = ceil(
        col("n_texts") / greatest(n_replicated, lit(_MIN_TEXTS_PER_CHUNK))
    )
    return greatest("fewest_chunks", preferred_chunks)


def _assigned_chunk(n_chunks_col: str) -> Column:
    return array(pmod(xxhash64("text_no"), col(n_chunks_col)))


def _all_chunks(n_chunks_col: str) -> Column:
    return sequence(lit(0), col(n_chunks_col) - 1)


def _tiled(
    members: DataFrame,
    chunks: Column,
    query_chunks: Column,
    is_indexed: bool,
    is_query: bool,
) -> DataFrame:
    return (
        members.withColumn("chunk", explode(chunks))
        .withColumn("query_chunk", explode(query_chunks))
        .withColumns({"indexed": lit(is_indexed), "searched": lit(is_query)})
        .select(*_TILE_KEYS, "text_no", "group", "indexed", "searched")
    )


def _with_group(texts: DataFrame, groups: DataFrame) -> DataFrame:
    group_lookup = groups.selectExpr("node AS text_no", "group_id AS group")
    return texts.join(group_lookup, "text_no", "left").withColumn(
        "group", coalesce("group", "text_no")
    )


def _exclude_largest_group(members: DataFrame) -> DataFrame:
    group_sizes = members.groupBy("leader", "group").count()
    largest = group_sizes.groupBy("leader").agg(
        F.max(struct("count", "group"))["group"].alias("group")
    )
    return join_lookup(members, largest, ["leader", "group"], "left_anti")


def _assign_groups(
    docs: DataFrame,
    scratch: ScratchSpace,
    width: int,
    threshold: float,
    chunk_shingles: int,
) -> DataFrame:
    """Return each row's ``doc_key``, ``doc_id``, ``n_shingles`` and ``group`` (connected component)."""
    search = _SimilaritySearch(docs, scratch, width, threshold, chunk_shingles)
    groups = graph_joins.groups(search.within_chunks(spanning=True), [], scratch.table)
    multi_chunk = search.members.where("n_chunks > 1")
    if not multi_chunk.isEmpty():
        members = _with_group(multi_chunk, groups)
        edges = search.across_chunks(
            members, _exclude_largest_group(members), spanning=True
        )
        if not edges.isEmpty():
            groups = graph_joins.groups(
                edges.drop("overlap").union(groups), [], scratch.table
            )
    texts = search.texts.select("text_key", "text_no", "n_shingles")
    keyed_docs = docs.select(
        doc_key(), doc_id(), digest(text_or_empty()).alias("text_key")
    )
    grouped_docs = keyed_docs.join(_with_group(texts, groups), "text_key")
    return scratch.table(
        grouped_docs.select("doc_key", "doc_id", "n_shingles", "group")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = SHINGLE_WIDTH,
    threshold: float = THRESHOLD,
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size``.

    Two rows are connected if the Jaccard similarity of their ``width``-word shingle sets is at
    least ``threshold``. ``component_id`` is the smallest ``doc_id`` in the connected component.
    ``chunk_shingles`` limits how much a task indexes at once and does not affect the result.

    A text shorter than ``width`` words has one shingle. A text that is null or has no words has
    no shingles and forms a singleton component. Duplicate rows are treated like any other duplicate
    text, and sharing an id does not connect rows. Null ids are ignored when taking the minimum, so
    ``component_id`` is null only if every id in the component is null.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        doc_groups = _assign_groups(docs, scratch, width, threshold, chunk_shingles)
        components = (
            doc_groups.where("n_shingles > 0")
            .groupBy("group")
            .agg(F.min("doc_id").alias("smallest"), count("*").alias("size"))
            .where("size > 1")
        )
        return materialize(
            join_lookup(doc_groups, components, ["group"]).select(
                "doc_id",
                "n_shingles",
                coalesce("smallest", "doc_id").alias("component_id"),
                coalesce("size", lit(1)).alias("component_size"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WIDTH,
    threshold: float = THRESHOLD,
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Keep one row, with all its columns, per component of :func:`find_near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept, with ties broken by row hash. Rows without words
    are deduplicated only when both id and text are identical.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        doc_groups = _assign_groups(docs, scratch, width, threshold, chunk_shingles)
        doc_groups = doc_groups.withColumn(
            "alone", when(col("n_shingles") == 0, col("doc_key"))
        )
        order_by = [asc_nulls_last("doc_id"), "doc_key"]
        keys_to_keep = materialize(
            get_top_n_per_key(
                doc_groups, ["group", "alone"], order_by, 1, "rank"
            ).select("doc_key")
        )
    hashed = pack_rows_with_key(docs).withColumn(
        "hash", xxhash64(col("row").cast("string"))
    )
    deduplicated = get_top_n_per_key(hashed, ["doc_key"], ["hash"], 1, "rank")
    return deduplicated.join(keys_to_keep, "doc_key", "left_semi").select("row.*")


def find_similar_pairs(
    docs: DataFrame,
    width: int = SHINGLE_WIDTH,
    threshold: float = THRESHOLD,
    chunk_shingles: int = CHUNK_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a membership table for exact duplicates.

    Each text is represented by its smallest ``doc_id``. The pairs have ``first_id``, ``second_id``,
    ``overlap`` and ``jaccard``; the membership table maps ``doc_id`` to ``representative_id``.
    Unlike the group output, the number of pairs is quadratic in the size of a near-duplicate group.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        search = _SimilaritySearch(docs, scratch, width, threshold, chunk_shingles)
        multi_chunk = search.members.where("n_chunks > 1").withColumn(
            "group", col("text_no")
        )
        edges = search.within_chunks(False).union(
            search.across_chunks(multi_chunk, multi_chunk, False)
        )
        endpoints = {
            "source": least("source", "target"),
            "target": greatest("source", "target"),
        }
        edges = edges.withColumns(endpoints).distinct()

        keyed_docs = scratch.table(
            docs.select(doc_id(), digest(text_or_empty()).alias("text_key"))
        )
        representatives = keyed_docs.groupBy("text_key").agg(
            F.min("doc_id").alias("representative_id")
        )
        texts = search.texts.join(representatives, "text_key")
        for side in endpoints:
            text_info = struct(col("representative_id").alias("id"), "n_shingles")
            edges = edges.join(
                texts.select(col("text_no").alias(side), text_info.alias(side[0])), side
            )
        union_size = col("s.n_shingles") + col("t.n_shingles") - col("overlap")
        ids = array_sort(array("s.id", "t.id"))
        pairs = edges.select(
            ids[0].alias("first_id"),
            ids[1].alias("second_id"),
            "overlap",
            (col("overlap") / union_size).alias("jaccard"),
        )
        membership = join_lookup(keyed_docs, representatives, ["text_key"]).drop(
            "text_key"
        )
        return materialize(pairs), materialize(membership)
