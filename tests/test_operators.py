"""Tests for DataFrame operators against brute-force Python reference implementations."""

import itertools
import json
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit

from roomloom import settings
from roomloom.operators.cleanse import CleansingRules, Override, cleanse
from roomloom.operators.graph import (
    connected_components,
    find_cycle_members,
    shortest_paths,
)
from roomloom.operators.intervals import merge_intervals
from roomloom.operators.nest import nest, with_json
from roomloom.operators.quantiles import exact_percentile
from roomloom.operators.relational import generate_pairs_by_key
from roomloom.operators.spelling import find_best_fuzzy_matches
from roomloom.sources.workspace import materialize

RULES = CleansingRules(("id",), ("day",), "site", (Override("S", "id", " 1", "X1"),))


def table(spark, rows, schema):
    return materialize(spark.createDataFrame(list(rows), schema))


def collect_multiset(df):
    return Counter(map(tuple, df.collect()))


def test_cleanse_matches_columns_case_insensitively_and_skips_exempt_columns(spark):
    schema = "SITE string, Id string, Day string, `a.b` string, n int"
    feed_df = table(
        spark, [("S", " 1", "1/2", "1/2", 1), ("T", " 1/", None, "", 2)], schema
    )
    expected = [("S", "X1", "1/2", "12", 1), ("T", "1%", None, None, 2)]
    assert collect_multiset(cleanse(feed_df, RULES)) == Counter(expected)


def test_override_requires_scope_column(spark):
    with pytest.raises(ValueError, match="site"):
        cleanse(spark.sql("SELECT 'x' AS id"), RULES)
    assert cleanse(spark.sql("SELECT '<x>' AS other"), RULES).first().other == "x"


def test_nest_handles_skewed_and_unskewed_keys_consistently(spark):
    parents = (
        [("hot", 1)] * 3000
        + [(None, 1)] * 3000
        + [("hot", 2), ("plain", 1), ("bare", 1)]
    )
    children = [
        ("hot", 1, 2),
        ("hot", 1, 1),
        ("plain", 1, 3),
        (None, 1, 4),
        ("orphan", 1, 5),
    ]
    children_df = table(spark, children, "name string, run int, items int")
    nested_df = nest(
        table(spark, parents, "name string, run long"), [children_df], ["name", "run"]
    )
    expected_items = {("hot", 1): "[1, 2]", ("plain", 1): "[3]"}
    actual = collect_multiset(
        nested_df.withColumn("items", col("items").cast("string"))
    )
    assert actual == Counter((*key, expected_items.get(key)) for key in parents)


def test_json_uses_shortest_float_representation(spark):
    normal_bits = np.random.default_rng(0).integers(1 << 23, 255 << 23, 3000, np.uint32)
    numbers = normal_bits.view(np.float32)
    floats_df = table(spark, [(float(number),) for number in numbers], "x float")
    for number, document in with_json(floats_df, "document", ["x"]).collect():
        assert json.loads(document)["x"] == float(str(np.float32(number)))


def test_merging_intervals(spark):
    rng = random.Random(0)
    rows = [
        (0, start, start + rng.randint(0, 6)) for start in rng.choices(range(400), k=90)
    ]
    covered_points = sorted(
        {point for _, start, end in rows for point in range(start, end + 1)}
    )
    expected = Counter()
    for _, group in itertools.groupby(
        enumerate(covered_points), lambda pair: pair[1] - pair[0]
    ):
        points = [point for _, point in group]
        expected[
            0, points[0], points[-1], sum(start in points for _, start, _ in rows)
        ] += 1
    intervals_df = table(spark, rows, "key int, start int, end int")
    assert collect_multiset(merge_intervals(intervals_df, ["key"], lit(1))) == expected


@pytest.mark.parametrize("percent", [1, 50, 100])
def test_exact_percentile(spark, percent):
    rng = random.Random(0)
    groups = {
        size: sorted(rng.choices(range(100), k=size)) for size in (1, 2, 3, 100, 501)
    }
    df = table(
        spark, [(key, v) for key in groups for v in groups[key]], "key int, v int"
    )
    result_df = exact_percentile(df, ["key"], "v", percent, lambda v: floor(v / 10))
    assert dict(result_df.collect()) == {
        n: vs[-(-n * percent // 100) - 1] for n, vs in groups.items()
    }


@pytest.mark.parametrize("tile_pairs", [1, 50, 10_000])
def test_generate_pairs_by_key_emits_each_pair_once(spark, configure, tile_pairs):
    configure({settings.MAX_TASK_PAIRS: tile_pairs})
    sizes = (1, 2, 30)
    df = table(
        spark, [(size, n) for size in sizes for n in range(size)], "key int, member int"
    )
    expected = [
        (n, *pair) for n in sizes for pair in itertools.combinations(range(n), 2)
    ]
    assert collect_multiset(generate_pairs_by_key(df, ["key"], "member")) == Counter(
        expected
    )


def reference_edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, y in enumerate(b):
            costs.append(
                min(prev_costs[j] + (x != y), prev_costs[j + 1] + 1, costs[j] + 1)
            )
    return costs[-1]


@pytest.mark.parametrize("numbered_words", [0, 400])
def test_find_best_fuzzy_matches(spark, numbered_words):
    rng = random.Random(0)
    words = {
        f"plan {rng.randrange(10 ** rng.randint(3, 6))}" for _ in range(numbered_words)
    }
    for length in (1, 4, 9, 62, 64, 66, 90):
        base_chars = rng.choices("ab😀", k=length)
        for _ in range(15):
            chars = list(base_chars)
            for _ in range(rng.randint(0, 3)):
                index = rng.randint(0, len(chars))
                chars[index : index + rng.randint(0, 1)] = rng.choice(["", "a", "é"])
            words.add("".join(chars))
    ranked = rng.sample(sorted(words), len(words))

    def find_expected_match(word):
        candidates = (
            (r, other)
            for r, other in enumerate(ranked)
            if abs(len(other) - len(word)) <= 2
        )
        return next(
            (r, d)
            for r, other in candidates
            if (d := reference_edit_distance(word, other)) <= 2
        )

    matches_df = find_best_fuzzy_matches(
        table(spark, enumerate(ranked), "rank int, word string")
    )
    assert collect_multiset(matches_df) == Counter(
        (word, *find_expected_match(word)) for word in ranked
    )


def compute_all_pairs_distances(edges):
    """Compute all-pairs shortest path lengths by relaxing edges until convergence."""
    hops, changed = dict.fromkeys(edges, 1), True
    while changed:
        changed = False
        for (a, b), (c, d) in itertools.product(list(hops), edges):
            if b == c and hops[a, b] + 1 < hops.get((a, d), len(edges) + 1):
                hops[a, d], changed = hops[a, b] + 1, True
    return hops


@pytest.mark.parametrize("most_links", [0, 1000])
def test_graph_operators_match_reference(spark, configure, most_links):
    configure({settings.MAX_TASK_LINKS: most_links})
    rng = random.Random(0)
    node_ids = [str(n) for n in rng.sample(range(100), 34)]
    graphs = {
        "chain": set(itertools.pairwise(node_ids)),
        "ring": set(itertools.pairwise([*node_ids[:9], node_ids[0]])),
        "hub": {(spoke, "z") for spoke in node_ids},
        "loop": {("a", "a")},
        "random": {tuple(rng.choices(node_ids, k=2)) for _ in range(30)},
    }
    rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    edges_df = table(spark, rows, "graph string, source string, target string")

    paths = Counter()
    cycles = Counter()
    components = Counter()
    for name, edges in graphs.items():
        distances = compute_all_pairs_distances(edges)
        paths.update((name, *pair, hops) for pair, hops in distances.items())
        for node in (a for a, b in distances if a == b):
            scc_nodes = [b for a, b in distances if a == node and (b, a) in distances]
            cycles[
                name, node, min(scc_nodes), len(scc_nodes), distances[node, node]
            ] += 1
        undirected_distances = compute_all_pairs_distances(
            edges | {edge[::-1] for edge in edges}
        )
        root_by_node = dict(sorted(undirected_distances, reverse=True))
        components.update(
            (name, node, root) for node, root in root_by_node.items() if root != node
        )
    assert collect_multiset(shortest_paths(edges_df, ["graph"])) == paths
    assert collect_multiset(find_cycle_members(edges_df, ["graph"])) == cycles
    assert collect_multiset(connected_components(edges_df, ["graph"])) == components


def test_cycle_detection_on_long_chain_does_not_compute_all_paths(spark, monkeypatch):
    monkeypatch.delattr("roomloom.operators.graph_joins.paths")
    chain_df = spark.range(50_000).selectExpr(
        "1 AS g", "string(id) source", "string(id + 1) target"
    )
    edges_df = materialize(chain_df.union(spark.sql("VALUES (1, '30002', '30000')")))
    actual = sorted(map(tuple, find_cycle_members(edges_df, ["g"]).collect()))
    assert actual == [(1, str(node), "30000", 3, 3) for node in range(30_000, 30_003)]
