"""Test line deduplication against a brute-force, all-pairs edit distance reference."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from roomloom import settings
from roomloom.llm import edit_distance, edit_join, edit_sieve, edit_tiles
from roomloom.llm.edit_distance import are_close, verify_pairs, edit_distance_within
from roomloom.llm.edit_segments import (
    EditTolerance,
    to_char_bytes,
    select_positional_grams,
)
from roomloom.llm.line_dedup import dedup_lines, repeated_lines
from roomloom.sources.workspace import ScratchSpace
from tests.llm.corpora import to_multiset, generate_text, table, split_words


def reference_edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, right in enumerate(b, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (left != right)
            )
    return row[-1]


def apply_random_edits(rng, line, n_edits, alphabet="abé😀"):
    for _ in range(n_edits):
        pos = rng.randint(0, len(line))
        line = line[:pos] + rng.choice(["", *alphabet]) + line[pos + rng.randrange(2) :]
    return line


def reference_dedup(docs, max_edits, min_length):
    def is_near_duplicate(a, b):
        comparable = (
            min(len(a), len(b)) >= min_length and abs(len(a) - len(b)) <= max_edits
        )
        return comparable and reference_edit_distance(a, b) <= max_edits

    seen = set()
    for doc_id, text in sorted(docs):
        retained_lines, n_exact, n_near = [], 0, 0
        for line in text.split("\n"):
            if line in seen:
                n_exact += 1
            elif split_words(line) and any(
                is_near_duplicate(line, other) for other in seen
            ):
                n_near += 1
            else:
                retained_lines.append(line)
            seen |= {line} if split_words(line) else set()
        yield doc_id, text.count("\n") + 1, n_exact, n_near, "\n".join(retained_lines)


def test_banded_edit_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(20_000):
        a = "".join(rng.choices("ab", k=rng.randrange(14)))
        b = apply_random_edits(rng, a, rng.randrange(6), "ab😀")
        max_edits = rng.randrange(5)
        distance = reference_edit_distance(a, b)
        assert edit_distance_within(a, b, max_edits) == (
            distance if distance <= max_edits else None
        )


@pytest.mark.parametrize(
    ("max_edits", "tile_chars"), [(2, edit_join.TILE_CHARS), (3, 600)]
)
def test_dedup_matches_brute_force(spark, configure, max_edits, tile_chars):
    configure({settings.MAX_BROADCAST_BYTES: tile_chars})
    rng = random.Random(max_edits)
    lines = [
        "",
        "  ",
        *("".join(rng.choices("abé😀 ", k=rng.randint(6, 24))) for _ in range(12)),
    ]
    for _ in range(330):
        lines.append(apply_random_edits(rng, rng.choice(lines), rng.randrange(6)))
    rng.shuffle(lines)
    docs = [(n, "\n".join(lines[n : n + 5])) for n in range(0, len(lines), 5)]
    result_df = dedup_lines(table(spark, docs[::-1]), max_edits, 10, tile_chars)
    expected = list(reference_dedup(docs, max_edits, 10))
    assert to_multiset(result_df) == to_multiset(expected)
    assert sum(row[3] for row in expected) > 50


def test_removes_paragraph_with_one_word_replaced(spark):
    words = generate_text(random.Random(5), 150).split()
    original = " ".join(words)
    edited = " ".join([*words[:70], "replacement", *words[71:]])
    result_df = dedup_lines(table(spark, [(1, original), (2, f"title\n{edited}")]))
    assert to_multiset(result_df) == to_multiset(
        [(1, 1, 0, 0, original), (2, 2, 0, 1, "title")]
    )


@pytest.mark.parametrize("tile_chars", [edit_join.TILE_CHARS, 300])
def test_edit_threshold_is_five_percent_of_longer_line(spark, tile_chars):
    rng, docs, expected = random.Random(6), [], []
    for length in [*range(33, 130), 161, 162, 179, 180, 360, 361, 379, 380, 919, 3000]:
        max_edits = max(2, length // 20)
        for n_edits, replacements in product(
            [max_edits, max_edits + 1], [["#"], [""], ["#", ""]]
        ):
            # Spread the synthetic edits evenly to leave as few segments intact as possible.
            line = rng.choices("abcdefghijklmnopé😀", k=length)
            edited = line.copy()
            for segment in rng.sample(range(max_edits + 1), n_edits):
                edited[length * (2 * segment + 1) // (2 * max_edits + 2)] = rng.choice(
                    replacements
                )
            if n_edits == max_edits:
                expected.append((len(docs), 1, False, len(docs), 0))
            docs.append(
                (len(docs), "\n".join(map("".join, rng.sample([line, edited], 2))))
            )
    duplicates_df = repeated_lines(table(spark, docs), tile_chars=tile_chars).drop(
        "doc_key"
    )
    assert to_multiset(duplicates_df) == to_multiset(expected)


def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(4)
    tiled_row_counts = []
    original_tiled = edit_join._tiled

    def spy_tiled(members, tile_chars):
        tiled_row_counts.append(
            (tiled_df := original_tiled(members, tile_chars)).count()
        )
        return tiled_df

    monkeypatch.setattr(edit_join, "_tiled", spy_tiled)
    lines = [
        f"{'the same long opening ' * 5}{rng.getrandbits(160):040x}"
        for _ in range(5000)
    ]
    docs = [*enumerate(lines), (5000, f"{lines[7][:-9]}?{lines[7][-8:]}")]
    duplicates_df = repeated_lines(table(spark, docs), tile_chars=20_000).drop(
        "doc_key"
    )
    assert duplicates_df.collect() == [(5000, 0, False, 7, 0)]
    assert tiled_row_counts[0] < 10 * len(lines)


def test_dedup_handles_edge_case_rows(spark):
    long_line = generate_text(random.Random(1), 60_000)
    docs = [
        (None, "same\nown"),
        (2, "same\n\nsame"),
        (2, "same\n\nsame"),
        (3, None),
        (4, ""),
    ]
    docs += [(5, long_line), (6, f"x\n{long_line[:-9]}?{long_line[-9:]}")]
    assert to_multiset(dedup_lines(table(spark, docs))) == to_multiset(
        [
            (None, 2, 1, 0, "own"),
            *[(2, 3, 1, 0, "same\n")] * 2,
            (3, 0, 0, 0, None),
            (4, 1, 0, 0, ""),
            (5, 1, 0, 0, long_line),
            (6, 2, 0, 1, "x"),
        ]
    )


def test_duplicate_lines_reference_their_earliest_match(spark):
    line = "a line that is long enough to be compared"
    docs = [(1, f"title\n{line}"), (2, f"{line}!"), (3, f"{line}!\n{line}!!!")]
    duplicates_df = repeated_lines(table(spark, docs)).drop("doc_key")
    assert to_multiset(duplicates_df) == to_multiset(
        [(2, 0, False, 1, 1), (3, 0, True, 2, 0), (3, 1, False, 2, 0)]
    )


def test_dedup_handles_empty_input(spark):
    assert dedup_lines(table(spark, [])).isEmpty()


def test_near_duplicate_fast_path_matches_edit_distance():
    rng = random.Random(7)
    for _ in range(2000):
        a = "".join(rng.choices(rng.choice(["ab", "abcdefé😀 "]), k=rng.randrange(600)))
        b = apply_random_edits(rng, a, rng.randrange(12))
        distance = edit_distance_within(a, b, 12)
        assert are_close(a, b, distance)
        assert not distance or not are_close(a, b, distance - 1)


def test_prefilter_emits_grams_only_for_candidate_lines(spark):
    rng = random.Random(8)
    lines = [f"{rng.getrandbits(1600):0400x}" for _ in range(500)]
    rows = [*enumerate(lines), (500, f"?{lines[7]}"), *enumerate(lines)]
    lines_df = spark.createDataFrame(rows, "line_key long, line string")
    grams = edit_sieve.sifted_grams(
        lines_df, EditTolerance(2, 20), 401, 5 << 20
    ).collect()
    assert {row.line_key for row in grams} == {7, 500}
    assert len(grams) == 2 * 20


def test_oversized_bucket_preserves_all_candidates(monkeypatch):
    rng = random.Random(9)
    tolerance = EditTolerance(2, 20)
    line = f"{rng.getrandbits(1600):0400x}"
    near_duplicates = [apply_random_edits(rng, line, 10) for _ in range(30)]
    lines = pa.record_batch({"line_key": range(30), "line": near_duplicates})
    record_dtype = np.dtype(
        [("word", "u8"), ("line_key", "i8"), ("head", "u2"), ("length", "u2")]
    )
    records, _ = edit_sieve._build_gram_records(lines, tolerance, 19, record_dtype)

    def collect_candidates():
        batches = edit_sieve._filter_bucket(
            iter(np.array_split(records, 5)), 3, tolerance
        )
        return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]

    filtered_rows = collect_candidates()
    monkeypatch.setattr(edit_sieve, "_MOST_HELD_GRAMS", len(records) // 2)
    assert {row[1] for row in filtered_rows} == set(range(30))
    assert set(filtered_rows) < set(collect_candidates())
    assert len(collect_candidates()) == 4 * len(records)


def test_vectorized_verification_matches_scalar_edit_distance():
    rng, pairs, expected = random.Random(10), [], []
    for _ in range(1500):
        a = "".join(rng.choices(rng.choice(["ab", "abcdefé😀 "]), k=rng.randrange(300)))
        b = apply_random_edits(
            rng, a[rng.choice([0, 0, 30, 60]) :], rng.randrange(rng.choice([5, 100]))
        )
        distance = edit_distance_within(a, b, 200)
        for max_edits in range(max(0, distance - 1), distance + 2):
            pairs.append((*rng.sample([a, b], 2), max_edits))
            expected.append(distance <= max_edits)
    assert verify_pairs(pairs).tolist() == expected


def make_near_duplicates(rng):
    """Generate edited copies of a paragraph and a repeated phrase, many at the edit threshold."""
    originals = [generate_text(rng, 100)[:200], "and so on, " * 20]
    variants = (
        apply_random_edits(rng, rng.choice(originals), rng.randrange(16))
        for _ in range(300)
    )
    return list(dict.fromkeys(variants))


def reference_first_matches(lines):
    for n, line in enumerate(lines):
        for m, other in enumerate(lines[:n]):
            if (
                edit_distance_within(line, other, max(len(line), len(other)) // 20)
                is not None
            ):
                yield n, 0, False, m, 0
                break


def test_near_duplicates_are_not_joined_per_shared_segment(spark, monkeypatch):
    lines = make_near_duplicates(random.Random(11))
    probe_counts = []
    original_bucket_members = edit_join._bucket_members

    def spy_bucket_members(segments, probes, tolerance):
        probe_counts.append(probes.count())
        return original_bucket_members(segments, probes, tolerance)

    monkeypatch.setattr(edit_join, "_bucket_members", spy_bucket_members)
    duplicates_df = repeated_lines(
        table(spark, [*enumerate(lines)]), tile_chars=20_000
    ).drop("doc_key")
    assert to_multiset(duplicates_df) == to_multiset(
        list(reference_first_matches(lines))
    )
    assert sum(probe_counts) < 10 * len(lines)


def test_oversized_bucket_fallback_matches_reference(spark, monkeypatch):
    def prefilter_without_join(*args, join):
        return edit_sieve.sifted_grams(*args).withColumn(
            "segment", lit(None).cast("long")
        )

    monkeypatch.setattr(edit_join, "sifted_grams", prefilter_without_join)
    lines = make_near_duplicates(random.Random(12))
    duplicates_df = repeated_lines(table(spark, [*enumerate(lines)])).drop("doc_key")
    assert to_multiset(duplicates_df) == to_multiset(
        list(reference_first_matches(lines))
    )


def test_vectorized_verification_handles_wide_bands_and_large_alphabets(monkeypatch):
    rng, pairs, expected = random.Random(13), [], []
    for _ in range(300):
        alphabet = rng.choice(["ab", "".join(map(chr, range(0x4E00, 0x5000)))])
        a = "".join(rng.choices(alphabet, k=rng.randrange(300, 900)))
        b = apply_random_edits(
            rng, a[rng.choice([0, 60, 130]) :], rng.randrange(1, 200), alphabet
        )
        distance = edit_distance_within(a, b, 400)
        for max_edits in range(max(0, distance - 1), distance + 2):
            pairs.append((*rng.sample([a, b], 2), max_edits))
            expected.append(distance <= max_edits)
    monkeypatch.setattr(edit_distance, "_FEWEST_ABREAST", 1)
    monkeypatch.delattr(edit_distance, "are_close")
    assert verify_pairs(pairs).tolist() == expected


def test_probes_only_first_occurrence_of_exact_duplicates(spark, monkeypatch):
    line = "a line that is long enough to be compared"
    probed_lines = []

    def spy_sifted_grams(lines, *args, join):
        probed_lines.extend(row.line for row in lines.collect())
        return edit_sieve.sifted_grams(lines, *args, join=join)

    monkeypatch.setattr(edit_join, "sifted_grams", spy_sifted_grams)
    docs = [(1, line), (2, line), (3, f"{line}!\n{line}!")] * 2
    result_df = dedup_lines(table(spark, docs))
    assert to_multiset(result_df) == to_multiset(
        [(1, 1, 0, 0, line), (2, 1, 1, 0, ""), (3, 2, 1, 1, "")] * 2
    )
    assert sorted(probed_lines) == [line, f"{line}!"]


def test_tile_prunes_unrelated_paragraphs_before_alignment(monkeypatch):
    rng, aligned_pairs = random.Random(14), []

    def spy_close_among(texts, pairs, max_edits):
        aligned_pairs.extend(pairs.T.tolist())
        return edit_distance.close_among(texts, pairs, max_edits)

    monkeypatch.setattr(edit_tiles, "close_among", spy_close_among)
    lines = ["".join(rng.choices("etaoinshrd ", k=1000)) for _ in range(50)]
    lines.append(f"?{lines[7]}")
    tile = dict.fromkeys(edit_tiles.TILE_KEYS, 0) | {"indexed": True, "probing": True}
    batch = pa.RecordBatch.from_pylist(
        [tile | {"place": n, "line": x} for n, x in enumerate(lines)]
    )
    (matches,) = edit_tiles.near_repeats_in(iter([batch]), EditTolerance(2, 20))
    assert matches.to_pylist() == [{"place": 50, "earlier": 7}]
    assert aligned_pairs == [[50, 7]]


def test_bigram_lower_bound_never_exceeds_edit_distance():
    rng, lines = random.Random(15), []
    for _ in range(1000):
        line = "".join(
            rng.choices(rng.choice(["a", "ab", "abcdefé😀 "]), k=rng.randrange(9, 700))
        )
        lines += [line, apply_random_edits(rng, line, rng.randrange(9))]
    char_bytes, offsets = to_char_bytes(pa.array(lines))
    pairs = np.arange(len(lines)).reshape(-1, 2).T
    signatures = edit_tiles._bigram_signatures(char_bytes, offsets)
    distances = [edit_distance_within(lines[a], lines[b], 8) for a, b in pairs.T]
    assert (
        edit_tiles._edit_distance_lower_bounds(signatures, np.diff(offsets), pairs)
        <= distances
    ).all()


@pytest.mark.parametrize("run", [5, 10, 15, 16, 17, 19])
def test_grams_are_unchanged_when_batched_with_very_long_line(run):
    rng = random.Random(16)
    tolerance = EditTolerance(2, 20)
    line, long_line = ("".join(rng.choices("abcé ", k=size)) for size in (500, 300_000))
    single_grams = select_positional_grams(pa.array([line]), tolerance, run)
    batched_grams = select_positional_grams(pa.array([long_line, line]), tolerance, run)
    assert (
        batched_grams.hashes[batched_grams.counts[0] :].tolist()
        == single_grams.hashes.tolist()
    )


def test_supports_line_keys_wider_than_32_bits(spark):
    lines = make_near_duplicates(random.Random(17))[:80]
    batch_bytes = spark.conf.get(edit_join._BATCH_BYTES_CONF)
    rows = [(n << 32, n, line, len(line)) for n, line in enumerate(lines)]
    lines_df = spark.createDataFrame(
        rows, "line_key long, place long, line string, length int"
    )
    with ScratchSpace(spark) as scratch:
        duplicates_df = edit_join.find_near_duplicate_lines(
            lines_df, scratch, 2, 30, 20
        )
        assert to_multiset(duplicates_df) == to_multiset(
            [(row[0], row[3]) for row in reference_first_matches(lines)]
        )
    assert spark.conf.get(edit_join._BATCH_BYTES_CONF) == batch_bytes


def test_prefilter_ignores_segment_matches_outside_shift_window(spark):
    rng = random.Random(18)
    line, other = (f"{rng.getrandbits(1600):0400x}" for _ in range(2))
    rows = [(0, line), (1, other[:5] + line[:19] + other[24:])]
    lines_df = spark.createDataFrame(rows, "line_key long, line string")
    assert edit_sieve.sifted_grams(lines_df, EditTolerance(2, 20), 400, 800).isEmpty()


def test_finds_all_pairs_at_maximum_segment_shift(spark):
    rng, docs = random.Random(19), []
    for n in range(2000):
        # Use the full edit budget, with deletions on one side and insertions on the other.
        line = rng.choices("abcdefghijklmnopé", k=rng.randrange(33, 500))
        max_edits = max(2, len(line) // 20)
        edited = line.copy()
        segments = (rng.sample if n % 2 else rng.choices)(
            range(max_edits + 1), k=max_edits
        )
        n_insertions = rng.randint(0, max_edits // 2)
        for edit_index, segment in enumerate(
            sorted(segments, reverse=rng.random() < 0.5)
        ):
            pos = len(line) * segment // (max_edits + 1) + rng.randrange(10)
            edited[pos] = f"{edited[pos]}#" if edit_index < n_insertions else ""
        docs.append((n, "\n".join(map("".join, rng.sample([line, edited], 2)))))
    duplicates_df = repeated_lines(table(spark, docs)).drop("doc_key")
    assert to_multiset(duplicates_df) == to_multiset(
        [(n, 1, False, n, 0) for n, _ in docs]
    )
