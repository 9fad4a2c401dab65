"""Tests for scalar functions against hand-computed values and Python reference implementations."""

import csv
import hashlib
import io
import itertools
import time
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, struct, transform

from roomloom.functions import casts, delimited, markup, periods, text
from roomloom.functions.vectors import hash_embedding

MIN, MAX = periods.OPEN_START, periods.OPEN_END


def apply(spark, column_fn, inputs):
    """Evaluate a column function on each input, given as a string or a tuple of strings."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    column_names = [f"c{index}" for index in range(len(rows[0]))]
    df = spark.createDataFrame(
        rows, ", ".join(f"{name} string" for name in column_names)
    )
    return [row[0] for row in df.select(column_fn(*map(col, column_names))).collect()]


def assert_cases(spark, column_fn, cases):
    assert dict(zip(cases, apply(spark, column_fn, cases))) == cases


def test_cleansing_text(spark):
    cases = {
        r"a\b": "ab",
        r"a\\b": r"a\b",
        r"a\\\b": r"a\\b",
        r"a\?\b": "ab",
        "\\\r\n\\": "\\",
        " N/A ": "NA",
        "\tx ": "\tx",
        " (null) ": None,
        "[(null)]": None,
        "(null)": None,
        "(null)x": "(null)x",
        "(NULL)": "(NULL)",
        "<>": None,
        "": None,
        None: None,
    }
    assert_cases(spark, text.cleansed, cases)


def test_cleansing_identifiers(spark):
    cases = {r"a\b": "a%b", r"a\\b": r"a%\b", "[x]": "%x%", " A\n": "A"}
    assert_cases(spark, lambda value: text.cleansed(value, identifier=True), cases)


@pytest.mark.parametrize("ansi", [True, False])
def test_casts_do_not_raise_on_invalid_input(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    invalid_cases = dict.fromkeys(["abc", "1,200", "+", "1f", "NaN", "0x10", "1 2"])
    int_cases = {"12.7": 12, "-3.9": -3, "-.5": 0, ".": 0, "\t+4\f": 4}
    int_cases |= {"1e2": None, "3000000000": None}
    float_cases = {
        None: 0.0,
        "2.5": 2.5,
        "5.": 5.0,
        "1e2": 100.0,
        "1e50": float("inf"),
        ".": None,
    }
    bool_cases = {
        "Yes": True,
        "\tT": True,
        "N": False,
        "0": False,
        "on": None,
        "2": None,
    }
    assert_cases(spark, casts.to_int, int_cases | invalid_cases)
    assert_cases(spark, casts.to_float_or_zero, float_cases | invalid_cases)
    assert_cases(spark, casts.to_boolean, bool_cases | invalid_cases)


def test_closure_periods(spark):
    cases = {
        ("AV", "2024-03-01 09:00", "2024-12-31"): [
            (MIN, "2024-02-29T23:59:59"),
            ("2025-01-01T00:00:00", MAX),
        ],
        ("AV", "2024-03-01", "9999-12-31"): [
            (MIN, "2024-02-29T23:59:59"),
            ("+10000-01-01T00:00:00", MAX),
        ],
        ("AV", "2024-03-01", "2199-12-31"): [(MIN, "2024-02-29T23:59:59")],
        ("AV", None, None): [(MIN, "1899-12-31T23:59:59")],
        ("AV", None, "2024-12-31"): [(MIN, "2024-12-31T23:59:59")],
        ("AV", "03152024", None): [(MIN, None)],
        ("NA", "2024-03-10 02:30:15.9", "2099-12-31 00:00:00"): [
            ("2024-03-10T02:30:15", "2099-12-31T23:59:59")
        ],
        ("av", "2024-02-30", "2024-01-01T24:00"): [(None, None)],
        (None, None, None): [(MIN, MAX)],
    }

    def build_closure_periods(code, start, end):
        return periods.closures(
            code, periods.start_or_open(start), periods.end_or_open(end)
        )

    assert_cases(spark, build_closure_periods, cases)


def records_of(file_text):
    return transform(delimited.split_records(file_text), delimited.split_fields)


def test_delimited_text_round_trip(spark):
    rng = random.Random(0)

    def make_field():
        return "".join(rng.choices('"|\r\n\\ a😀', k=rng.randint(0, 5)))

    tables = [
        [[make_field() for _ in range(rng.randint(1, 4))] for _ in range(6)]
        for _ in range(100)
    ]
    tables.append([["x" * 200_000, '"\n' * 100_000]])
    files = [io.StringIO() for _ in tables]
    for file, table in zip(files, tables):
        csv.writer(
            file, delimiter="|", lineterminator=rng.choice(["\n", "\r\n"])
        ).writerows(table)
    expected = [
        [[value or None for value in record] for record in table] for table in tables
    ]
    assert apply(spark, records_of, [file.getvalue() for file in files]) == expected


def test_delimited_text_edge_cases(spark):
    cases = {
        "": [],
        "\n\r\na\n\n": [["a"]],
        '49" screen|b\nc"|d': [['49" screen', "b"], ['c"', "d"]],
        "a\rb| \r\n|": [["a\rb", " "], [None, None]],
    }
    assert_cases(spark, records_of, cases)


def test_html_title_and_body_extraction(spark):
    def extract_title_and_body(html):
        visible = markup.strip_hidden(html)
        return struct(
            markup.extract_title(visible),
            markup.extract_body_text(markup.strip_head(visible)),
        )

    cases = {
        "<head><title> A &amp;lt; B</title></head><header>x</header>y": (
            "A &lt; B",
            "x y",
        ),
        "<SCRIPT a>'<title>no</title>'</script >a<!-- <b> -->b": (None, "ab"),
        "<style>never closed &nbsp; a < b": (None, "never closed &nbsp; a < b"),
        "<script>a<style>b</style><script>c": (None, "a c"),
        "<style>a<script>b</script><style>c": (None, "a c"),
        "<script>a</scr<style></style>ipt>b": (None, "a b"),
        "<!--" * 100_000: (None, "<!--" * 100_000),
    }
    assert_cases(spark, extract_title_and_body, cases)

    start_time = time.perf_counter()
    unclosed_tag_cases = {}
    for tag in ("script", "style", "title", "head"):
        unclosed_tag_cases[f"<{tag}>" * 100_000 + "end"] = (None, "end")
        unclosed_tag_cases[f"<{tag} " * 100_000 + "end"] = (
            None,
            f"<{tag} " * 100_000 + "end",
        )
    assert_cases(spark, extract_title_and_body, unclosed_tag_cases)
    assert time.perf_counter() - start_time < 30


@pytest.mark.parametrize("dimensions", [64, 7])
def test_hash_embedding_matches_reference(spark, dimensions):
    texts = [None, "", "--", "Room room ROOM", "ΟΔΟΣ İz Straße x_y ½ ٣4"]
    texts.append("long tail " * 50_000 + "end")
    results = apply(spark, lambda body: hash_embedding(body, dimensions), texts)
    for body, (token_count, embedding) in zip(texts, results):
        groups = itertools.groupby(
            (body or "").lower(), lambda c: c.isalpha() or c.isdecimal()
        )
        tokens = ["".join(chars) for is_token, chars in groups if is_token]
        sums = np.zeros(dimensions)
        for token in tokens:
            digest = hashlib.md5(token.encode()).hexdigest()
            sums[int(digest[:8], 16) % dimensions] += (-1) ** int(digest[8], 16)
        assert token_count == len(tokens)
        assert embedding == pytest.approx(sums / (np.linalg.norm(sums) or 1), rel=1e-6)
