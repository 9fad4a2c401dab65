"""Test that WARC archives round-trip exactly, even when payloads resemble WARC records."""

import base64
import gzip
import hashlib
import random

import pytest

from roomloom.llm import queries
from roomloom.llm.warc_reader import read_warc
from roomloom.llm.warc_records import encode_record
from roomloom.llm.warc_writer import write_warc
from tests.llm.corpora import to_multiset, generate_text, table

PAGES_SCHEMA = "page_id long, url string, html string"


def make_record(block):
    return encode_record({"WARC-Type": "resource"}, block)


def test_round_trip_query_reports_responses_and_revisits(spark, tmp_path):
    long_page = generate_text(random.Random(0), 300_000)
    # The CRLF in the second URL simulates a header injection attempt.
    pages = [
        (1, "http://a/", "é"),
        (5, "http://b/\r\nWARC-Type: x", "é"),
        (3, None, "é"),
    ]
    pages += [(6, "", None), (7, "u", ""), (None, "u", "é"), (8, "u", long_page)]
    pages += [(9, "u", "twice"), (9, "u", "twice"), (None, "u", "alone")]
    table(spark, pages, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))

    expected = []
    for (page_id, _, html), refers_to in zip(
        pages, [5, None, 5, 7, None, 5, *[None] * 4]
    ):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if refers_to else "response"
        expected.append((page_id, len(payload), digest, record_type, refers_to))
    assert to_multiset(queries.warc_round_trip(spark, str(tmp_path))) == to_multiset(
        expected
    )


@pytest.mark.parametrize("gzip_level", [None, 0])
def test_records_embedded_in_payloads_are_not_parsed(spark, tmp_path, gzip_level):
    rng = random.Random(1)
    archive_dir = str(tmp_path / "an archive")
    # Synthetic pages embed whole archives, or records whose declared length ends at the next real record.
    fake_records = [
        make_record(b"decoy").decode() * 9,
        make_record(b"decoy").decode()[:-4],
        "WARC/1.1\r\n",
    ]
    pages = [
        (n, f"http://a/{n}", generate_text(rng, n + 1) + rng.choice(fake_records))
        for n in range(24)
    ]
    write_warc(
        table(spark, [*pages, (-1, "u", pages[0][2])], PAGES_SCHEMA),
        archive_dir,
        gzip_level=gzip_level,
    )

    records = read_warc(spark, archive_dir, split_bytes=700).collect()
    responses = {
        r.fields["warc-record-id"]: r for r in records if r.record_type == "response"
    }
    assert len(records) == 25
    assert to_multiset(
        (r.url, r.payload.decode()) for r in responses.values()
    ) == to_multiset(p[1:] for p in pages)
    (revisit,) = (r for r in records if r.record_type == "revisit")
    original = responses[revisit.fields["warc-refers-to"]]
    assert revisit.fields["warc-payload-digest"] == f"sha1:{original.payload_digest}"
    assert (revisit.payload, original.url) == (b"", "http://a/0")


def test_small_payloads_are_not_written_as_revisits(spark, tmp_path):
    pages = [(n, "u", html) for n, html in enumerate(["ab", "ab", "abc", "abc"])]
    write_warc(
        table(spark, pages, PAGES_SCHEMA).coalesce(1),
        str(tmp_path),
        min_revisit_bytes=3,
    )
    (warc_path,) = tmp_path.iterdir()
    assert gzip.decompress(warc_path.read_bytes()).count(b"WARC-Type: revisit\r\n") == 1


def test_handles_nested_gzip_members_and_corrupt_files(spark, tmp_path):
    nested_members = gzip.compress(make_record(b"decoy")) * 3
    members = [
        gzip.compress(make_record(block), 0)
        for block in (b"first", nested_members, b"lost")
    ]
    # Two files are deliberately corrupt: one is truncated, the other has an extra byte between records.
    (tmp_path / "cut.warc.gz").write_bytes(b"".join(members)[:-5])
    (tmp_path / "gap.warc").write_bytes(
        make_record(b"before") + b"?" + make_record(b"unreachable")
    )
    (tmp_path / "empty.warc").touch()
    with pytest.raises(ValueError, match="breaks off"):
        read_warc(spark, str(tmp_path))
    records_df = read_warc(spark, str(tmp_path), split_bytes=64, strict=False)
    assert sorted(row.payload for row in records_df.collect()) == sorted(
        [b"first", nested_members, b"before"]
    )


def test_round_trip_handles_empty_input(spark, tmp_path):
    assert write_warc(table(spark, [], PAGES_SCHEMA), str(tmp_path)).isEmpty()
    assert read_warc(spark, str(tmp_path)).isEmpty()
