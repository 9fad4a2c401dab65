"""Write web pages to WARC archives with payload deduplication."""

import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length

from roomloom.llm.batches import slice_text_batches
from roomloom.llm.corpus import digest, text_or_empty
from roomloom.llm.warc_records import GZIP_WBITS, encode_record, payload_digest
from roomloom.operators.relational import broadcast_if_small, join_lookup
from roomloom.sources import filesystem, task_files
from roomloom.sources.workspace import ScratchSpace, materialize

# Extension fields added to the standard WARC headers.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_INVALID_FIELD_CHARS = re.compile(r"[\x00-\x20\x7F]")


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_page(page: dict, date: str, location: tuple[str, int]) -> bytes:
    """Encode a page as a record. Response ids are deterministic so revisits can recompute them."""
    payload = page["html"].encode()
    is_revisit = page["is_revisit"]
    sha1 = payload_digest(payload)
    response_id = _record_id(
        page["response_id"] if is_revisit else page["page_id"], sha1
    )
    url = _INVALID_FIELD_CHARS.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(*location) if is_revisit else response_id,
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{sha1}",
        "Content-Type": "application/http;msgtype=response",
        PAGE_ID: page["page_id"],
    }
    http_header = _HTTP_HEADER.format(len(payload)).encode()
    if not is_revisit:
        return encode_record(fields, http_header + payload)
    fields["WARC-Profile"] = _REVISIT_PROFILE
    fields["WARC-Refers-To"] = response_id
    fields[REFERS_TO_PAGE_ID] = page["response_id"]
    return encode_record(fields, http_header)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 1,
    fetched_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to an empty ``folder``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the highest ``page_id`` becomes the
    response record and the rest become revisits of it. Each task writes one file, with one gzip
    member per record unless ``gzip_level`` is ``None``. Returns each ``path`` and ``n_records``.

    A null ``html`` becomes an empty payload and a missing ``url`` becomes ``about:blank``. Spaces
    and control characters in URLs are percent-encoded. Null ids sort lowest. Rows tied for the
    highest id each write a copy of the same response. Empty input produces no files.
    """
    folder = filesystem.create_empty_folder(pages.sparkSession, folder)
    date = (fetched_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    extension = "warc" if gzip_level is None else "warc.gz"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_text_batches(batches, "html")
        )
        if (first_row := next(rows, None)) is None:
            return
        path = f"{folder}/pages-{TaskContext.get().partitionId():08d}.{extension}"
        with task_files.created(path) as file:
            for record_number, page in enumerate(chain([first_row], rows), 1):
                record = _encode_page(page, date, (path, record_number))
                skip_gzip = gzip_level is None
                file.write(
                    record
                    if skip_gzip
                    else zlib.compress(record, gzip_level, GZIP_WBITS)
                )
        yield pa.record_batch({"path": [path], "n_records": [record_number]})

    html = text_or_empty("html")
    page_id = col("page_id")
    keyed_pages = pages.select(
        page_id.cast("long").alias("page_id"),
        col("url").cast("string").alias("url"),
        html.alias("html"),
        digest(html).alias("payload_key"),
    )
    with ScratchSpace(pages.sparkSession) as scratch:
        duplicates = scratch.table(
            keyed_pages.where(octet_length("html") >= min_revisit_bytes)
            .groupBy("payload_key")
            .agg(F.max("page_id").alias("response_id"), count("*").alias("copies"))
            .where("copies > 1")
            .drop("copies")
        )
        response_id = col("response_id")
        records = join_lookup(
            keyed_pages, broadcast_if_small(duplicates), ["payload_key"]
        ).withColumn(
            "is_revisit", response_id.isNotNull() & ~page_id.eqNullSafe(response_id)
        )
        return materialize(
            records.mapInArrow(write_partition, "path string, n_records long")
        )
