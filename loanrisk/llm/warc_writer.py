"""Write web pages as WARC archives with deduplicated payloads."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ifnull, length, lit, sha2, unhex

from loanrisk.llm import tables
from loanrisk.llm.batches import Batches, Columns, rebatch_by_size, map_batches
from loanrisk.llm.tables import broadcast_if_small, materialize
from loanrisk.llm.warc_format import format_fields, format_record
from loanrisk.sources.filesystem import (
    DirectoryPath,
    join,
    list_directory,
    resolve_hadoop_path,
)

PAGE_ID_FIELD = "page-id"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = zlib.MAX_WBITS | 16


def write_warc(
    pages: DataFrame,
    folder: DirectoryPath,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    captures_per_file: int = 50_000,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` as ``*.warc.gz`` files into a new folder.

    Each page produces a request, a response and a metadata record with its id, linked by
    WARC-Concurrent-To and compressed individually. When pages share a payload of at least
    ``min_revisit_bytes``, the one with the largest id gets the response and the others get revisit
    records. ``captured_at`` sets the date of all records and defaults to now.

    Null html becomes an empty payload, and a null or empty url becomes ``about:blank``. Rows with
    a null id are dropped, and duplicate ids keep the row with the greatest html. Other columns are
    ignored. Empty input produces an archive with no records.
    """
    spark = pages.sparkSession
    payload = ifnull(col("html").cast("binary"), lit(b"")).alias("payload")
    pages = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload
    )
    pages = tables.deduplicate_by_key(pages, "page_id", "payload", "url")
    pages = pages.join(
        broadcast_if_small(_find_revisits(pages, min_revisit_bytes)), "page_id", "left"
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = map_batches(pages, _compress_captures, "value binary", date)

    # Spark's text writer copies bytes unchanged to any file system and commits only the files of
    # successful tasks. It appends a separator to each row, here the gzip member's final zero byte.
    writer = captures.select(col("value").cast("string")).write
    with tables.releasing_shuffles(spark):
        writer.option("maxRecordsPerFile", captures_per_file).text(
            join(folder), lineSep="\0"
        )
    for name in (
        name for name in list_directory(spark, folder) if name.endswith(".txt")
    ):
        filesystem, text_path = resolve_hadoop_path(spark, join(folder, name))
        _, archive_path = resolve_hadoop_path(
            spark, join(folder, name.removesuffix(".txt") + ".warc.gz")
        )
        if not filesystem.rename(text_path, archive_path):
            raise OSError(f"could not rename {text_path}")


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    large_pages = pages.filter(length("payload") >= min_bytes)
    digest = unhex(sha2("payload", 256)).alias("digest")
    digests = materialize(large_pages.select("page_id", digest), "payload-digests")
    originals = digests.groupBy("digest").agg(F.max("page_id").alias("original_id"))
    revisits = tables.join_aggregates(digests, originals, "digest").filter(
        "page_id != original_id"
    )
    return materialize(revisits.drop("digest"), "revisits")


def _compress_captures(batches: Batches, date: str) -> Iterator[Columns]:
    for batch in rebatch_by_size(batches, by="payload"):
        values = []
        for page in batch.to_pylist():
            members = [
                zlib.compress(record, 1, _GZIP_WBITS)
                for record in _build_warc_records(**page, date=date)
            ]
            # A gzip member ends with its uncompressed size, whose high byte is zero for the short
            # last record. The writer's line separator restores that byte.
            values.append(b"".join(members).removesuffix(b"\0"))
        yield {"value": values}


def _build_warc_records(
    page_id: int, url: str | None, payload: bytes, original_id: int | None, date: str
) -> Iterator[bytes]:
    """Yield the request, response (or revisit) and metadata records for one page."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    target_uri = quote(url or "about:blank", safe=string.punctuation)

    def build_record_id(source_page_id: int, record_type: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{date} {digest} {source_page_id} {record_type}').urn}>"

    def build_header(
        record_type: str, record_id: str, content_type: str
    ) -> dict[str, str]:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": target_uri,
            "Content-Type": content_type,
        }

    response_id = build_record_id(page_id, "response")
    concurrent_to = {"WARC-Concurrent-To": response_id}

    host, _, path = target_uri.partition("#")[0].partition("//")[2].partition("/")
    request = build_header(
        "request",
        build_record_id(page_id, "request"),
        "application/http;msgtype=request",
    )
    http_request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    yield format_record(request | concurrent_to, http_request.encode())

    response = build_header(
        "response", response_id, "application/http;msgtype=response"
    )
    response["WARC-Payload-Digest"] = digest
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    head = b"HTTP/1.1 200 OK\r\n" + format_fields(http_headers) + b"\r\n"
    if original_id is None:
        yield format_record(response, head + payload)
    else:
        response |= {"WARC-Type": "revisit", "WARC-Profile": _REVISIT_PROFILE}
        yield format_record(
            response | {"WARC-Refers-To": build_record_id(original_id, "response")},
            head,
        )

    metadata = build_header(
        "metadata", build_record_id(page_id, "metadata"), "application/warc-fields"
    )
    yield format_record(
        metadata | concurrent_to, format_fields({PAGE_ID_FIELD: page_id})
    )
