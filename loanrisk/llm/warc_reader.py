"""Read WARC archives and assemble their records into one nested row per capture."""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_sort,
    col,
    collect_list,
    explode,
    ifnull,
    lit,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
)

from loanrisk.llm.batches import CHUNK_BYTES, Batches, Columns, map_batches
from loanrisk.llm.tables import materialize
from loanrisk.llm.warc_format import BLANK_LINE, parse_records
from loanrisk.operators.ordering import first_per_key
from loanrisk.sources.filesystem import DirectoryPath, join

_RECORD_COLUMN_TYPES = {
    "record_id": "string",
    "record_type": "string",
    "target_uri": "string",
    "date": "string",
    "concurrent_to": "array<string>",
    "refers_to": "string",
    "head": "string",
    "payload": "binary",
    "payload_bytes": "long",
    "payload_sha1": "string",
}


def read_warc_records(
    spark: SparkSession, folder: DirectoryPath, keep_payloads: bool = True
) -> DataFrame:
    """Read the ``*.warc.gz`` and ``*.warc`` files in a folder into one row per record.

    ``head`` holds a record's HTTP header or named fields, and ``payload`` the remaining raw bytes.
    If ``keep_payloads`` is false, only the payload's size and SHA-1 are kept. Compressed files of
    any size are streamed, while an uncompressed file must fit in a task's memory. A corrupt file
    raises an error that includes its path.
    """
    return materialize(scan_warc_records(spark, folder, keep_payloads), "warc-records")


def scan_warc_records(
    spark: SparkSession, folder: DirectoryPath, keep_payloads: bool = True
) -> DataFrame:
    """Like ``read_warc_records``, but not materialized: every action parses the files again."""
    path = join(folder)
    separator = BLANK_LINE.decode()
    compressed = spark.read.text(path, lineSep=separator, pathGlobFilter="*.warc.gz")
    uncompressed = spark.read.text(path, wholetext=True, pathGlobFilter="*.warc")
    columns = ("_metadata.file_path", col("value").cast("binary"))
    chunks = compressed.select(*columns).union(uncompressed.select(*columns))
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RECORD_COLUMN_TYPES.items()
    )
    return map_batches(chunks, _parse_files, schema, keep_payloads)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Build a row per response or revisit: ``response``, plus ``requests`` and ``metadata`` arrays.

    Records are linked if either references the other in WARC-Concurrent-To, regardless of file or
    order; metadata may also reference the capture's request. A revisit gets the payload of the
    response it refers to, or nulls if that is missing. A capture without requests or metadata has
    empty arrays. Records not linked to a capture are dropped, and duplicates are removed.

    The input is scanned twice. Response payloads are joined only after the captures are assembled,
    so they are shuffled once and never materialized.
    """
    valid_records = records.filter("record_id IS NOT NULL")
    is_response = col("record_type") == "response"
    non_response_payload = when(~is_response, col("payload"))
    stripped_records = materialize(
        valid_records.withColumn("payload", non_response_payload), "record-outlines"
    )

    payload_key = struct(col("record_id").alias("holder"), "payload_sha1").alias(
        "content"
    )
    payloads = valid_records.filter(is_response).select(payload_key, "payload")
    if (
        not stripped_records.filter(is_response)
        .groupBy(payload_key)
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        payloads = first_per_key(payloads, ["content"], ["payload"])

    response = col("response")
    payload_record_id = when(
        response.record_type == "response", response.record_id
    ).otherwise(response.refers_to)
    join_key = struct(
        payload_record_id.alias("holder"), response.payload_sha1.alias("payload_sha1")
    )
    captures = materialize(
        _assemble_captures(stripped_records), "capture-outlines"
    ).withColumn("content", join_key)
    # Force a sort-merge join: Spark cannot size the parsed rows and must not hold them in memory.
    return captures.join(payloads.hint("merge"), "content", "left").select(
        response.withField("payload", col("payload")).alias("response"),
        "requests",
        "metadata",
    )


def _assemble_captures(records: DataFrame) -> DataFrame:
    is_capture = col("record_type").isin("response", "revisit")
    is_attachment = col("record_type").isin("request", "metadata")
    links = explode(array_append("concurrent_to", col("record_id"))).alias("link")
    part = struct("record_id", "record_type", "head", "payload").alias("part")

    capture_links = records.filter(is_capture).select(links, "record_id")
    requests = records.filter("record_type = 'request'")
    request_links = requests.select("record_id", explode("concurrent_to"))
    capture_links = capture_links.union(request_links)
    linked_parts = (
        records.filter(is_attachment).select(links, part).join(capture_links, "link")
    )
    parts = linked_parts.repartition("record_id").groupBy("record_id")
    parts = parts.agg(array_sort(array_distinct(collect_list("part"))).alias("parts"))

    def filter_parts(record_type: str) -> Column:
        return ifnull(
            F.filter("parts", lambda record: record.record_type == record_type), array()
        )

    def with_parsed_fields(record: Column) -> Column:
        lines = regexp_extract_all(
            ifnull(record.head, lit("")), lit(r"[^\r\n:]+:[^\r\n]*"), 0
        )
        fields = transform(
            lines, lambda line: _to_name_value_struct(split(line, r":\s*", 2))
        )
        return record.withField("fields", fields)

    captures = first_per_key(
        _resolve_revisit_payloads(records), ["record_id"], ["date", "payload_sha1"]
    )
    return captures.join(parts, "record_id", "left").select(
        struct(*captures.columns).alias("response"),
        filter_parts("request").alias("requests"),
        transform(filter_parts("metadata"), with_parsed_fields).alias("metadata"),
    )


def _to_name_value_struct(pair: Column) -> Column:
    return struct(pair[0].alias("name"), pair[1].alias("value"))


def _resolve_revisit_payloads(records: DataFrame) -> DataFrame:
    payload_cols = ("payload", "payload_bytes", "payload_sha1")
    responses = records.filter("record_type = 'response'")
    originals = responses.select(col("record_id").alias("refers_to"), *payload_cols)
    revisits = records.filter("record_type = 'revisit'").drop(*payload_cols)
    return responses.unionByName(revisits.join(originals, "refers_to", "left"))


def _parse_files(batches: Batches, keep_payloads: bool) -> Iterator[Columns]:
    """Parse chunks into rows. Files are never split, so a task sees all their chunks in order."""
    chunks = (
        chunk
        for batch in batches
        for chunk in zip(
            *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
        )
    )
    pending_rows, pending_bytes = [], 0
    for path, file_chunks in groupby(chunks, key=itemgetter(0)):
        try:
            for fields, block in parse_records(
                chunk + BLANK_LINE for _, chunk in file_chunks
            ):
                pending_rows.append(_record_to_row(fields, block, keep_payloads))
                if (
                    pending_bytes := pending_bytes + len(block) + 256
                ) >= 4 * CHUNK_BYTES:
                    yield dict(zip(_RECORD_COLUMN_TYPES, zip(*pending_rows)))
                    pending_rows, pending_bytes = [], 0
        except ValueError as error:
            raise ValueError(f"{path}: {error}") from error
    if pending_rows:
        yield dict(zip(_RECORD_COLUMN_TYPES, zip(*pending_rows)))


def _record_to_row(fields: dict[str, str], block: bytes, keep_payload: bool) -> tuple:
    content_type = fields.get("content-type", "")
    if content_type.startswith("application/http"):
        head, _, payload = block.partition(BLANK_LINE)
    elif content_type.startswith("application/warc-fields"):
        head, payload = block, b""
    else:
        head, payload = b"", block
    return (
        fields.get("warc-record-id"),
        fields.get("warc-type"),
        fields.get("warc-target-uri"),
        fields.get("warc-date"),
        fields.get("warc-concurrent-to", "").split(),
        fields.get("warc-refers-to"),
        head.decode(errors="replace"),
        payload if keep_payload else None,
        len(payload),
        hashlib.sha1(payload).hexdigest(),
    )
