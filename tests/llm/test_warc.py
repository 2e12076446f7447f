"""Tests for lossless WARC round trips and capture assembly from third-party archives."""

import gzip
import hashlib
import zlib

import pytest
from pyspark.sql.functions import lit

from loanrisk.llm import plans, tables
from loanrisk.llm.warc_format import format_record, parse_records
from loanrisk.llm.warc_reader import assemble_captures, read_warc_records
from loanrisk.llm.warc_writer import write_warc
from tests.llm.corpus import collect_by_id, generate_text, with_conflicting_columns

# Pages and archives are synthetic. One payload mimics a WARC record.
LARGE, SMALL = "é" * 500, "x" * 999
FAKE_WARC_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n"
)
PAGES = [
    (1, "http://a.example/x?y=1#z", LARGE),
    (5, "http://b.example", LARGE),
    (3, None, LARGE),
    (6, "http://c.example/é \r\nWARC-Type: x", SMALL),
    (7, "", SMALL),
    (8, "http://d.example/", None),
    (9, "http://e.example/", FAKE_WARC_RECORD),
    (10, "http://f.example/", generate_text(1, 200_000) + "\x00"),
]


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return with_conflicting_columns(df)


def make_warc_record(record_type, record_id, block=b"", **links):
    headers = {"WARC-Type": record_type, "WARC-Record-ID": f"<urn:{record_id}>"}
    headers |= {
        f"WARC-{link.replace('_', '-')}": f"<urn:{target_id}>"
        for link, target_id in links.items()
    }
    return format_record(headers, block)


def test_round_trip_preserves_pages(spark, tmp_path):
    invalid_id_rows = [PAGES[0], (7, "", None), (None, "http://g.example/", LARGE)]
    pages(spark, PAGES + invalid_id_rows).write.parquet(str(tmp_path / "pages.parquet"))
    report = collect_by_id(plans.warc_round_trip(spark, tmp_path, tmp_path / "warc"))
    payloads = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    record_info = {
        page_id: ("revisit", 5) if page_id in (1, 3) else ("response", None)
        for page_id in payloads
    }
    assert report == {
        page_id: (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *record_info[page_id],
        )
        for page_id, payload in payloads.items()
    }

    captures = assemble_captures(read_warc_records(spark, tmp_path / "warc")).collect()
    captures_by_page = {
        int(capture.metadata[0].fields[0].value): capture for capture in captures
    }
    assert {
        page_id: capture.response.payload
        for page_id, capture in captures_by_page.items()
    } == payloads
    assert [request.head for request in captures_by_page[1].requests] == [
        "GET /x?y=1 HTTP/1.1\r\nHost: a.example"
    ]
    assert (
        captures_by_page[6].response.target_uri
        == "http://c.example/%C3%A9%20%0D%0AWARC-Type:%20x"
    )

    remaining = b"".join(file.read_bytes() for file in tmp_path.glob("warc/*.warc.gz"))
    member_count = 0
    while remaining:
        decompressor = zlib.decompressobj(31)
        assert (
            len(list(parse_records([decompressor.decompress(remaining)]))) == 1
            and decompressor.eof
        )
        remaining = decompressor.unused_data
        member_count = member_count + 1
    assert member_count == 3 * len(PAGES)


def test_report_computes_size_and_digest_from_assembled_payloads(
    spark, tmp_path, monkeypatch
):
    def assemble_without_summaries(records_df):
        blank_columns = {"payload_bytes": lit(0), "payload_sha1": lit("")}
        return assemble_captures(records_df.withColumns(blank_columns))

    monkeypatch.setattr(
        "loanrisk.llm.warc_reader.assemble_captures", assemble_without_summaries
    )
    pages(spark, PAGES[:2]).write.parquet(str(tmp_path / "pages.parquet"))
    report = collect_by_id(plans.warc_round_trip(spark, tmp_path, tmp_path / "warc"))
    size_and_digest = (1000, hashlib.sha1(LARGE.encode()).hexdigest())
    assert report == {
        1: (1, *size_and_digest, "revisit", 5),
        5: (5, *size_and_digest, "response", None),
    }


def test_round_trip_excludes_payloads_from_intermediate_tables(
    spark, tmp_path, monkeypatch
):
    written_dfs = []
    original_write_table = tables.write_table

    def spy_write_table(df, path):
        written_dfs.append(original_write_table(df, path))
        return written_dfs[-1]

    monkeypatch.setattr(tables, "write_table", spy_write_table)
    pages(spark, PAGES[:5]).write.parquet(str(tmp_path / "pages.parquet"))
    report = collect_by_id(plans.warc_round_trip(spark, tmp_path, tmp_path / "warc"))
    assert report[7][1:3] == (len(SMALL), hashlib.sha1(SMALL.encode()).hexdigest())
    assert written_dfs and not any(SMALL in str(df.collect()) for df in written_dfs)


def test_records_are_joined_across_files_in_either_direction(spark, tmp_path):
    records_a = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("request", "ask-1"),
        make_warc_record("metadata", "note-2", concurrent_to="ask-2"),
        make_warc_record("response", "answer-2", b"\xff\xfe"),
        make_warc_record("request", "orphan", concurrent_to="nothing"),
    ]
    records_b = [
        make_warc_record("response", "answer-1", b"one", concurrent_to="ask-1"),
        make_warc_record("request", "ask-2", concurrent_to="answer-2"),
        make_warc_record("metadata", "note-1", concurrent_to="answer-1"),
        make_warc_record("revisit", "again", refers_to="answer-2"),
        make_warc_record("revisit", "lost", refers_to="nothing"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records_a))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records_b + records_b + records_a))
    )
    captures_df = assemble_captures(read_warc_records(spark, tmp_path))
    columns = (
        "response.record_id",
        "response.payload",
        "requests.record_id",
        "metadata.record_id",
    )
    assert sorted(map(tuple, captures_df.select(*columns).collect())) == [
        ("<urn:again>", b"\xff\xfe", [], []),
        ("<urn:answer-1>", b"one", ["<urn:ask-1>"], ["<urn:note-1>"]),
        ("<urn:answer-2>", b"\xff\xfe", ["<urn:ask-2>"], ["<urn:note-2>"]),
        ("<urn:lost>", None, [], []),
    ]


def test_parser_accepts_chunked_input_and_rejects_corrupt_records():
    record = make_warc_record("response", "a", FAKE_WARC_RECORD.encode())
    assert [block for _, block in parse_records(bytes([b]) for b in record)] == [
        FAKE_WARC_RECORD.encode()
    ]
    for corrupted in (record[:-9], record[:-9] + record, b"junk\r\n\r\n" + record):
        with pytest.raises(ValueError):
            list(parse_records([corrupted]))


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_warc(pages(spark, []), tmp_path / "warc")
    assert (
        assemble_captures(read_warc_records(spark, tmp_path / "warc")).collect() == []
    )
