"""Tests for WARC round trips, third-party archives and filter pushdown. All records are synthetic."""

import gzip
import hashlib
import io
import random
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import datasource as api
from pyspark.sql import functions as F

from tests.llm.corpus import (
    write_tables,
    page_table,
    create_pages_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, run_duckdb_query, read_stored_rows
from touchline.llm import queries, warc, warc_format, warc_source
from touchline.llm.queries_sql import ARCHIVED_PAGES_SQL
from touchline.llm.warc_format import encode_record, scan_records, split_http
from touchline.llm.warc_source import RECORD_SCHEMA, WarcReader, WarcWriter

LARGE_HTML = "é" * 500
EDGE_CASE_PAGES = [
    (1, "https://a.example/1", LARGE_HTML),
    (5, "https://a.example/5", LARGE_HTML),
    (3, None, LARGE_HTML),
    (6, "https://a.example/6", "x" * 999),
    (7, "https://a.example/7", "x" * 999),
    (8, "https://a.example/8", None),
    (9, "https://a.example/ü", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00"),
    (10, "https://a.example/10", generate_text(1, 300_000)),
]


def make_external_record(record_type, uri, block):
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nContent-Type: application/http;\r\n msgtype={record_type}\r\n"
    header += f"WARC-Target-URI: {uri}\r\n" if uri else ""
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


EXTERNAL_RECORDS = [
    make_external_record("request", "http://a.example/", b"GET / HTTP/1.1\r\n\r\n"),
    make_external_record(
        "response", "http://a.example/", b"HTTP/1.1 200 OK\r\n\r\nfirst"
    ),
    make_external_record(
        "response",
        None,
        b"HTTP/1.1 404 No\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nse\r\n4\r\ncond\r\n0",
    ),
]


def read_partitions(path, *filters, partition_bytes=2**20):
    reader = WarcReader(
        str(path), RECORD_SCHEMA.names, True, partition_bytes, takes_filters=True
    )
    assert list(reader.pushFilters(list(filters))) == []
    return [
        [row for batch in reader.read(partition) for row in batch.to_pylist()]
        for partition in reader.partitions()
    ]


def read(path, *filters):
    return sum(read_partitions(path, *filters), [])


def build_archive(payloads, layout):
    records = [
        f"WARC/1.0\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
        + payload
        + b"\r\n\r\n"
        for payload in payloads
    ]
    return {
        "own": b"".join(encode_record({}, payload) for payload in payloads),
        "a member each": b"".join(
            gzip.compress(record, compresslevel=0) for record in records
        ),
        "one member": gzip.compress(b"".join(records)),
        "plain": b"".join(records),
    }[layout]


def test_query_matches_sql_and_python_reference(spark, small_dir, tmp_path):
    stored_pages = [
        (100 + page["page_id"], page["url"], page["html"])
        for page in read_stored_rows(small_dir, "pages")
    ]
    data_dir = write_tables(tmp_path, pages=page_table(EDGE_CASE_PAGES + stored_pages))
    archived_df = queries.archive_round_trip(spark, data_dir)
    assert_same_rows(archived_df, run_duckdb_query(data_dir, ARCHIVED_PAGES_SQL))
    payloads = {
        page_id: (html or "").encode()
        for page_id, _, html in EDGE_CASE_PAGES + stored_pages
    }
    expected = []
    for page_id, payload in payloads.items():
        canonical_id = max(
            other_id for other_id in payloads if payloads[other_id] == payload
        )
        record = (
            ("revisit", canonical_id)
            if len(payload) >= 1_000 and page_id != canonical_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record)
        )
    assert sorted(archived_df.collect()) == sorted(expected)


def test_default_load_preserves_rows_after_filter_and_in_union(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(EXTERNAL_RECORDS))
    warc.register(spark)
    records_df = spark.read.format("warc").load(str(tmp_path))
    requests_df = records_df.filter("record_type = 'request'")
    assert (
        requests_df.count(),
        records_df.count(),
        requests_df.union(records_df).count(),
    ) == (1, 3, 4)


@pytest.mark.parametrize(
    ("encoding", "body"),
    [
        ("GZip", gzip.compress(b"<p>page", mtime=0)),
        ("deflate", zlib.compress(b"<p>page")),
        ("deflate", zlib.compress(b"<p>page", wbits=-15)),
        ("gzip", b"<p>page"),
    ],
    ids=["gzip", "deflate", "bare deflate", "inflated by the crawler"],
)
def test_decompresses_http_bodies(encoding, body):
    header = f"HTTP/1.1 200 OK\r\nContent-Encoding: {encoding}\r\nTransfer-Encoding: chunked\r\n\r\n{len(body):x}\r\n"
    assert split_http(header.encode() + body + b"\r\n0\r\n\r\n") == (200, b"<p>page")


def test_pages_round_trip_and_filters_are_pushed_down(spark, tmp_path, capsys):
    rows = [
        *EDGE_CASE_PAGES,
        (None, "https://a.example/none", LARGE_HTML),
        EDGE_CASE_PAGES[1],
    ]
    warc.write_pages(
        with_conflicting_columns(create_pages_df(spark, rows), "payload", "original"),
        str(tmp_path),
    )
    expected = [
        (page_id, url or warc.PLACEHOLDER_URL, html or "")
        for page_id, url, html in rows
    ]
    restored = (
        warc.read_pages(spark, str(tmp_path)).select("page_id", "url", "html").collect()
    )
    assert sorted(map(tuple, restored), key=str) == sorted(expected, key=str)
    assert (
        sum(
            gzip.decompress(file.read_bytes()).count(LARGE_HTML.encode())
            for file in tmp_path.iterdir()
        )
        == 2
    )

    predicate = (
        (F.col("record_type") == "revisit")
        & F.col("target_uri").endswith("/1")
        & (F.col("http_status") == 200)
    )
    revisit_df = warc.read_records(spark, str(tmp_path), where=predicate)
    assert [row.payload_digest for row in revisit_df.collect()] == [
        hashlib.sha1(LARGE_HTML.encode()).hexdigest()
    ]
    revisit_df.explain()
    post_scan_filters = "".join(
        line for line in capsys.readouterr().out.splitlines() if " Filter " in line
    )
    assert (
        "http_status" in post_scan_filters
        and "record_type" not in post_scan_filters
        and "target_uri" not in post_scan_filters
    )
    assert warc.read_records(spark, str(tmp_path)).count() == len(rows)


def test_records_can_be_scanned_twice_with_different_filters(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(EXTERNAL_RECORDS))
    records_df = warc.read_records(spark, str(tmp_path), where="content_length > 0")
    requests_df, responses_df = (
        records_df.filter(F.col("record_type") == record_type)
        for record_type in ("request", "response")
    )
    assert sorted(
        row.record_type for row in requests_df.union(responses_df).collect()
    ) == ["request", "response", "response"]
    assert (
        requests_df.select("target_uri").join(responses_df, "target_uri").count() == 1
    )
    assert records_df.count() == len(EXTERNAL_RECORDS)


def test_empty_input_writes_no_files(spark, tmp_path):
    warc.write_pages(create_pages_df(spark, []), str(tmp_path / "empty"))
    assert read(tmp_path / "empty") == list((tmp_path / "empty").iterdir()) == []


@pytest.mark.parametrize("layout", ["plain", "one member", "a member each"])
def test_reads_third_party_archives_and_rejects_truncated_files(tmp_path, layout):
    content = {
        "plain": b"".join(EXTERNAL_RECORDS),
        "one member": gzip.compress(b"".join(EXTERNAL_RECORDS)),
        "a member each": b"".join(map(gzip.compress, EXTERNAL_RECORDS)),
    }[layout]
    (tmp_path / "a.warc").write_bytes(content)
    rows = read(tmp_path, api.EqualTo(("record_type",), "response"))
    assert [(row["http_status"], row["payload"]) for row in rows] == [
        (200, b"first"),
        (404, b"second"),
    ]
    (tmp_path / "a.warc").write_bytes(content[:-20])
    with pytest.raises(ValueError, match="a.warc can't be read"):
        read(tmp_path)


@pytest.mark.parametrize(
    ("condition", "statuses"),
    [
        (api.StringStartsWith(("target_uri",), "http://a"), [None, 200]),
        (api.Not(api.StringContains(("target_uri",), "b.example")), [None, 200]),
        (api.Not(api.EqualNullSafe(("target_uri",), "http://a.example/")), [404]),
        (api.IsNull(("target_uri",)), [404]),
        (api.In(("record_type",), ("request", None)), [None]),
        (api.Not(api.In(("record_type",), ("request", None))), []),
        (api.GreaterThan(("content_length",), 20), [200, 404]),
    ],
)
def test_filters_use_sql_null_semantics_and_decode_only_matching_blocks(
    tmp_path, monkeypatch, condition, statuses
):
    (tmp_path / "a.warc").write_bytes(b"".join(EXTERNAL_RECORDS))
    decoded_blocks = []
    monkeypatch.setattr(
        warc_source,
        "split_http",
        lambda block: decoded_blocks.append(block) or split_http(block),
    )
    assert [row["http_status"] for row in read(tmp_path, condition)] == statuses
    assert len(decoded_blocks) == len(statuses)


@pytest.mark.parametrize("layout", ["own", "a member each", "one member", "plain"])
@pytest.mark.parametrize("partition_bytes", [4_099, 100_000])
def test_large_archive_is_split_at_record_boundaries(tmp_path, layout, partition_bytes):
    rng = random.Random(0)
    payloads = [rng.randbytes(rng.randrange(3_000)) for _ in range(100)]
    # Embed short and long archives as payloads. Their records must not be mistaken for those of the outer archive.
    nested_archives = [
        build_archive(payloads[:count], nested_layout)
        for count in (100, 5)
        for nested_layout in ("own", "plain")
    ]
    payloads = [*payloads[:50], *nested_archives, *payloads[50:], *nested_archives]
    (tmp_path / "a.warc.gz").write_bytes(build_archive(payloads, layout))
    partitions = read_partitions(tmp_path, partition_bytes=partition_bytes)
    assert [row["payload"] for rows in partitions for row in rows] == payloads
    assert (sum(map(bool, partitions)) > 2) == (layout != "one member")


@pytest.mark.parametrize(
    ("layout", "name"), [("own", "a.warc.gz"), ("plain", "a.warc")]
)
def test_records_are_read_exactly_once_for_any_partition_size(tmp_path, layout, name):
    payloads = [
        b"first",
        b"",
        build_archive([b"a", b"b"], "plain"),
        b"WARC/1.0\r\nContent-Length: 9\r\n\r\n",
        b"last",
    ]
    file_size = (tmp_path / name).write_bytes(build_archive(payloads, layout))
    for partition_bytes in range(1, file_size + 2):
        partitions = read_partitions(tmp_path, partition_bytes=partition_bytes)
        assert [row["payload"] for rows in partitions for row in rows] == payloads


@pytest.mark.parametrize("line_breaks", [b"\n\n", b"\r\n", b"\r\n" * 3])
def test_reads_uncompressed_archive_with_nonstandard_record_separators(
    tmp_path, line_breaks
):
    payloads = [f"record {number}".encode() for number in range(60)]
    nonstandard_archive = build_archive(payloads[:30], "plain").replace(
        b"\r\n\r\nWARC/", line_breaks + b"WARC/"
    )
    (tmp_path / "a.warc").write_bytes(
        nonstandard_archive + build_archive(payloads[30:], "plain")
    )
    assert [
        row["payload"]
        for rows in read_partitions(tmp_path, partition_bytes=150)
        for row in rows
    ] == payloads


def test_split_inside_long_nested_archive_raises(tmp_path, monkeypatch):
    monkeypatch.setattr(warc_format, "_PLAIN_PROOF_BYTES", 500)
    nested_archive = build_archive([b"inner"] * 100, "plain")
    (tmp_path / "a.warc").write_bytes(build_archive([nested_archive], "plain"))
    with pytest.raises(ValueError, match="ends within a record"):
        read_partitions(tmp_path, partition_bytes=1_000)
    assert [row["payload"] for row in read(tmp_path)] == [nested_archive]


@pytest.mark.parametrize("layout", ["own", "a member each", "plain"])
def test_corruption_at_partition_boundary_raises(tmp_path, layout):
    content = bytearray(
        build_archive(
            [random.Random(seed).randbytes(900) for seed in range(200)], layout
        )
    )
    # Deliberately corrupt the bytes on both sides of the first partition boundary.
    content[49_000:52_000] = bytes([7]) * 3_000
    (tmp_path / "a.warc.gz").write_bytes(content)
    with pytest.raises(ValueError, match="can't be read"):
        read_partitions(tmp_path, partition_bytes=50_000)


def test_pruned_files_are_not_opened(tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(EXTERNAL_RECORDS))
    (tmp_path / "b.warc").write_bytes(b"no archive")
    assert len(read(tmp_path, api.Not(api.StringEndsWith(("file",), "b.warc")))) == len(
        EXTERNAL_RECORDS
    )


def test_malformed_digest_is_passed_through(tmp_path):
    digests = ["sha1:" + "0" * 32, "md5:" + "z" * 36]
    writer = WarcWriter(str(tmp_path), file_bytes=2**20)
    writer.commit(
        [writer.write(iter(pa.table({"payload_digest": digests}).to_batches()))]
    )
    assert [row["payload_digest"] for row in read(tmp_path)] == ["0" * 32, digests[1]]


def test_skipped_block_is_not_decompressed():
    # Deliberately corrupt the end of the first block.
    corrupted = bytearray(
        encode_record({"WARC-Type": "resource"}, generate_text(1, 20_000).encode())
    )
    corrupted[-500:-8] = bytes(492)
    records = scan_records(
        io.BytesIO(corrupted + encode_record({"Note": "two\r\nlines"}, b"wanted"))
    )
    assert next(records).headers["warc-type"] == "resource"
    second_record = next(records)
    assert (second_record.headers["note"], second_record.read_block()) == (
        "two%0D%0Alines",
        b"wanted",
    )


def test_files_roll_over_and_are_visible_only_after_commit(tmp_path):
    batches = pa.Table.from_pylist(
        [{"record_type": "resource", "payload": b"x"}] * 10
    ).to_batches()
    writer = WarcWriter(str(tmp_path), file_bytes=150)
    writer.write(iter(batches))
    retry_commit_message = writer.write(iter(batches))
    assert read(tmp_path) == []
    writer.commit([retry_commit_message])
    assert len(read(tmp_path)) == 10
    file_size = next(tmp_path.glob("*.warc.gz")).stat().st_size
    reader = WarcReader(str(tmp_path), [], False, 2 * file_size, takes_filters=False)
    assert [len(partition.value) for partition in reader.partitions()] == [2, 2, 1]
