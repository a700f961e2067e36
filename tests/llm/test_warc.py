import gzip
import zlib
from datetime import UTC, datetime

import pytest

from curbline.llm import sql
from curbline.llm.queries import archived_pages
from curbline.llm.warc import http_body, read_warc, resolve_revisits, write_warc
from curbline.sources.tables import materialize, create_local_dataframe
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_text,
    run_corpus_sql,
    with_conflicting_columns,
    write_data_folder,
)

PAGE_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)
CHUNKED_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
# A page body that mimics WARC record framing and HTTP chunked encoding.
WARC_LIKE_PAYLOAD = (
    "0\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"
)
HTML_BODIES = [
    *EDGE_CASE_TEXTS,
    WARC_LIKE_PAYLOAD,
    "é🙂" * 300,
    *["x" * 99, "y" * 100, "é" * 50] * 3,
    generate_text(0, 9000),
]
PAGES = [
    (50 - index, f"http://example.org/{index}", html)
    for index, html in enumerate(HTML_BODIES)
]


def record(name, block, **headers):
    fields = {
        "WARC-Record-ID": name,
        "WARC-Type": "response",
        "Content-Length": len(block),
    }
    fields |= {f"WARC-{key.replace('_', '-')}": value for key, value in headers.items()}
    header_lines = "".join(f"{key}: {value}\r\n" for key, value in fields.items())
    folded_header = "Content-Type:\r\n application/http\r\n"
    return (
        f"WARC/1.0\r\n{folded_header}{header_lines}\r\n".encode() + block + b"\r\n\r\n"
    )


def make_segmented_records(name, message, num_segments, total=None):
    segment_size = -(-len(message) // num_segments)
    blocks = [
        message[start : start + segment_size]
        for start in range(0, len(message), segment_size)
    ]
    headers = [
        {"Segment_Number": n + 1, "Segment_Origin_ID": name} for n in range(len(blocks))
    ]
    del headers[0]["Segment_Origin_ID"]
    headers[-1]["Segment_Total_Length"] = total or len(message)
    return [
        record(f"{name}{n or ''}", block, **headers[n])
        for n, block in enumerate(blocks)
    ]


def test_segmented_records_round_trip_across_multiple_files(spark, tmp_path):
    rows = [
        *PAGES[:-1],
        (None, None, "y" * 100),
        (99, "a b\r\nContent-Length: 0", "z"),
        PAGES[0],
    ]
    # A duplicate unsegmented record is read twice, but duplicate segments are deduplicated.
    pages_df = create_local_dataframe(spark, [*rows, PAGES[7]], PAGE_SCHEMA)
    pages_df = with_conflicting_columns(pages_df, "payload", "digest", "n", "block")
    write_warc(
        pages_df, str(tmp_path / "out"), NOON, 101, chunk_bytes=7, records_per_file=9
    )
    records_df = materialize(read_warc(spark, str(tmp_path / "out")), "test")
    actual = to_sorted_rows(
        resolve_revisits(records_df), "page_id", "original.payload", "fault"
    )
    expected = [(page_id, (html or "").encode(), None) for page_id, _, html in rows]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    revisits_df = records_df.filter("record_type = 'revisit'")
    assert to_sorted_rows(revisits_df, "page_id") == [
        (None,),
        (37,),
        (38,),
        (40,),
        (41,),
    ]

    contents = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/part-*.gz")
    ]
    assert len(contents) > 10
    for content in filter(None, contents):
        assert content.startswith(b"WARC/1.1\r\n") and content.endswith(b"\r\n\r\n")
        assert b"\r\nWARC-Date: 2024-05-01T12:00:00Z\r\n" in content


def test_each_record_is_a_gzip_member(spark, tmp_path):
    write_warc(
        create_local_dataframe(spark, PAGES[:-1], PAGE_SCHEMA),
        str(tmp_path / "out"),
        NOON,
    )
    members = []
    for path in tmp_path.glob("out/part-*"):
        assert path.name.endswith(".warc.gz")
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert len(members) == len(PAGES) - 1
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )
    assert (tmp_path / "out/_SUCCESS").exists()


def test_large_unsegmented_record_round_trips(spark, tmp_path):
    html = "long " * 3_500_000
    path = str(tmp_path / "out")
    pages_df = create_local_dataframe(spark, [(1, "u", html)], PAGE_SCHEMA)
    write_warc(
        materialize(pages_df, "test"),
        path,
        NOON,
        segment_bytes=2**25,
        chunk_bytes=2**22,
    )
    actual_df = read_warc(spark, path).selectExpr("length(payload)", "fault")
    assert to_sorted_rows(actual_df) == [(len(html), None)]


def test_reads_external_archives_and_flags_corrupt_records(spark, tmp_path):
    # Most of these records are intentionally corrupt.
    message = (
        CHUNKED_RESPONSE_HEADERS
        + b"5;note=1\r\nhello\r\nA\r\n, archive!\r\n0\r\nTrailer: x\r\n\r\n"
    )
    valid_segments = make_segmented_records("sound", message, 12)
    gapped_segments = make_segmented_records("gapped", message, 3)
    plain_records = [
        *valid_segments[:5:-1],
        valid_segments[3],
        gapped_segments[0],
        gapped_segments[2],
        *make_segmented_records("open", message, 3)[:2],
    ]
    gzip_records = [
        *valid_segments[:6],
        *make_segmented_records("miscounted", message, 2, total=7),
        record("unframed", message[:-25]),
        record("altered", message, Payload_Digest="sha256:" + "0" * 64),
        record("plain", b"HTTP/1.1 200 OK\r\n\r\n5\r\nas it is"),
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(plain_records) + record("cut", message)[:-20]
    )
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, gzip_records)) + b"\x1f\x8b\x08"
    )
    assert to_sorted_rows(
        read_warc(spark, str(tmp_path)), "record_id", "payload", "fault"
    ) == [
        (None, None, "unreadable"),
        ("altered", None, "wrong_digest"),
        ("cut", None, "cut_short"),
        ("gapped", None, "missing_segment"),
        ("miscounted", None, "wrong_length"),
        ("open", None, "missing_segment"),
        ("plain", b"5\r\nas it is", None),
        ("sound", b"hello, archive!", None),
        ("unframed", None, "bad_chunks"),
    ]


@pytest.mark.parametrize(
    "body", [b"", b"x\r\n", b"3\r\nab\r\n0\r\n\r\n", b"2\r\nab\r\n"]
)
def test_rejects_malformed_chunked_body(body):
    assert http_body(CHUNKED_RESPONSE_HEADERS + body) is None


@pytest.mark.parametrize("rows", [PAGES, [], None], ids=["odd", "empty", "sample"])
def test_archived_pages_match_reference_sql(spark, tmp_path, small_dir, rows):
    is_synthetic = rows is not None
    data_dir = (
        write_data_folder(
            tmp_path, pages=create_local_dataframe(spark, rows, PAGE_SCHEMA)
        )
        if is_synthetic
        else small_dir
    )
    assert_same_rows(
        archived_pages(spark, data_dir), run_corpus_sql(data_dir, sql.ARCHIVED_PAGES)
    )
