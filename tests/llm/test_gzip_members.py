"""Tests for reading multi-member gzip streams. All records and corruption are synthetic."""

import gzip
import io
import random

import pytest

from curbline.llm.gzip_members import GZIP_MAGIC, CorruptMemberError, MemberReader
from curbline.llm.warc import read_warc
from tests.comparing import to_sorted_rows
from tests.llm.samples import generate_text


def record(page_id: int, block: bytes) -> bytes:
    header = f"WARC/1.1\r\nPage-ID: {page_id}\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


BLOCKS = [generate_text(seed, 60).encode() for seed in range(4)]
RECORDS = [record(page_id, block) for page_id, block in enumerate(BLOCKS)]
GZIP_MEMBERS = [gzip.compress(warc_record, mtime=0) for warc_record in RECORDS]


def read_intact_segments(data: bytes) -> list[bytes]:
    """Return the decompressed segments before, between and after corrupt regions."""
    reader = MemberReader(io.BytesIO(data), b"WARC/")
    segments = [[]]
    while True:
        try:
            while chunk := reader.read(1000):
                segments[-1].append(chunk)
            return [b"".join(chunks) for chunks in segments]
        except CorruptMemberError:
            segments.append([])


def test_reads_large_empty_and_padded_members():
    large_payload = random.Random(0).randbytes(3_000_000) + bytes(1_000_000)
    data = (
        GZIP_MEMBERS[0]
        + gzip.compress(b"")
        + bytes(40_000)
        + gzip.compress(large_payload)
        + GZIP_MEMBERS[1]
    )
    assert read_intact_segments(data + bytes(3)) == [
        RECORDS[0] + large_payload + RECORDS[1]
    ]
    assert read_intact_segments(b"") == [b""]


@pytest.mark.parametrize("is_cut", [True, False])
def test_corruption_at_any_offset_does_not_affect_other_members(is_cut):
    for offset in range(1, len(GZIP_MEMBERS[1])):
        corrupted = bytearray(GZIP_MEMBERS[1])
        corrupted[offset] ^= 0xFF
        corrupted = corrupted[:offset] if is_cut else corrupted
        segments = read_intact_segments(
            b"".join([GZIP_MEMBERS[0], corrupted, *GZIP_MEMBERS[2:]])
        )
        # The MTIME, XFL and OS fields of the gzip header are not validated.
        if not is_cut and 4 <= offset < 10:
            assert segments == [b"".join(RECORDS)]
        else:
            assert segments[0].startswith(RECORDS[0]) and segments[1:] == [
                b"".join(RECORDS[2:])
            ]


@pytest.mark.parametrize("gap", [0, *range(16_375, 16_390), 2_000_000])
def test_resyncs_only_at_member_that_starts_a_record(gap):
    noise = b"noise" + gzip.compress(b"no record") + GZIP_MAGIC + b"\xff" * gap
    assert (
        read_intact_segments(GZIP_MEMBERS[0] + noise + GZIP_MEMBERS[1]) == RECORDS[:2]
    )


def test_read_warc_recovers_records_after_corrupt_member(spark, tmp_path):
    members = [GZIP_MEMBERS[0], GZIP_MEMBERS[1][:-8] + bytes(8), *GZIP_MEMBERS[2:]]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(members))
    actual = to_sorted_rows(
        read_warc(spark, str(tmp_path)), "page_id", "payload", "fault"
    )
    assert actual == [
        (None, None, "unreadable"),
        *[(n, BLOCKS[n], None) for n in (0, 2, 3)],
    ]
