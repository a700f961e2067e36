"""Read and write pages as WARC 1.1 archives (ISO 28500).

Long records are split into segments, which may span files. The reader groups segments by origin
id, sorts them by segment number, validates the total length, and then decodes the HTTP chunked
transfer encoding. Only segmented records are shuffled.

Files are ``.warc.gz`` with one gzip member per record, following the crawler convention.
"""

import io
import re
import time
import zlib
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    isnull,
    lit,
    md5,
    min_by,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from curbline.llm.batches import Batches, slice_by_size, map_batches, to_list
from curbline.llm.binary import split_bytes, concat_bytes
from curbline.llm.file_streams import map_files
from curbline.llm.gzip_members import GZIP_MAGIC, CorruptMemberError, MemberReader
from curbline.llm.joins import broadcast_if_within_limits
from curbline.llm.scratch import Store, scratch_tables
from curbline.session import run_concurrently
from curbline.sources import files
from curbline.sources.tables import materialize

SEGMENT_BYTES = 16 * 1024
CHUNK_BYTES = 4096
# Below this payload size, a revisit record saves no space.
MIN_REVISIT_BYTES = 100
# Each file is read by a single task. Given the segment size, this caps its content at about 128 MB.
RECORDS_PER_FILE = 8192

_CRLF = "\r\n"
_RECORD_START = b"WARC/"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEAD_END = re.compile(rb"\r?\n\r?\n|\Z")
_IS_CHUNKED = re.compile(
    rb"^transfer-encoding:[^\n]*chunked", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
_BATCH_BYTES = 4 * 1024 * 1024
_RECORD_ARROW_SCHEMA = pa.schema(
    {
        "headers": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
        "fault": pa.string(),
    }
)
_RECORD_SPARK_SCHEMA = "headers map<string, string>, block binary, fault string"
_RawRecord = tuple[dict[str, str], bytes, str | None]


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    segment_bytes: int = SEGMENT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write one WARC record per ``page_id``, ``url`` and ``html`` row to a new directory.

    The payload is the UTF-8 HTML, of any length; null is written as empty. Payloads of at least
    ``MIN_REVISIT_BYTES`` are deduplicated: the page with the smallest id becomes the response
    record and the rest become revisit records. Null ids sort last and a null URL is written as
    ``about:blank``. Duplicate rows produce duplicate records. Extra columns are ignored, and
    empty input produces an empty archive.

    Spark commits the files, so failed tasks leave no partial output. ``_SUCCESS`` is written last.
    """
    captures = _build_captures(pages)
    date = lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    with scratch_tables(pages.sparkSession, "warc") as store:
        revisits = _find_revisits(captures, store)
        responses = captures.join(
            broadcast_if_within_limits(revisits), "record_id", "anti"
        )
        records = _build_response_records(responses, date, segment_bytes, chunk_bytes)
        _write_files(
            records.union(_build_revisit_records(revisits, date)),
            path,
            records_per_file,
        )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc`` and ``.gz`` files under ``path`` into one row per reassembled record.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to``,
    ``headers`` (keyed by lowercase name), ``payload`` and ``fault`` (null for valid records).
    Invalid records are kept with a null payload and a fault of ``unreadable``, ``cut_short``,
    ``missing_segment``, ``wrong_length``, ``bad_chunks`` or ``wrong_digest``.

    Segments are deduplicated, but unsegmented records are not. Files can be any size, since a task
    buffers only a few megabytes of records at a time. A corrupt gzip member produces an
    ``unreadable`` row, and reading resumes at the next member that starts a record.
    """
    raw = map_files(
        spark, path, (".gz", ".warc"), _read_record_batches, _RECORD_SPARK_SCHEMA
    )
    is_segment = _header("warc-segment-number").isNotNull()
    records = raw.filter(~is_segment).unionByName(
        _reassemble_segments(raw.filter(is_segment))
    )
    decoded = map_batches(records, _decode_blocks, _RECORD_SPARK_SCHEMA)

    expected_digest = regexp_extract(
        _header("warc-payload-digest"), "^sha256:([0-9a-f]{64})$", 1
    )
    is_verifiable = (expected_digest != "") & (_header("warc-type") != "revisit")
    mismatch = is_verifiable & (expected_digest != sha2("block", 256))
    validated = decoded.withColumn(
        "fault", coalesce("fault", when(mismatch, "wrong_digest"))
    )
    return validated.select(
        _header("warc-record-id").alias("record_id"),
        _header("warc-type").alias("record_type"),
        _header("page-id").try_cast("long").alias("page_id"),
        _header("warc-target-uri").alias("url"),
        _header("warc-refers-to").alias("refers_to"),
        "headers",
        when(col("fault").isNull(), col("block")).alias("payload"),
        "fault",
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record that holds each row's payload.

    Revisits resolve to the record they refer to, or null if it is missing; other records resolve
    to themselves. ``records`` is scanned several times, so materialize it first.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = records.filter(~is_revisit).withColumn("original", struct(*columns))
    revisits = records.filter(is_revisit).drop("original")
    candidates = non_revisits.select(col("record_id").alias("refers_to"), "original")
    referenced = candidates.join(revisits.select("refers_to").distinct(), "refers_to")
    originals = materialize(referenced.dropDuplicates(["refers_to"]), "originals")
    return non_revisits.unionByName(
        revisits.join(broadcast_if_within_limits(originals), "refers_to", "left")
    )


def _build_captures(pages: DataFrame) -> DataFrame:
    # Strip control characters, since a line break in a URL would terminate its header.
    url = regexp_replace(coalesce("url", lit("about:blank")), r"[\x00-\x1F]", "")
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select(
        col("page_id").cast("long"),
        replace(url, lit(" "), lit("%20")).alias("url"),
        payload.alias("payload"),
        concat(lit("sha256:"), sha2(payload, 256)).alias("digest"),
    )
    return captures.withColumn("record_id", _record_id("page_id", "url", "digest"))


def _record_id(*columns: str) -> Column:
    """Build a deterministic, name-based UUID so that task retries write identical records."""
    digest = md5(concat_ws(" ", *columns))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _find_revisits(captures: DataFrame, store: Store) -> DataFrame:
    """Return captures that duplicate an earlier page's payload, with ``refers_to`` set."""
    eligible = store(
        captures.filter(F.length("payload") >= MIN_REVISIT_BYTES).drop("payload")
    )
    first = F.min(struct(isnull("page_id"), "page_id", "record_id"))["record_id"]
    payloads = eligible.groupBy("digest").agg(
        first.alias("refers_to"), count("*").alias("pages")
    )
    duplicates = broadcast_if_within_limits(
        store(payloads.filter(col("pages") > 1).drop("pages"))
    )
    return store(
        eligible.join(duplicates, "digest").filter(col("record_id") != col("refers_to"))
    )


def _build_response_records(
    captures: DataFrame, date: Column, segment_bytes: int, chunk_bytes: int
) -> DataFrame:
    def encode_chunk(chunk: Column) -> Column:
        line_end = lit(_CRLF.encode())
        return concat(F.hex(F.length(chunk)).cast("binary"), line_end, chunk, line_end)

    chunks = concat_bytes(
        transform(split_bytes(col("payload"), chunk_bytes), encode_chunk)
    )
    message = concat(lit(_HTTP_HEAD), chunks, lit(b"0\r\n\r\n"))
    segments = (
        captures.withColumn("message", message)
        .withColumn("total", F.length("message"))
        .select(
            "*",
            posexplode(split_bytes(col("message"), segment_bytes)).alias("n", "block"),
        )
    )
    is_first = col("n") == 0
    is_segmented = col("total") > segment_bytes
    is_last = col("total") - col("n") * segment_bytes <= segment_bytes
    segment_id = when(is_first, col("record_id")).otherwise(
        _record_id("record_id", "n")
    )
    headers = {
        "WARC-Type": when(is_first, "response").otherwise("continuation"),
        "WARC-Record-ID": segment_id,
        "WARC-Payload-Digest": when(is_first, col("digest")),
        "WARC-Segment-Origin-ID": when(~is_first, col("record_id")),
        "WARC-Segment-Number": when(is_segmented, col("n") + 1),
        "WARC-Segment-Total-Length": when(is_segmented & is_last, col("total")),
        "Content-Type": when(is_first, "application/http; msgtype=response"),
    }
    return segments.select(_serialize_record(headers, date, col("block")))


def _build_revisit_records(revisits: DataFrame, date: Column) -> DataFrame:
    headers = {
        "WARC-Type": lit("revisit"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Payload-Digest": col("digest"),
        "WARC-Profile": lit(_REVISIT_PROFILE),
        "WARC-Refers-To": col("refers_to"),
    }
    return revisits.select(_serialize_record(headers, date, lit(b"")))


def _serialize_record(
    headers: dict[str, Column], date: Column, block: Column
) -> Column:
    """Serialize a record with its trailing blank lines, omitting headers with null values."""
    headers = headers | {
        "WARC-Date": date,
        "WARC-Target-URI": col("url"),
        "Page-ID": col("page_id"),
        "Content-Length": F.length(block),
    }
    lines = [
        concat(lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    ]
    parts = [lit("WARC/1.1"), *lines, lit(""), block.cast("string")]
    return concat_ws(_CRLF, *parts, lit(_CRLF)).cast("binary").alias("record")


def _write_files(records: DataFrame, path: str, records_per_file: int) -> None:
    """Write each record as a gzip member, then rename the output files to ``.warc.gz``."""
    spark = records.sparkSession

    # The text writer always appends a separator, so drop the final zero byte and use it as lineSep.
    def compress(batches: Batches) -> Batches:
        for batch in batches:
            members = [_gzip_record(record)[:-1] for record in to_list(batch["record"])]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})

    def rename(name: str) -> None:
        target = f"{path}/{name.removesuffix('.txt')}.warc.gz"
        files.publish_file(spark, f"{path}/{name}", target, time.time_ns() // 1_000_000)

    members = map_batches(records, compress, "member binary").select(
        col("member").cast("string")
    )
    writer = members.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.option("maxRecordsPerFile", records_per_file).text(
        path, "none", lineSep="\0"
    )
    run_concurrently(
        spark, rename, [n for n in files.list_names(spark, path) if n.endswith(".txt")]
    )
    files.write_text_file(spark, f"{path}/_SUCCESS", "")


def _gzip_record(record: bytes) -> bytes:
    """Gzip a record, ensuring that the output ends in a zero byte.

    A gzip member ends with the high byte of its uncompressed size. That byte is non-zero for
    records of 16 MB or more, so an empty member is appended.
    """
    member = zlib.compress(record, zlib.Z_BEST_SPEED, wbits=16 + zlib.MAX_WBITS)
    return member + _gzip_record(b"") if member[-1] else member


def _header(name: str) -> Column:
    return try_element_at("headers", lit(name))


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate each record's segments, keeping the headers of the first available segment."""
    number = _header("warc-segment-number").try_cast("int")
    origin_id = coalesce(_header("warc-segment-origin-id"), _header("warc-record-id"))
    grouped = segments.groupBy(origin_id.alias("origin")).agg(
        min_by("headers", coalesce(number, lit(0))).alias("headers"),
        sort_array(collect_set(struct(number.alias("number"), "block"))).alias("parts"),
        F.max(_header("warc-segment-total-length").try_cast("long")).alias("total"),
        F.max("fault").alias("fault"),
    )
    is_contiguous = col("parts.number") == sequence(lit(1), F.size("parts"))
    fault = coalesce(
        "fault",
        when(~is_contiguous | col("total").isNull(), "missing_segment"),
        when(F.length("block") != col("total"), "wrong_length"),
    )
    reassembled = grouped.withColumn("block", concat_bytes(col("parts.block")))
    return reassembled.select("headers", "block", fault.alias("fault"))


def _read_record_batches(file: io.BufferedReader) -> Batches:
    records, size = [], 0
    for headers, block, fault in _split_file(file):
        records.append({"headers": headers, "block": block, "fault": fault})
        size += len(block) + 64 * len(headers)
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(records, _RECORD_ARROW_SCHEMA)
            records, size = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_ARROW_SCHEMA)


def _split_file(file: io.BufferedReader) -> Iterator[_RawRecord]:
    """Yield each record's headers, block and fault. Blocks are delimited only by Content-Length."""
    is_gzipped = file.peek().startswith(GZIP_MAGIC)
    stream = (
        io.BufferedReader(MemberReader(file, _RECORD_START)) if is_gzipped else file
    )
    while True:
        try:
            yield from _split_records(stream)
            return
        except CorruptMemberError:
            yield {}, b"", "unreadable"


def _split_records(stream: io.BufferedReader) -> Iterator[_RawRecord]:
    while line := stream.readline():
        if line.startswith(_RECORD_START):
            headers = _read_headers(stream)
            length = headers.get("content-length", "")
            if not re.fullmatch("[0-9]{1,9}", length):
                yield headers, b"", "unreadable"
                continue
            block = stream.read(int(length))
            yield headers, block, "cut_short" if len(block) < int(length) else None


def _read_headers(stream: io.BufferedIOBase) -> dict[str, str]:
    headers, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            headers[name] = f"{headers[name]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip()
    return headers


def _decode_blocks(batches: Batches) -> Batches:
    """Replace each block that contains an HTTP message with the decoded message body."""
    for batch in batches:
        for rows in slice_by_size(
            pc.binary_length(batch["block"]).to_numpy(), _BATCH_BYTES
        ):
            headers, blocks, faults = batch[rows].columns
            mime_types = to_list(pc.map_lookup(headers, "content-type", "last"))
            blocks, faults = to_list(blocks), to_list(faults)
            for i, mime_type in enumerate(mime_types):
                if (
                    not faults[i]
                    and mime_type
                    and mime_type.lower().startswith("application/http")
                ):
                    blocks[i] = http_body(blocks[i])
                    faults[i] = "bad_chunks" if blocks[i] is None else None
            yield pa.record_batch(
                [headers, blocks, faults], schema=_RECORD_ARROW_SCHEMA
            )


def http_body(message: bytes) -> bytes | None:
    """Return the HTTP body with any chunked encoding decoded, or None if a chunk is malformed."""
    position = _HEAD_END.search(message).end()
    if not _IS_CHUNKED.search(message, 0, position):
        return message[position:]
    chunks = []
    while size_line := _CHUNK_SIZE.match(message, position):
        start = size_line.end()
        size = int(size_line[1], 16)
        if size == 0:
            return b"".join(chunks)
        if not message.startswith(b"\r\n", start + size):
            break
        chunks.append(message[start : start + size])
        position = start + size + 2
    return None
