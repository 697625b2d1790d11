"""Write pages to WARC files and read them back, reassembling segmented records."""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    concat,
    count,
    expr,
    min_by,
    octet_length,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from labourscope.llm import warc_format
from labourscope.llm.steps import broadcast_if_small, store
from labourscope.llm.texts import each, batch_by_size, encode_utf8
from labourscope.sources import storage

_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_FIELD = re.compile(r"[\s\x00-\x1f\x7f]")
_BYTES_PER_BATCH = 8 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.string(),
        "is_http": pa.bool_(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    [*_RECORD_SCHEMA, ("number", pa.int64()), ("total", pa.int64())]
)
_METADATA_COLUMNS = [
    name
    for name in _RECORD_SCHEMA.names
    if name not in ("record_id", "payload", "error")
]

type Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class ArchiveLayout:
    """File, segment and HTTP chunk sizes, and the minimum payload size for a revisit, in bytes."""

    file_bytes: int = 32 << 20
    segment_bytes: int = 16 << 10
    chunk_bytes: int = 4 << 10
    revisit_bytes: int = 1000


def write_archives(
    pages_df: DataFrame, folder: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write a record per row of `page_id`, `url` and `html`, and return each file's `location`.

    Payloads of at least `layout.revisit_bytes` are deduplicated: the row with the largest `page_id`
    becomes a response record and the others become revisit records. Null IDs sort lowest, ties go
    to the larger URL, and duplicate rows produce duplicate records. Null HTML becomes an empty
    payload, a null ID or URL omits its header field, and whitespace in URLs is percent-encoded.
    Other columns are ignored, and empty input produces no files.

    `folder` must not exist yet. Files are written atomically, and task retries reuse the same names.
    """
    spark = pages_df.sparkSession
    if storage.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    payloads_df = pages_df.select(
        col("page_id").cast("long"), "url", encode_utf8("html").alias("payload")
    )
    payloads_df = payloads_df.withColumn("content", unhex(sha2("payload", 256)))
    page_key = struct("page_id", "url")
    originals_df = store(
        payloads_df.where(octet_length("payload") >= layout.revisit_bytes)
        .groupBy("content")
        .agg(F.max(page_key).alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )

    def build_record_key(page: Column) -> Column:
        return concat(F.hex("content"), to_json(page))

    records_df = payloads_df.join(
        broadcast_if_small(originals_df), "content", "left"
    ).select(
        "page_id",
        "url",
        "payload",
        build_record_key(page_key).alias("name"),
        when(col("original") != page_key, build_record_key(col("original"))).alias(
            "original"
        ),
    )
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    writer = partial(_write_files, storage.qualify_location(spark, folder), layout, now)
    return store(records_df.mapInArrow(writer, "location string"))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `location` of each `.warc` and `.warc.gz` file under `folder`, recursively."""
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    return spark.read.load(folder, "binaryFile", **options).selectExpr(
        "path AS location"
    )


def read_archives(files_df: DataFrame) -> DataFrame:
    """Read the archive at each `location` into one row per logical record, with `payload` decoded.

    Segments may be spread across files in any order. They are grouped by origin ID, sorted by
    segment number and validated against the total length; unsegmented records are not shuffled. If
    all of a record's segments are duplicated, it is returned once per copy of its first segment.

    Missing or conflicting segments and malformed HTTP chunks produce a null payload and an `error`.
    A corrupt file yields the records before the corruption, then one row with only `file` and
    `error` set.
    """
    spark = files_df.sparkSession
    n_partitions = max(
        1, min(files_df.count(), 4 * spark.sparkContext.defaultParallelism)
    )
    locations_df = files_df.select("location").repartition(n_partitions)
    unsegmented_df = locations_df.mapInArrow(
        _read_whole_records, from_arrow_schema(_RECORD_SCHEMA)
    )
    segments_df = locations_df.mapInArrow(
        _read_segments, from_arrow_schema(_SEGMENT_SCHEMA)
    )
    return unsegmented_df.unionByName(_reassemble_segments(segments_df)).drop("is_http")


def resolve_revisits(
    records_df: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Populate each revisit's `columns` and `original_page_id` from the record it refers to.

    The values are null if that record is missing. The input is materialized first, so if a payload
    digest is sufficient, compute it beforehand and pass that column instead.
    """
    records_df = store(records_df)
    referenced_ids_df = store(
        records_df.select(col("refers_to").alias("record_id")).distinct()
    )
    original = struct("page_id", *columns).alias("original")
    originals_df = store(
        records_df.join(broadcast_if_small(referenced_ids_df), "record_id", "semi")
        .select(col("record_id").alias("refers_to"), original)
        .dropDuplicates(["refers_to"])
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits_df = (
        records_df.where(is_revisit)
        .join(broadcast_if_small(originals_df), "refers_to", "left")
        .withColumns({name: col("original")[name] for name in columns})
        .select(*records_df.columns, col("original.page_id").alias("original_page_id"))
    )
    return revisits_df.unionByName(
        records_df.where(~is_revisit), allowMissingColumns=True
    )


def _serialize_pages(
    layout: ArchiveLayout, date: str, batches: Batches
) -> Iterator[bytes]:
    for batch in batches:
        for page_id, url, payload, record_key, original_key in zip(
            *map(each, batch.columns)
        ):
            fields = {
                "WARC-Type": "revisit" if original_key else "response",
                "WARC-Record-ID": warc_format.record_id(record_key),
                "WARC-Date": date,
                "WARC-Target-URI": url
                and _UNSAFE_IN_FIELD.sub(lambda match: quote(match[0]), url),
                "WARC-Payload-Digest": warc_format.digest(payload),
                "WARC-Refers-To": original_key and warc_format.record_id(original_key),
                "WARC-Profile": original_key and _REVISIT_PROFILE,
                "Page-ID": page_id,
                "Content-Type": "application/http; msgtype=response",
            }
            body = (
                b""
                if original_key
                else warc_format.encode_chunked(payload, layout.chunk_bytes)
            )
            yield from warc_format.segment_record(
                fields, _HTTP_HEAD + body, layout.segment_bytes
            )


def _write_files(
    folder: str, layout: ArchiveLayout, date: str, batches: Batches
) -> Batches:
    """Write one gzip member per record so readers can seek, rolling over files by size."""
    members = (
        gzip.compress(record, 1, mtime=0)
        for record in _serialize_pages(layout, date, batches)
    )
    for file_index, file_members in enumerate(
        batch_by_size(members, len, layout.file_bytes)
    ):
        location = f"{folder}/pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
        storage.write_stream_atomically(io.BytesIO(b"".join(file_members)), location)
        yield pa.record_batch({"location": [location]})


def _as_batches(rows: Iterable[dict], schema: pa.Schema) -> Batches:
    row_batches = batch_by_size(
        rows, lambda row: len(row["payload"] or b"") + 1000, _BYTES_PER_BATCH
    )
    return (pa.RecordBatch.from_pylist(batch, schema) for batch in row_batches)


def _parse_int(field: str | None) -> int | None:
    is_int64 = (
        field
        and re.fullmatch(r"-?[0-9]{1,19}", field)
        and -(2**63) <= int(field) < 2**63
    )
    return int(field) if is_int64 else None


def _as_row(fields: dict[str, str], block: bytes) -> dict:
    """Convert a WARC record to a row. Continuation records use their origin's record ID."""
    return {
        "record_id": fields.get("warc-segment-origin-id", fields.get("warc-record-id")),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "page_id": _parse_int(fields.get("page-id")),
        "refers_to": fields.get("warc-refers-to"),
        "is_http": fields.get("content-type", "").startswith("application/http"),
        "payload": block,
        "error": None,
        "number": _parse_int(fields.get("warc-segment-number")),
        "total": _parse_int(fields.get("warc-segment-total-length")),
    }


def _read_raw_records(batches: Batches) -> Iterator[dict]:
    """Yield each file's records without decoding payloads or reassembling segments."""
    for location in (
        location for batch in batches for location in each(batch["location"])
    ):
        with storage.open_file(location) as file:
            stream = io.BufferedReader(file, 1 << 20)
            if stream.peek(2).startswith(b"\x1f\x8b"):
                stream = gzip.open(stream)
            try:
                for record in warc_format.records(stream):
                    yield _as_row(*record) | {"file": location}
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
                yield dict.fromkeys(_SEGMENT_SCHEMA.names) | {
                    "file": location,
                    "error": str(exc),
                }


def _decode_payload(row: dict) -> dict:
    if not row["is_http"] or row["error"]:
        return row
    if row["record_type"] == "revisit":
        return row | {"payload": None}
    body = warc_format.extract_http_body(row["payload"])
    return row | {
        "payload": body,
        "error": "broken HTTP framing" if body is None else None,
    }


def _read_whole_records(batches: Batches) -> Batches:
    unsegmented = (row for row in _read_raw_records(batches) if row["number"] is None)
    return _as_batches(map(_decode_payload, unsegmented), _RECORD_SCHEMA)


def _read_segments(batches: Batches) -> Batches:
    segments = (row for row in _read_raw_records(batches) if row["number"] is not None)
    return _as_batches(segments, _SEGMENT_SCHEMA)


def _decode_records(batches: Batches) -> Batches:
    return _as_batches(
        (_decode_payload(row) for batch in batches for row in batch.to_pylist()),
        _RECORD_SCHEMA,
    )


def _reassemble_segments(segments_df: DataFrame) -> DataFrame:
    """Concatenate and validate each record's segments.

    Segments are deduplicated first, so each group holds only one copy of a record's bytes.
    """
    deduped_df = segments_df.groupBy("record_id", "number").agg(
        F.min("payload").alias("payload"),
        (F.min(xxhash64("payload")) != F.max(xxhash64("payload"))).alias("conflict"),
        F.min(struct(*_METADATA_COLUMNS)).alias("about"),
        F.max("total").alias("total"),
        count("*").alias("copies"),
    )
    grouped_df = deduped_df.groupBy("record_id").agg(
        array_sort(collect_list(struct("number", "payload"))).alias("parts"),
        min_by(struct("about", "copies"), "number").alias("head"),
        F.max("total").alias("total"),
        F.max("conflict").alias("conflict"),
    )
    # Casting between binary and string is lossless, and concat_ws concatenates in a single pass.
    block_expr = "CAST(concat_ws('', CAST(parts.payload AS array<string>)) AS binary)"
    error_expr = """CASE
        WHEN conflict THEN 'conflicting segments'
        WHEN total IS NULL OR parts.number != sequence(1L, size(parts)) THEN 'missing segments'
        WHEN octet_length(block) != total THEN 'wrong total length' END"""
    validated_df = (
        grouped_df.withColumn("block", expr(block_expr))
        .withColumn("error", expr(error_expr))
        .withColumn("copy", expr("explode(sequence(1L, head.copies))"))
        .withColumn("payload", expr("IF(error IS NULL, block, NULL)"))
        .select("record_id", "head.about.*", "payload", "error")
    )
    return validated_df.mapInArrow(_decode_records, from_arrow_schema(_RECORD_SCHEMA))
