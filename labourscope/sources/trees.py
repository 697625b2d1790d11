"""Read and write file trees as DataFrames with one row per file.

Every row has `path` (relative, `/`-separated), `modified_at` and `size`. A tree packed into a
Parquet table also has the file bytes in `content`. A directory listing has `location` instead, so
files can be filtered, joined and deduplicated first, and only the remaining ones are read.
"""

import io
import os
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched, chain, islice
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    greatest,
    inline,
    lit,
    octet_length,
    sequence,
    struct,
    substring,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from labourscope.functions.evaluation import evaluate_once
from labourscope.schemas import BIGINT, STRING, TIMESTAMP, fields
from labourscope.sources import storage
from labourscope.sources.workspace import checkpoint

CONTENT = fields(BinaryType(), "content")
PACKED_SCHEMA = StructType(
    fields(STRING, "path") + fields(TIMESTAMP, "modified_at") + CONTENT
)
LISTING_SCHEMA = StructType(
    fields(STRING, "path") + fields(TIMESTAMP, "modified_at") + fields(BIGINT, "size")
)
# Metadata columns that identify a file version without reading its content.
FILE_VERSION = ("path", "size", "modified_at")

TASK_BYTES = 64 << 20
# Opening a file takes about as long as reading this many bytes.
OPEN_COST_BYTES = 64 << 10
# Directories down to this depth are distributed across tasks, which then list them recursively.
SPREAD_LEVELS = 2

_BATCH_ROWS = 4096
_BATCH_BYTES = 1 << 20
_ONE_REQUEST_BYTES = 16 << 20
# Spark sends Python 10,000 rows per batch, so files are chunked for writing to bound batch size.
_CHUNK_BYTES = 512


def open_tree(spark: SparkSession, location: str) -> DataFrame:
    """Read a packed tree if `location` ends in `.parquet`; otherwise list it as a directory."""
    if location.endswith(".parquet"):
        return read_packed(spark, location)
    return list_folder(spark, location)


def read_packed(spark: SparkSession, location: str) -> DataFrame:
    """Read files from a Parquet table with `path`, `modified_at` and `content` columns."""
    files = with_size(spark.read.schema(PACKED_SCHEMA).parquet(location))
    parallelism = spark.sparkContext.defaultParallelism
    needs_repartition = storage.stored_bytes(spark, location) < parallelism * TASK_BYTES
    return files.repartition(parallelism, "path") if needs_repartition else files


def is_packed(files: DataFrame) -> bool:
    return "content" in files.columns


def with_size(packed_files: DataFrame) -> DataFrame:
    return packed_files.withColumn("size", octet_length("content").cast("bigint"))


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return a snapshot of all files under `folder`, recursively; empty if it does not exist.

    The listing runs on executors. Unlike Spark's `binaryFile` source, it includes empty files,
    which the loaders must report, and names that start with `_`.
    """
    if not storage.exists(spark, folder):
        empty_df = spark.createDataFrame([], LISTING_SCHEMA).where("false")
        return empty_df.withColumn("location", lit(""))
    root = storage.qualify_location(spark, folder)
    parallelism = spark.sparkContext.defaultParallelism
    entries = spark.sql("SELECT '' AS path, CAST(NULL AS BIGINT) AS size")
    for _ in range(SPREAD_LEVELS):
        entries = flat_map(entries, partial(_list_entry, root, False), LISTING_SCHEMA)
        entries = entries.repartition(parallelism, "path")
    files = flat_map(entries, partial(_list_entry, root, True), LISTING_SCHEMA)
    return checkpoint(files).withColumn("location", concat(lit(f"{root}/"), "path"))


def _list_entry(root: str, to_the_bottom: bool, entry: dict) -> Iterator[dict]:
    """Yield a file entry unchanged, or the contents of a directory (an entry with a null size)."""
    if entry["size"] is not None:
        yield entry
        return
    for info in _children(*storage.connect(f"{root}/{entry['path']}")):
        path = entry["path"] + info.base_name
        if _is_auxiliary_file(info.base_name):
            continue
        if info.type == fs.FileType.Directory:
            child = {"path": f"{path}/", "size": None}
            yield from _list_entry(root, True, child) if to_the_bottom else [child]
        elif info.is_file:
            yield {
                "path": path,
                "modified_at": info.mtime.replace(tzinfo=None),
                "size": info.size,
            }


def _children(filesystem: fs.FileSystem, folder: str) -> Iterator[fs.FileInfo]:
    """Yield a directory's entries. Local listings are paginated; Arrow lists others all at once."""
    if not isinstance(filesystem, fs.LocalFileSystem):
        yield from filesystem.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        )
    elif os.path.exists(folder):
        with os.scandir(folder) as entries:
            for page in batched(entries, _BATCH_ROWS):
                yield from filesystem.get_file_info([entry.path for entry in page])


def _is_auxiliary_file(name: str) -> bool:
    """Return whether `name` is a success marker, checksum or temporary output left by a writer."""
    is_hidden_artifact = name.startswith(".") and name.endswith(
        (".crc", storage.UNFINISHED_SUFFIX)
    )
    return is_hidden_artifact or name in ("_SUCCESS", "_temporary")


def repartition_by_size(df: DataFrame, size_expr: str) -> DataFrame:
    """Repartition so each task reads about `TASK_BYTES`, given `size_expr` bytes per row."""
    total_bytes = df.agg(expr(f"sum({size_expr} + {OPEN_COST_BYTES})")).first()[0] or 0
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, total_bytes // TASK_BYTES))


def open_entry(file: dict) -> BinaryIO:
    """Open a file row for reading within a task. Small files are fetched in a single request."""
    if "content" in file:
        return io.BytesIO(file["content"])
    source = storage.open_file(file["location"])
    if source.size() > _ONE_REQUEST_BYTES:
        return source
    with source:
        return io.BytesIO(source.read())


def with_content(files: DataFrame) -> DataFrame:
    """Load each file's bytes into a `content` column, unless it is already present."""
    if is_packed(files):
        return files
    schema = StructType(files.drop("location").schema.fields + CONTENT)
    return flat_map(repartition_by_size(files, "size"), _read_entry, schema)


def _read_entry(file: dict) -> Iterator[dict]:
    with open_entry(file) as source:
        yield {**file, "content": source.read()}


def write_tree(files: DataFrame, folder: str) -> None:
    """Write each row's `content` to its `path` under `folder`, directly from the executors.

    Content is streamed in chunks, so Python never has to buffer a large file in full.
    """
    root = storage.qualify_location(files.sparkSession, folder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _iter_rows(batches)
        for first_row in rows:
            file_rows = chain([first_row], islice(rows, first_row["further_chunks"]))
            chunks = (row["chunk"] or b"" for row in file_rows)
            storage.write_chunks_atomically(
                chunks, _resolve_location(root, first_row["path"])
            )
        yield from ()

    _force_execution(
        _split_into_chunks(files).mapInArrow(write_partition, LISTING_SCHEMA)
    )


def _split_into_chunks(files: DataFrame) -> DataFrame:
    """Explode each file into consecutive chunk rows; `further_chunks` counts those remaining."""

    def build_chunks(content: Column) -> Column:
        last_idx = (greatest(octet_length(content) - 1, lit(0)) / _CHUNK_BYTES).cast(
            "int"
        )
        return transform(
            sequence(lit(0), last_idx),
            lambda i: struct(
                substring(content, i * _CHUNK_BYTES + 1, _CHUNK_BYTES).alias("chunk"),
                (last_idx - i).alias("further_chunks"),
            ),
        )

    return files.select("path", inline(evaluate_once(col("content"), build_chunks)))


def copy_files(files: DataFrame, folder: str) -> None:
    """Copy files byte for byte into `folder`, preserving their relative paths."""
    if is_packed(files):
        write_tree(files, folder)
    else:
        root = storage.qualify_location(files.sparkSession, folder)
        for_each_file(repartition_by_size(files, "size"), partial(_write_entry, root))


def _write_entry(root: str, file: dict) -> None:
    location = _resolve_location(root, file["path"])
    with open_entry(file) as source:
        storage.write_stream_atomically(source, location)


def _resolve_location(root: str, path: str) -> str:
    if ".." in path.split("/"):
        raise ValueError(f"{path} points outside {root}")
    return f"{root}/{path}"


def for_each_file(files: DataFrame, func: Callable[[dict], None]) -> None:
    """Call `func` on each row on the executors. Task retries may repeat the call."""

    def process_file(file: dict) -> list[dict]:
        func(file)
        return []

    _force_execution(flat_map(files, process_file, LISTING_SCHEMA))


def _force_execution(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()


def flat_map(
    files: DataFrame, func: Callable[[dict], Iterable[dict]], schema: StructType
) -> DataFrame:
    """Apply `func` to each file row as a dict and flatten the results into a DataFrame."""
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for file in _iter_rows(batches) for row in func(file))
        for batch in _batch_rows(rows):
            yield pa.RecordBatch.from_pylist(batch, arrow_schema)

    return files.mapInArrow(map_batches, schema)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows from Arrow batches as dicts, converting about `_BATCH_BYTES` at a time."""
    for batch in batches:
        step = len(batch) * _BATCH_BYTES // (batch.nbytes + 1) + 1
        for start in range(0, len(batch), step):
            yield from batch.slice(start, step).to_pylist()


def _batch_rows(rows: Iterable[dict]) -> Iterator[list[dict]]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row.get("content") or b"")
        if batch_bytes >= _BATCH_BYTES or len(batch) >= _BATCH_ROWS:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
