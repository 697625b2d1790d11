"""List and extract the members of ZIP archives, including nested archives.

Members are hashed and copied as streams, so only their names, sizes and digests are shuffled. A
large archive in a directory is split across several tasks, each processing one shard (`share`) of
its members. A large nested archive is first spilled to shared storage, then sharded the same way.
"""

import hashlib
import lzma
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    concat_ws,
    expr,
    lit,
    try_element_at,
)
from pyspark.sql.types import ArrayType, StructType

from labourscope.functions.text import base_name
from labourscope.schemas import BIGINT, STRING, fields
from labourscope.sources import storage
from labourscope.sources.trees import (
    repartition_by_size,
    flat_map,
    for_each_file,
    is_packed,
    open_entry,
)
from labourscope.sources.workspace import scratch_folder, write_table

SHARE_BYTES = 64 << 20

# A non-null `location` points to a spilled nested archive that has not been listed yet.
_MEMBER_SCHEMA = StructType(
    fields(STRING, "path")
    + fields(ArrayType(STRING), "entries")
    + fields(BIGINT, "size")
    + fields(STRING, "sha256 location")
    + fields(ArrayType(STRING), "ancestors")
)
_ORDER_SCHEMA = StructType(
    fields(STRING, "location target")
    + fields(BIGINT, "size")
    + fields(ArrayType(STRING), "entries")
)
_SHARES = "size DIV {} + 1"

# Errors `zipfile` raises for truncated, invalid, encrypted or corrupt data. `OSError` is
# deliberately excluded: storage errors must fail the task so that Spark retries it.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def list_contents(files: DataFrame) -> DataFrame:
    """Return one row per `.zip` member, at any nesting depth, and one row per non-ZIP file.

    `entries` holds the entry names from outermost to innermost, and `name` is the base name of the
    last. Files and members that cannot be opened or extracted have a null `size` and `sha256`.
    """
    empty_arrays = [
        f"CAST(array() AS array<string>) AS {name}" for name in ("entries", "ancestors")
    ]
    if is_packed(files):
        tasks = files.selectExpr(
            "path", "content", *empty_arrays, "0 AS share", "1 AS shares"
        )
        members = flat_map(tasks, partial(_list_file_contents, None), _MEMBER_SCHEMA)
    else:
        members = _list_archives_in_parallel(
            files.selectExpr("path", "location", "size", *empty_arrays)
        )
    member_path = coalesce(try_element_at("entries", lit(-1)), "path")
    return members.drop("location", "ancestors").withColumn(
        "name", base_name(member_path)
    )


def _list_archives_in_parallel(archives: DataFrame) -> DataFrame:
    spark = archives.sparkSession
    members_by_level = []
    shard_count_expr = (
        f"IF(endswith(path, '.zip'), {_SHARES.format(SHARE_BYTES)}, 1) AS shares"
    )
    with scratch_folder(spark) as scratch_dir:
        list_shard = partial(
            _list_file_contents, storage.qualify_location(spark, scratch_dir)
        )
        while not members_by_level or not archives.isEmpty():
            tasks = archives.selectExpr("*", shard_count_expr)
            tasks = tasks.withColumn("share", expr("explode(sequence(0, shares - 1))"))
            members = flat_map(
                repartition_by_size(tasks, "size DIV shares"),
                list_shard,
                _MEMBER_SCHEMA,
            )
            members = write_table(members, None, "members")
            members_by_level.append(members.filter("location IS NULL"))
            archives = members.filter("location IS NOT NULL")
    return reduce(DataFrame.union, members_by_level)


def copy_contents(files: DataFrame, members: DataFrame, folder: str) -> None:
    """Copy `members` (rows from `list_contents`) to `folder/<dataset>/<staged_name>`.

    A member's path inside the archive never determines its destination.
    """
    spark = files.sparkSession
    target = concat_ws(
        "/", lit(storage.qualify_location(spark, folder)), "dataset", "staged_name"
    )
    members = members.select("path", "entries", target.alias("target"))
    copy_requests = collect_list(F.struct("entries", "target")).alias("orders")
    if is_packed(files):
        tasks = files.select("path", "content").join(
            members.groupBy("path").agg(copy_requests), "path"
        )
        for_each_file(tasks, lambda file: list(_copy_members(None, file)))
        return
    shard_id = expr(
        f"pmod(hash(get(entries, 0)), {_SHARES.format(SHARE_BYTES)}) AS share"
    )
    members = files.select("path", "location", "size").join(members, "path")
    with scratch_folder(spark) as scratch_dir:
        copy_shard = partial(
            _copy_members, storage.qualify_location(spark, scratch_dir)
        )
        while True:
            tasks = members.groupBy("location", "size", shard_id).agg(copy_requests)
            deferred = flat_map(
                repartition_by_size(tasks, f"least(size, {SHARE_BYTES})"),
                copy_shard,
                _ORDER_SCHEMA,
            )
            members = write_table(deferred, scratch_dir, uuid.uuid4().hex)
            if members.isEmpty():
                return


def _list_file_contents(scratch_dir: str | None, file: dict) -> Iterator[dict]:
    with open_entry(file) as source:
        is_archive = file["path"].endswith(".zip")
        members = (
            _walk_archive(source, file, scratch_dir)
            if is_archive
            else [([], _digest(source))]
        )
        for entries, metadata in members:
            yield {"path": file["path"], "entries": entries, **metadata}


def _digest(source: BinaryIO) -> dict:
    digest, size = hashlib.sha256(), 0
    while chunk := source.read(1 << 20):
        digest.update(chunk)
        size += len(chunk)
    return {"size": size, "sha256": digest.hexdigest()}


def _walk_archive(
    source: BinaryIO, file: dict, scratch_dir: str | None
) -> Iterator[tuple[list, dict]]:
    """Yield each member's entry names and metadata, depth first; metadata is empty if corrupt."""
    try:
        pending = _list_members(
            zipfile.ZipFile(source), file["entries"], file["ancestors"]
        )
    except _DAMAGE:
        if file["share"] == 0:
            yield file["entries"], {}
        return
    pending = pending[file["share"] :: file["shares"]]
    while pending:
        archive, entries, ancestors = pending.pop()
        try:
            if not entries[-1].lower().endswith(".zip"):
                with archive.open(entries[-1]) as member:
                    yield entries, _digest(member)
                continue
            nested_file = _extract_member(archive, entries[-1], scratch_dir)
            with open_entry(nested_file) as nested_stream:
                digest = _digest(nested_stream)["sha256"]
            if digest in ancestors:
                raise zipfile.BadZipFile("The archive contains itself")
            if "location" in nested_file:
                yield entries, {**nested_file, "ancestors": [*ancestors, digest]}
            else:
                nested_archive = zipfile.ZipFile(open_entry(nested_file))
                pending += _list_members(nested_archive, entries, [*ancestors, digest])
        except _DAMAGE:
            yield entries, {}
        except OSError:
            # bzip2 is the only codec that raises `OSError` for corrupt data.
            if archive.getinfo(entries[-1]).compress_type != zipfile.ZIP_BZIP2:
                raise
            yield entries, {}


def _list_members(
    archive: zipfile.ZipFile, entries: list[str], ancestors: list[str]
) -> list[tuple]:
    """List file members, deduplicated by name because `ZipFile.open` reads the last duplicate."""
    names = dict.fromkeys(name for name in archive.namelist() if not name.endswith("/"))
    return [(archive, [*entries, name], ancestors) for name in names]


def _extract_member(
    archive: zipfile.ZipFile, name: str, scratch_dir: str | None
) -> dict:
    """Extract a member as a file tree row, held in memory or spilled to `scratch_dir` if large."""
    size = archive.getinfo(name).file_size
    if scratch_dir is None or size <= SHARE_BYTES:
        return {"content": archive.read(name)}
    location = f"{scratch_dir}/{uuid.uuid4().hex}.zip"
    with archive.open(name) as member:
        storage.write_stream_atomically(member, location)
    return {"location": location, "size": size}


def _copy_members(scratch_dir: str | None, file: dict) -> Iterator[dict]:
    """Execute the file's copy requests (`orders`).

    Requests for members of a large nested archive are yielded for the next pass.
    """
    pending = [file]
    while pending:
        file = pending.pop()
        with open_entry(file) as source:
            copy_requests = sorted(
                file["orders"], key=lambda request: request["entries"]
            )
            archive = zipfile.ZipFile(source) if copy_requests[0]["entries"] else None
            for prefix, group in groupby(
                copy_requests, lambda request: request["entries"][:1]
            ):
                member_requests = [
                    {**request, "entries": request["entries"][1:]} for request in group
                ]
                if not member_requests[0]["entries"]:
                    for request in member_requests:
                        source.seek(0)
                        storage.write_stream_atomically(
                            archive.open(*prefix) if prefix else source,
                            request["target"],
                        )
                elif "location" in (
                    nested_file := _extract_member(archive, *prefix, scratch_dir)
                ):
                    yield from (nested_file | request for request in member_requests)
                else:
                    pending.append(nested_file | {"orders": member_requests})
