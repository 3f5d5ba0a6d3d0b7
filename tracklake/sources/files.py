"""List, read and write named files on the executors, with one folder per library.

Spark's built-in writers cannot set file names. Its readers collect the whole listing on the driver,
which does not scale to millions of folders, and they skip empty files.

A library folder is either directly under the root or in a *shelf*: a shard folder named
``shelf=<any name>`` under the root. A folder can only be listed by a single task, so sharding into
shelves is what allows many libraries to be discovered in parallel.
"""

from __future__ import annotations

import hashlib
import os
import re
import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from itertools import batched, chain, groupby, pairwise
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow import compute, fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    forall,
    greatest,
    lit,
    octet_length,
    split,
    substr,
    substring_index,
    try_url_decode,
    xxhash64,
)

from tracklake.session import shuffle_partitions
from tracklake.sources.folders import Folder
from tracklake.sources.scratch import ScratchSpace

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FOLDER_PREFIX = "library_id="
SHELF_PREFIX = "shelf="
FILE_PATH = ["folder", "file_name"]

# Length limits for a file name on a local disk and for a full key in the common object stores.
_MAX_LOCAL_NAME_BYTES = 255
_MAX_OBJECT_KEY_BYTES = 1024

_FACTS = "size bigint, modified_micros bigint"
_WRITTEN = "folder string, file_name string, digest string, rewritten boolean"
_FILES_PER_BATCH = 10_000
_GATHERED_BYTES = 1 << 20
_COPIED_AT_ONCE = 1 << 20


def list_library_files(
    spark: SparkSession,
    root: str,
    endings: Sequence[str],
    folders: DataFrame | None = None,
) -> DataFrame:
    """List files with a suffix in ``endings`` in all library folders, or only in ``folders``.

    The listing is not recursive. Returns each file's ``library_id``, ``folder``, ``file_name``,
    ``size`` and ``modified_micros``.
    """
    root, endings = Folder(spark, root).uri, tuple(endings)

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_store(root)
        return _to_record_batches(
            {
                "folder": folder,
                "file_name": entry.base_name,
                "size": entry.size,
                "modified_micros": entry.mtime_ns // 1000,
            }
            for batch in batches
            for folder in batch["folder"].to_pylist()
            for entry in filesystem.get_file_info(fs.FileSelector(f"{base}/{folder}"))
            if entry.is_file and entry.base_name.endswith(endings)
        )

    return (
        (
            list_library_folders(spark, root)
            if folders is None
            else folders.select("folder")
        )
        .repartition(shuffle_partitions(spark), "folder")
        .distinct()
        .mapInArrow(list_files, f"folder string, file_name string, {_FACTS}")
        .withColumn("library_id", library_id_from_folder())
    )


def list_library_folders(spark: SparkSession, root: str) -> DataFrame:
    """List each library's ``folder``, relative to ``root``. Shelves are listed in parallel."""
    root = Folder(spark, root).uri

    def expand_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_store(root)

        def expand(folder: str) -> Iterable[str]:
            if folder.startswith(FOLDER_PREFIX):
                return [folder]
            prefixes = FOLDER_PREFIX if folder else (FOLDER_PREFIX, SHELF_PREFIX)
            names = _list_subfolders(filesystem, f"{base}/{folder}")
            return (
                f"{folder}/{name}".lstrip("/")
                for name in names
                if name.startswith(prefixes)
            )

        folders = (
            folder for batch in batches for folder in batch["folder"].to_pylist()
        )
        return _to_record_batches(
            {"folder": path} for folder in folders for path in expand(folder)
        )

    root_df = spark.range(1, numPartitions=1).selectExpr("'' AS folder")
    return (
        root_df.mapInArrow(expand_folders, "folder string")
        .repartition(shuffle_partitions(spark), "folder")
        .mapInArrow(expand_folders, "folder string")
    )


def look_up_files(paths_df: DataFrame, root: str) -> DataFrame:
    """Add listing metadata for each ``folder`` and ``file_name``. Missing files get a null size."""
    spark = paths_df.sparkSession
    root = Folder(spark, root).uri

    def add_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_store(root)
        for batch in batches:
            paths = zip(*(batch[column].to_pylist() for column in FILE_PATH))
            infos = filesystem.get_file_info(
                [f"{base}/{folder}/{name}" for folder, name in paths]
            )
            sizes = pa.array(
                [info.size if info.is_file else None for info in infos], pa.int64()
            )
            mtimes = pa.array(
                [(info.mtime_ns or 0) // 1000 for info in infos], pa.int64()
            )
            yield batch.append_column("size", sizes).append_column(
                "modified_micros", mtimes
            )

    repartitioned_df = paths_df.repartition(shuffle_partitions(spark), *FILE_PATH)
    metadata_df = repartitioned_df.mapInArrow(
        add_metadata, f"{paths_df.schema.toDDL()}, {_FACTS}"
    )
    return metadata_df.withColumn("library_id", library_id_from_folder())


def with_content(files_df: DataFrame, root: str) -> DataFrame:
    """Add each listed file's binary ``content``, distributing a library's files across tasks."""
    spark = files_df.sparkSession
    root = Folder(spark, root).uri

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_store(root)
        for file in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            path = f"{base}/{file['folder'][0]}/{file['file_name'][0]}"
            content = None
            if file["size"][0].is_valid:
                with filesystem.open_input_stream(path, compression=None) as stream:
                    content = pa.py_buffer(stream.read())
            yield file.append_column("content", _to_binary_array(content))

    repartitioned_df = files_df.repartition(shuffle_partitions(spark), *FILE_PATH)
    schema = f"{files_df.schema.toDDL()}, content binary"
    return repartitioned_df.mapInArrow(
        lambda batches: coalesce_batches(read(batches)), schema
    )


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge small batches to reduce per-batch transfer overhead. Batches are never split."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        batch_bytes = batch.nbytes
        if buffer and buffered_bytes + batch_bytes > _GATHERED_BYTES:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, buffered_bytes = [], 0
        if batch_bytes > _GATHERED_BYTES:
            yield batch
        else:
            buffer.append(batch)
            buffered_bytes += batch_bytes
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def write_library_files(
    chunks_df: DataFrame,
    root: str,
    scratch: ScratchSpace,
    order: Sequence[str] = (),
    only_changed: bool = False,
    num_shelves: int = 0,
    timestamp_re: re.Pattern[bytes] | None = None,
    whole: bool = False,
) -> DataFrame:
    """Write the ``text`` of ``chunks_df`` to ``<root>/<library folder>/<file_name>`` as UTF-8.

    Each file's chunks are sorted by ``order`` and streamed, so the file need not fit in memory.
    Output goes to a hidden temporary file that is then renamed, atomically replacing any file from
    an earlier run or task attempt. With ``only_changed``, unchanged files are skipped. The
    comparison reads the actual file, so one that was edited or deleted is still restored.
    If ``timestamp_re`` matches the start of its first chunk, the comparison ignores the captured
    group. Set ``whole`` if each chunk is a complete file, to write it without a shuffle.

    Returns each file's ``library_id``, ``folder``, ``file_name``, SHA-256 ``digest`` and
    ``rewritten`` flag, materialized in ``scratch``. A retried task does not count the writes of its
    earlier attempts.
    """
    root = Folder(chunks_df.sparkSession, root).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_store(root)

        def write_group(path: str, runs: Iterable[tuple[str, bytes]]) -> dict:
            folder, _, name = path.partition("\0")
            chunks = (text for _, text in runs)
            result = _write_file(
                filesystem, f"{base}/{folder}", name, chunks, only_changed, timestamp_re
            )
            return {"folder": folder, "file_name": name} | result

        runs = (run for batch in batches for run in _iter_text_by_path(batch))
        return _to_record_batches(
            write_group(*group) for group in groupby(runs, key=lambda run: run[0])
        )

    file_key = ["library_id", "file_name"]
    if not whole:
        # Store the hash in a column so it is computed once per chunk, not per sort comparison.
        chunks_df = chunks_df.repartition(*file_key).withColumn(
            "_hash", xxhash64(*file_key)
        )
        chunks_df = chunks_df.sortWithinPartitions("_hash", *file_key, *order)
    return scratch.save(
        chunks_df.select(
            concat_ws("\0", library_folder(num_shelves), "file_name").alias("path"),
            "text",
        )
        .mapInArrow(write_partition, _WRITTEN)
        .withColumn("library_id", library_id_from_folder())
    )


def library_folder(num_shelves: int = 0) -> Column:
    """Build a library's folder path, optionally sharded across ``num_shelves`` shelves.

    The library ID is URL-encoded, so the folder name is always a single path segment.
    """
    name = expr(
        f"concat('{FOLDER_PREFIX}', replace(url_encode(library_id), '*', '%2A'))"
    )
    if not num_shelves:
        return name
    return concat(
        expr(f"concat('{SHELF_PREFIX}', crc32(library_id) % {num_shelves}, '/')"), name
    )


def is_library_file() -> Column:
    """Check whether ``folder`` and ``file_name`` form a valid file path in a library folder."""
    path = concat("folder", lit("/"), "file_name")
    char = r"[^/\x00]"
    pattern = rf"\A({SHELF_PREFIX}{char}*/)?{FOLDER_PREFIX}{char}*/(?!\.){char}+\z"
    within_limit = forall(
        split(path, "/"), lambda name: octet_length(name) <= _MAX_LOCAL_NAME_BYTES
    )
    return path.rlike(pattern) & ~col("file_name").contains("/") & within_limit


def is_valid_file_name(spark: SparkSession, root: str) -> Column:
    """Check whether the file system of ``root`` allows ``file_name`` in a library folder."""
    target = urlsplit(quote(Folder(spark, root).uri, safe=":/@"))
    folder = library_folder()
    name = col("file_name")
    longest_segment = greatest(octet_length(folder), octet_length(name))
    if target.scheme == "file":
        is_valid = longest_segment <= _MAX_LOCAL_NAME_BYTES
    elif target.scheme in ("hdfs", "viewfs"):
        conf = spark._jsc.hadoopConfiguration()
        limit = conf.getInt(
            "dfs.namenode.fs-limits.max-component-length", _MAX_LOCAL_NAME_BYTES
        )
        is_valid = (lit(limit == 0) | (longest_segment <= limit)) & ~name.contains(":")
    else:
        key = concat_ws("/", lit(unquote(target.path).strip("/") or None), folder, name)
        is_valid = octet_length(key) <= _MAX_OBJECT_KEY_BYTES
    return is_valid & ~name.contains("\0")


def library_id_from_folder() -> Column:
    """Parse the ``library_id`` from the ``folder`` column."""
    encoded = substr(substring_index("folder", "/", -1), lit(len(FOLDER_PREFIX) + 1))
    return coalesce(try_url_decode(encoded), encoded)


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a qualified Hadoop path."""
    parts = urlsplit(quote(uri, safe=":/@"))
    scheme = "s3" if parts.scheme == "s3a" else parts.scheme
    return fs.FileSystem.from_uri(f"{scheme}://{parts.netloc}{parts.path}")


def _list_subfolders(filesystem: fs.FileSystem, path: str) -> Iterator[str]:
    """Yield subfolder names. Local listings are lazy; Arrow fetches other listings in full."""
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(path) as entries:
            yield from (entry.name for entry in entries if entry.is_dir())
    else:
        entries = filesystem.get_file_info(fs.FileSelector(path))
        yield from (entry.base_name for entry in entries if not entry.is_file)


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(list(batch))
        for batch in batched(rows, _FILES_PER_BATCH)
    )


def _iter_text_by_path(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """Yield the path and concatenated text for each run of rows with the same path.

    The text stays in UTF-8: as a Python string, one emoji would make it four times as large.
    """
    runs = compute.run_end_encode(batch["path"])
    texts = batch["text"].cast(pa.large_binary())
    bounds = pairwise([0, *runs.run_ends.to_pylist()])
    for path, (start, end) in zip(runs.values.to_pylist(), bounds):
        yield path, b"".join(texts[start:end].to_numpy(zero_copy_only=False))


def _to_binary_array(content: pa.Buffer | None) -> pa.Array:
    """Wrap ``content`` in a single-element binary array without copying it."""
    if content is None:
        return pa.nulls(1, pa.binary())
    _, offsets = pa.array([0, content.size], pa.int32()).buffers()
    return pa.Array.from_buffers(pa.binary(), 1, [None, offsets, content])


def _write_file(
    filesystem: fs.FileSystem,
    folder: str,
    name: str,
    chunks: Iterator[bytes],
    only_changed: bool,
    timestamp_re: re.Pattern[bytes] | None = None,
) -> dict:
    """Write a file atomically and return its final ``digest`` and whether it was ``rewritten``."""
    if "/" in name or name in ("", ".", ".."):
        raise ValueError(f"not a file name: {name!r}")
    path = f"{folder}/{name}"
    temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
    old_hash = hashlib.sha256()
    new_hash = hashlib.sha256()
    if only_changed and filesystem.get_file_info(path).is_file:
        if (
            chunks := _chunks_if_changed(
                filesystem, path, chunks, timestamp_re, old_hash
            )
        ) is None:
            return {"digest": old_hash.hexdigest(), "rewritten": False}
    filesystem.create_dir(folder)
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            for chunk in chunks:
                new_hash.update(chunk)
                stream.write(chunk)
        filesystem.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise
    return {"digest": new_hash.hexdigest(), "rewritten": True}


def _chunks_if_changed(
    filesystem: fs.FileSystem,
    path: str,
    chunks: Iterator[bytes],
    timestamp_re: re.Pattern[bytes] | None,
    digest: hashlib._Hash,
) -> Iterator[bytes] | None:
    """Return the full content of ``chunks``, or None if it matches the existing file.

    Chunks consumed by the comparison are re-read from the file. Only the first is kept in memory,
    so that a file that differs in a later chunk still gets the new timestamp.
    """
    first, offset = next(chunks, b""), 0
    with filesystem.open_input_file(path) as file:
        for index, chunk in enumerate(chain([first], chunks)):
            digest.update(old_chunk := file.read(len(chunk)))
            if index == 0 and _replace_stamp(old_chunk, first, timestamp_re) != first:
                return chain([first], chunks)
            if index > 0 and old_chunk != chunk:
                return chain(
                    _read_with_prefix(first, filesystem, path, offset), [chunk], chunks
                )
            offset += len(chunk)
        return (
            None
            if offset == file.size()
            else _read_with_prefix(first, filesystem, path, offset)
        )


def _replace_stamp(
    old: bytes, new: bytes, timestamp_re: re.Pattern[bytes] | None
) -> bytes:
    match = timestamp_re and timestamp_re.match(old)
    start, end = match.span(1) if match else (0, 0)
    return old[:start] + new[start:end] + old[end:]


def _read_with_prefix(
    first: bytes, filesystem: fs.FileSystem, path: str, size: int
) -> Iterator[bytes]:
    """Yield the first ``size`` bytes of a file, with the leading bytes replaced by ``first``."""
    yield first
    with filesystem.open_input_file(path) as file:
        for offset in range(len(first), size, _COPIED_AT_ONCE):
            yield file.read_at(min(size - offset, _COPIED_AT_ONCE), offset)
