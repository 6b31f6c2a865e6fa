"""Direct file I/O on executors, for operations that Spark's readers and writers do not support.

Covers listing files, reading the files named in a table, and writing files with explicit names.
"""

from __future__ import annotations

import os
import posixpath
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs

from gridloom.scaling.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_NAMES_PER_BATCH = 10_000
_BATCH_BYTES = 4 * 1024 * 1024
_READ_AHEAD_BYTES = 64 * 1024
_LF, _CR = b"\n\r"


def is_mounted(uri: str) -> bool:
    """Return whether a qualified path is on a file system that is mounted on every node."""
    return uri.startswith("file:")


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified, unescaped Hadoop path to an Arrow file system and a path on it."""
    if is_mounted(uri):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))


def list_files(uri: str, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each input batch, yield the name, size and modification time of the folder's top-level files."""
    filesystem, folder = open_folder(uri)
    for _ in batches:
        if is_mounted(uri):
            entries = (
                filesystem.get_file_info(entry.path) for entry in os.scandir(folder)
            )
        else:
            entries = filesystem.get_file_info(fs.FileSelector(folder))
        files = (
            (entry.base_name, entry.size, entry.mtime_ns // 1000)
            for entry in entries
            if entry.is_file
        )
        while file_batch := list(islice(files, _NAMES_PER_BATCH)):
            yield pa.record_batch(
                list(map(list, zip(*file_batch))), ["file_name", "file_size", "micros"]
            )


def count_lines(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add ``lines``, the number of lines starting in each byte range. A file's last range is skipped and gets 0."""
    filesystem, folder = open_folder(uri)
    for batch in batches:
        counts = (
            (
                len(_read_range_lines(filesystem, folder, split))
                if split["stop"] < split["file_size"]
                else 0
            )
            for split in batch.to_pylist()
        )
        yield batch.append_column("lines", pa.array(counts, pa.int64()))


def read_ranges(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the lines that start within each byte range, numbered from its ``first_no``.

    Ranges are partitioned by file id and start offset, so files with colliding ids reach the same task,
    which raises ``ValueError``.
    """
    filesystem, folder = open_folder(uri)
    names_by_id: dict[int, str] = {}
    buffer, buffered_bytes = [], 0
    for split in _rows(batches):
        if (
            existing_name := names_by_id.setdefault(
                split["file_id"], split["file_name"]
            )
        ) != split["file_name"]:
            raise ValueError(
                f"{existing_name} and {split['file_name']} have the same hash; rename one of them"
            )
        lines = _read_range_lines(filesystem, folder, split)
        buffer.append((split, lines))
        buffered_bytes += lines.nbytes
        if buffered_bytes >= _BATCH_BYTES:
            yield _build_line_batch(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _build_line_batch(buffer)


def get_folder_size(uri: str) -> int:
    """Return the total size in bytes of all files under a mounted folder, as seen from this node."""
    _, folder = open_folder(uri)
    return sum(
        os.path.getsize(f"{parent}/{name}")
        for parent, _, names in os.walk(folder)
        for name in names
    )


def write_at_offsets(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each chunk at its offset, so that tasks can write to one file on a mounted disk in parallel.

    Retries are idempotent: a retried task writes the same bytes at the same offsets.
    """
    _, folder = open_folder(uri)
    bytes_written = 0
    for chunk in _rows(batches):
        path = _resolve_within_folder(folder, chunk["file_path"])
        os.makedirs(posixpath.dirname(path), exist_ok=True)
        with open(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as target:
            target.seek(chunk["offset"])
            bytes_written += target.write(chunk["content"])
    yield pa.record_batch({"bytes_written": pa.array([bytes_written], pa.int64())})


def write_in_sequence(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream sorted chunks into their files, for stores that only support sequential writes.

    Chunks with a ``part_path`` are written to that part file instead, and their target file is reported
    in ``in_parts``. A retried task overwrites the same files.
    """
    filesystem, folder = open_folder(uri)
    bytes_written, multipart_files = 0, set()
    for (file_path, part_path), chunks in groupby(
        _rows(batches), itemgetter("file_path", "part_path")
    ):
        path = _resolve_within_folder(folder, file_path)
        if part_path:
            path = _resolve_within_folder(folder, part_path)
            multipart_files.add(file_path)
        filesystem.create_dir(posixpath.dirname(path))
        with filesystem.open_output_stream(path, compression=None) as target:
            bytes_written += sum(target.write(chunk["content"]) for chunk in chunks)
    yield pa.record_batch(
        {
            "bytes_written": [bytes_written],
            "in_parts": pa.array([list(multipart_files)], pa.list_(pa.string())),
        }
    )


def _read_range_lines(
    filesystem: fs.FileSystem, folder: str, split: dict
) -> pa.BinaryArray:
    """Return the lines that start within a byte range, without line terminators. Splitting is vectorized."""
    # Read one byte before the range to detect whether a line starts exactly at the boundary.
    lookbehind = min(split["start"], 1)
    read_length = lookbehind + split["stop"] - split["start"]
    with filesystem.open_input_file(f"{folder}/{split['file_name']}") as stream:
        stream.seek(split["start"] - lookbehind)
        chunks = [stream.read(read_length), stream.read(_READ_AHEAD_BYTES)]
        while chunks[-1] and _LF not in chunks[-1] and _CR not in chunks[-1]:
            chunks.append(stream.read(_READ_AHEAD_BYTES))
    data = np.frombuffer(b"".join([*chunks, b"\r\n"]), np.uint8)

    line_breaks = np.flatnonzero((data == _LF) | (data == _CR))
    is_crlf_end = (data[line_breaks] == _LF) & (data[line_breaks - 1] == _CR)
    ends = line_breaks[~is_crlf_end]
    starts = np.append(0, line_breaks[~np.roll(is_crlf_end, -1)][:-1] + 1)
    offsets = np.stack([starts, ends], axis=1).astype(np.int32)
    lines_and_terminators = pa.Array.from_buffers(
        pa.binary(), offsets.size - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return lines_and_terminators.take(
        2 * np.flatnonzero((starts >= lookbehind) & (starts < len(chunks[0])))
    )


def _build_line_batch(
    splits_with_lines: list[tuple[dict, pa.BinaryArray]],
) -> pa.RecordBatch:
    splits, line_arrays = zip(*splits_with_lines)
    counts = np.array([len(lines) for lines in line_arrays])
    file_ids, first_line_nos, kinds = (
        [split[name] for split in splits] for name in ("file_id", "first_no", "kind")
    )
    return pa.record_batch(
        {
            "file_id": np.repeat(file_ids, counts),
            "line_no": np.repeat(first_line_nos - (counts.cumsum() - counts), counts)
            + np.arange(counts.sum()),
            "line_text": pa.concat_arrays(line_arrays),
            "kind": pa.array(kinds).take(np.repeat(np.arange(len(kinds)), counts)),
        }
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _resolve_within_folder(folder: str, relative_path: str) -> str:
    path = posixpath.normpath(f"{folder}/{relative_path}")
    if not path.startswith(f"{folder}/"):
        raise ValueError(f"{relative_path!r} points outside the target folder")
    return path
