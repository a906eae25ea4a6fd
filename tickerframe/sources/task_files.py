"""List and read files inside Spark tasks, using Arrow filesystems.

Spark's built-in readers hold the file listing on the driver and cannot take paths or byte ranges from a table. They
also skip empty files and file names that start with an underscore or contain a colon.
"""

import os
from collections.abc import Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tickerframe.sources.filesystem import to_uri

# Maps each supported Hadoop URI scheme to its Arrow equivalent.
ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3a": "s3",
    "s3": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}

_READ_AHEAD_BYTES = 2**16


def arrow_uri(spark: SparkSession, folder: str) -> str | None:
    """Return the folder's URI for a :class:`TaskFolder`, or None if Arrow does not support its scheme."""
    scheme, _, location = to_uri(spark, folder).partition(":")
    return f"{ARROW_SCHEMES[scheme]}:{location}" if scheme in ARROW_SCHEMES else None


class TaskFolder:
    """Folder access from within a task. File metadata is a dict of ``file_path``, ``size`` and ``modified_us``."""

    def __init__(self, uri: str):
        self.filesystem, root = fs.FileSystem.from_uri(uri)
        self.root = root.rstrip("/") + "/"

    def entries(self) -> Iterator[dict]:
        """Yield the ``name`` (as bytes) and ``is_folder`` flag of each direct child of the folder.

        A local or mounted folder is listed lazily, without a stat call per file. A remote store returns its whole
        listing at once, including sizes and modification times.
        """
        if self._is_mounted():
            with os.scandir(os.fsencode(self.root)) as entries:
                yield from (
                    {
                        "name": entry.name,
                        "is_folder": entry.is_dir(follow_symlinks=False),
                    }
                    for entry in entries
                )
            return
        for info in self.filesystem.get_file_info(fs.FileSelector(self.root)):
            is_folder = info.type == fs.FileType.Directory
            yield {
                "name": os.fsencode(info.base_name),
                "is_folder": is_folder,
                **self._listed(info),
            }

    def files_of(self, entry: dict) -> Iterator[dict]:
        """Return the file metadata for one of the :meth:`entries`, listing it recursively if it is a folder."""
        name = os.fsdecode(entry["name"])
        path = self.root + name
        if self._is_mounted():
            return map(self._look_up, _walk(path) if entry["is_folder"] else [path])
        if not entry["is_folder"]:
            return iter(
                [
                    {
                        "file_path": name,
                        "size": entry["size"],
                        "modified_us": entry["modified_us"],
                    }
                ]
            )
        file_infos = self.filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=True, recursive=True)
        )
        return (self._listed(info) for info in file_infos if info.is_file)

    @contextmanager
    def open(self, metadata: dict) -> Iterator[pa.NativeFile]:
        """Open a listed file. Raise ``OSError`` on exit if the file has changed since it was listed."""
        with self.filesystem.open_input_file(
            self.root + metadata["file_path"]
        ) as source:
            yield source
        if (
            not self._look_up(self.root + metadata["file_path"]).items()
            <= metadata.items()
        ):
            raise OSError(f"{metadata['file_path']} has changed since it was listed")

    def _is_mounted(self) -> bool:
        return isinstance(self.filesystem, fs.LocalFileSystem)

    def _look_up(self, path: str) -> dict:
        """Return the file metadata for ``path``. The size is None for a broken symlink or a non-UTF-8 name."""
        path = path.encode(errors="replace").decode()
        try:
            return self._listed(self.filesystem.get_file_info(path))
        except OSError:
            return self._listed(fs.FileInfo(path))

    def _listed(self, info: fs.FileInfo) -> dict:
        modified_us = None if info.mtime_ns is None else info.mtime_ns // 1000
        return {
            "file_path": info.path.removeprefix(self.root),
            "size": info.size,
            "modified_us": modified_us,
        }


def read_lines(
    source: pa.NativeFile, start: int, end: int, max_line_bytes: int
) -> tuple[int, bytes]:
    """Read the complete lines that begin in byte range ``[start, end)``. Return the first line's offset and the data."""
    data = (
        source.read_at(end - start + 1, start - 1)
        if start
        else b"\n" + source.read_at(end, 0)
    )
    skipped_bytes = data.find(b"\n") + 1 or len(data)
    chunks, offset = [data[skipped_bytes:]], end
    while chunks[-1] and not chunks[-1].endswith(b"\n") and offset < source.size():
        if offset - end > max_line_bytes:
            raise OSError(f"A line is longer than {max_line_bytes} bytes")
        chunks.append(
            b"".join(source.read_at(_READ_AHEAD_BYTES, offset).partition(b"\n")[:2])
        )
        offset += _READ_AHEAD_BYTES
    return start - 1 + skipped_bytes, b"".join(chunks)


def _walk(folder: str) -> Iterator[str]:
    """Yield file paths recursively, skipping folders that are unreadable or were deleted after being listed."""
    with suppress(PermissionError, FileNotFoundError), os.scandir(folder) as entries:
        for entry in entries:
            yield from (
                _walk(entry.path)
                if entry.is_dir(follow_symlinks=False)
                else [entry.path]
            )
