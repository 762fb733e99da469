"""File access for local disks, HDFS and object stores."""

import io
import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from wardflow.session import is_local_mode

_URI = re.compile(
    r"(?P<scheme>[a-z][a-z0-9]*):(?://(?P<authority>[^/]*))?(?P<path>/.*)?", re.DOTALL
)

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Object stores have atomic writes, have no real directories, and implement moves as copies.
_OBJECT_STORES = ("s3", "gcs", "abfs")


class Folder:
    """A storage location given as a Spark-style URI. Without a scheme, it is a local or mounted path."""

    def __init__(self, uri: str):
        parts = _URI.fullmatch(uri.rstrip("/"))
        self.has_scheme = parts is not None
        self.uri = parts[0] if parts else os.path.abspath(uri)
        if parts is None or parts["scheme"] == "file":
            self._files, self.path = fs.LocalFileSystem(), (
                parts["path"] if parts else self.uri
            )
        else:
            scheme = _ARROW_SCHEMES.get(parts["scheme"], parts["scheme"])
            self._files, root = fs.FileSystem.from_uri(
                f"{scheme}://{parts['authority'] or ''}/"
            )
            self.path = root.rstrip("/") + (parts["path"] or "")

    def exists(self, name: str = "") -> bool:
        """Return whether the named entry exists, or the location itself if no name is given."""
        return self.describe(name).type != fs.FileType.NotFound

    def is_file(self) -> bool:
        """Return whether the location is a single file rather than a folder."""
        return self._files.get_file_info(self.path).is_file

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.create_dir(self.path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        entries = self._files.get_file_info(
            fs.FileSelector(self.path, allow_not_found=True)
        )
        return sorted(entry.base_name for entry in entries)

    def entries(
        self, name: str = "", recursive: bool = False
    ) -> Iterator[tuple[str, fs.FileInfo]]:
        """Yield a subfolder's files and folders, including empty and hidden ones, with paths relative to this folder."""
        selector = fs.FileSelector(
            self._inside(name), allow_not_found=True, recursive=recursive
        )
        for entry in self._files.get_file_info(selector):
            if entry.type in (fs.FileType.File, fs.FileType.Directory):
                yield entry.path.removeprefix(f"{self.path}/"), entry

    def describe(self, name: str) -> fs.FileInfo:
        """Return an entry's type, size and modification time."""
        return self._files.get_file_info(self._inside(name))

    def reading(self, name: str) -> io.BufferedReader:
        """Open a file for random-access reads, or raise FileNotFoundError."""
        return io.BufferedReader(
            self._files.open_input_file(self._inside(name)), 1 << 16
        )

    def read(self, name: str) -> bytes:
        """Return a file's bytes, or raise FileNotFoundError."""
        with self._files.open_input_stream(
            self._inside(name), compression=None
        ) as stream:
            return stream.read()

    def write(self, name: str, content: bytes | str) -> None:
        """Create or overwrite a file. Text is written as UTF-8."""
        is_atomic = self._files.type_name in _OBJECT_STORES
        with (
            self._files.open_output_stream(self._inside(name), None)
            if is_atomic
            else self.writing(name)
        ) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)

    @contextmanager
    def writing(self, name: str) -> Iterator[pa.NativeFile]:
        """Open a temporary file and rename it on success, so a failed task never leaves a partial target file."""
        target_path = self._inside(name)
        parent = posixpath.dirname(target_path)
        temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
        self._files.create_dir(parent)
        with self._files.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 16
        ) as stream:
            yield stream
        try:
            self._files.move(temp_path, target_path)
        except (OSError, pa.ArrowInvalid):
            self._files.delete_file(temp_path)
            raise

    def _inside(self, name: str) -> str:
        parts = name.split("/") if name else []
        if ".." in parts:
            raise ValueError(f"{name!r} leads out of {self.uri}")
        return "/".join([self.path, *parts])


class StagingFolder(Folder):
    """A uniquely named staging folder that its creator can discard."""

    def __init__(self, parent_uri: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(f"{parent_uri}/{self.name}")

    def discard(self) -> None:
        """Delete the folder and its contents."""
        self._files.delete_dir(self.path)


def resolve_executor_folder(spark: SparkSession, uri: str) -> Folder:
    """Return a folder for use on executors. Clusters require a URI scheme, since a bare path is local to each node."""
    folder = Folder(uri)
    if not (folder.has_scheme or is_local_mode(spark)):
        raise ValueError(f"on a cluster a folder needs a full URI, got {uri!r}")
    return folder
