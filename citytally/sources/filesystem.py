"""Hadoop file system operations that the DataFrame API does not provide."""

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


def _escape_glob(text: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", text)


def build_escaped_path(directory: str, name: str) -> str:
    """Build a file path, escaping glob characters in `name` so Spark reads it literally."""
    return f"{directory}/{_escape_glob(name)}"


def path_of_uri(uri: str) -> str:
    """Convert a `_metadata.file_path` URI to a glob-escaped path."""
    return _escape_glob(unquote(uri))


class FileSystemClient:
    """Lists, creates and renames files on any file system that Spark can access."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path = self._class("org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def _class(self, name: str):
        return getattr(self._jvm, name)

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def uri(self, path: str) -> str:
        """Return `path` as a fully qualified, percent-encoded URI."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def require_free(self, path: str) -> None:
        """Raise `FileExistsError` if `path` already exists."""
        if self.exists(path):
            raise FileExistsError(path)

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, excluding those that Spark treats as hidden."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        # Join the paths into one string so a listing of any size is fetched in a single JVM call.
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(hadoop_path)
        )
        listing = self._class("scala.Predef").genericWrapArray(paths).mkString("\0")
        names = (path.rpartition("/")[2] for path in listing.split("\0") if path)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files at or under `path`, which may be a glob."""
        fs, hadoop_path = self._locate(path)
        statuses = fs.globStatus(hadoop_path) or []
        return sum(
            fs.getContentSummary(status.getPath()).getLength() for status in statuses
        )

    def create_marker(self, path: str) -> None:
        """Create an empty marker file; fail if it already exists."""
        fs, hadoop_path = self._locate(path)
        fs.create(hadoop_path, False).close()

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory to `target`, which must not already exist."""
        self.require_free(target)
        fs, hadoop_path = self._locate(target)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"could not move {source} to {target}")

    @contextmanager
    def publishing(self, target: str, *, overwrite: bool = False) -> Iterator[str]:
        """Yield a staging path for a file or directory and rename it to `target` on success.

        With `overwrite`, an existing target is kept as a backup at `TARGET.replaced-ID`.
        On failure, the existing target is left in place or restored.
        """
        target, run_id = target.rstrip("/"), uuid4().hex
        if not overwrite:
            self.require_free(target)
        staging_path = f"{target}.{run_id}.partial"
        backup_path = f"{target}.replaced-{run_id}"
        yield staging_path
        try:
            if overwrite and self.exists(target):
                self.rename(target, backup_path)
            self.rename(staging_path, target)
        finally:
            if self.exists(backup_path) and not self.exists(target):
                self.rename(backup_path, target)

    def concatenate(
        self, sources: Iterable[str], target: str, preamble: bytes = b""
    ) -> None:
        """Concatenate files into a new file, streaming their bytes through a fixed-size buffer."""
        copy_bytes = self._class("org.apache.hadoop.io.IOUtils").copyBytes
        fs, hadoop_path = self._locate(target)
        output_stream = fs.create(hadoop_path, False)
        try:
            output_stream.write(preamble)
            for source in sources:
                source_fs, source_path = self._locate(source)
                input_stream = source_fs.open(source_path)
                try:
                    copy_bytes(input_stream, output_stream, _COPY_BUFFER_BYTES)
                finally:
                    input_stream.close()
        finally:
            output_stream.close()

    def create_folder(self, path: str) -> None:
        """Create a directory; fail if the path already exists."""
        self.require_free(path)
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def create_temporary_folder(self, path: str) -> None:
        """Create a new directory that is deleted when the application exits."""
        self.create_folder(path)
        fs, hadoop_path = self._locate(path)
        fs.deleteOnExit(hadoop_path)
