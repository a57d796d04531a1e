"""Hadoop FileSystem helpers for file operations that the DataFrame API lacks."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, concat_ws, count, xxhash64


def read_first_bytes(spark: SparkSession, uri: str, num_bytes: int) -> bytes:
    """Read the first ``num_bytes`` of a file, given its URI from ``DataFrame.inputFiles``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(
        path
    )
    try:
        return bytes(stream.readNBytes(num_bytes))
    finally:
        stream.close()


def listing_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint of the path, size and modification time of every file under a folder."""
    try:
        files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    except AnalysisException:
        # If listing fails, return a unique fingerprint; reading the path will report the error.
        return uuid.uuid4().hex
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files.agg(concat_ws("-", count("*"), F.hex(digest))).first()[0]


class Folder:
    """A folder on any Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._context = spark.sparkContext
        self._path_class = getattr(self._context._jvm, "org.apache.hadoop.fs.Path")
        self._settings = self._context._jsc.hadoopConfiguration()
        self._system = self._path_class(path).getFileSystem(self._settings)
        if self._system.getUri().getScheme() == "file":
            # Local checksum files would make a document unreadable once it is edited by hand.
            self._system = self._system.getRawFileSystem()

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether a file or folder with the given name exists."""
        return self._system.exists(self._child(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List the sorted entry names in the folder or a subfolder; empty if it does not exist."""
        if not self.has(subfolder):
            return []
        entries = self._system.listStatus(self._child(subfolder))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subfolder."""
        return self._system.getContentSummary(self._child(name)).getLength()

    def touch(self, name: str) -> None:
        """Create an empty file. This is atomic even on an object store."""
        self._system.create(self._child(name)).close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file, overwriting the target if it exists."""
        paths = self._child(source), self._child(target)
        if self._system.rename(*paths):
            return
        hadoop_fs = self._context._jvm.org.apache.hadoop.fs
        options = self._context._gateway.new_array(hadoop_fs.Options.Rename, 1)
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        file_context = hadoop_fs.FileContext.getFileContext(
            self._system.getUri(), self._settings
        )
        file_context.rename(*paths, options)

    @contextmanager
    def staging(
        self, keep_on_error: Callable[[], bool] = lambda: False
    ) -> Iterator[str]:
        """Create a staging subfolder that readers ignore, yield its name and delete it on exit.

        Args:
            keep_on_error: Called if the block raises; return ``True`` to keep the subfolder.
        """
        name = f"_staging-{uuid.uuid4().hex}"
        should_keep = False
        self._system.mkdirs(self._child(name))
        try:
            yield name
        except BaseException:
            should_keep = keep_on_error()
            raise
        finally:
            if not should_keep:
                self._system.delete(self._child(name), True)
