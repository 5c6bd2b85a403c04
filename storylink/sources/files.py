"""File system operations that Spark's readers and writers do not provide."""

import functools
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class Folder:
    """A directory on any Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._java_class = functools.partial(getattr, spark._jvm)
        self._hadoop_path = self._java_class("org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def qualified(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._root).toString()

    @property
    def uri(self) -> str:
        """The qualified path as a percent-encoded URI, for libraries other than Spark."""
        return self._fs.makeQualified(self._root).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._root)

    def is_file(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._root).isFile()

    def create(self) -> None:
        self._fs.mkdirs(self._root)

    def names(self) -> list[str]:
        """Return sorted entry names, skipping those Spark ignores (``_`` or ``.`` prefix)."""
        if not self.exists():
            raise FileNotFoundError(self.path)
        statuses = self._fs.listStatus(self._root)
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        if not paths:
            return []
        # Py4J calls are slow, so fetch all paths as a single string: "{parent/a,parent/b}".
        listing = self._java_class("org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        parent = paths[0].toString().rpartition("/")[0]
        _, *names = f",{listing[1:-1]}".split(f",{parent}/")
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_name(self, pattern: str) -> str | None:
        """Return the last glob match in sort order, if any, fetching only its name from the JVM."""
        matches = self._fs.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        )
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the target already exists."""
        target = self._child(new_name)
        if self._fs.exists(target):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._fs.rename(self._child(old_name), target):
            raise OSError(f"could not rename {self.path}/{old_name} to {new_name}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    @contextmanager
    def temporary_child(self, label: str) -> Iterator[str]:
        """Yield a unique child path and recursively delete only that path on exit."""
        name = f"{label}-{uuid.uuid4().hex}"
        try:
            yield f"{self.path}/{name}"
        finally:
            self._fs.delete(self._child(name), True)


def escape_glob(name: str) -> str:
    """Escape a file name so that Spark does not interpret it as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows to be empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(1).select(*columns).limit(0)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, which may also be a single file."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Folder(spark, path).is_file():
        # The streaming file source rejects a file path but accepts a glob matching only that file.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{escape_glob(name)}}}"
    return reader.parquet(path)
