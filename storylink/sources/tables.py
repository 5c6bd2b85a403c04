"""Versioned, partitioned Parquet tables with atomic commits.

Overwriting a Parquet partition in place loses data if the job fails midway, and breaks concurrent
readers. Instead, each write goes to a new directory and becomes visible once a JSON manifest
listing the directories of each partition is committed::

    <table>/data/write=<id>/event_date=2015-08-11/part-....parquet
    <table>/versions/0000000007.json

Files are never deleted here; ``unused_paths`` lists what a retention job can remove. A table
supports one writer at a time and any number of readers.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from storylink.session import default_settings, file_listing_settings
from storylink.sources.files import Folder, empty_dataframe

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# An append compacts any partition that already spans at least this many data directories.
MAX_PIECES = 32


def _partition_name(value: object) -> str:
    return _NULL_PARTITION if value is None else str(value)


def _version_file(version: int) -> str:
    return f"{version:010d}.json"


class Table:
    """A snapshot of a table. Each write advances this instance to the version it commits."""

    def __init__(self, spark: SparkSession, path: str, version: int, state: dict):
        self.spark = spark
        self.path = path.rstrip("/")
        self.version = version
        self._state = state

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open the latest version of an existing table."""
        versions_dir = Folder(spark, f"{path}/versions")
        latest_manifest = versions_dir.last_name("*.json")
        if latest_manifest is None:
            raise FileNotFoundError(versions_dir.path)
        state = json.loads(versions_dir.read_text(latest_manifest))
        return cls(spark, path, int(latest_manifest.removesuffix(".json")), state)

    @classmethod
    def open_or_create(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str,
        sort_by: Sequence[str] = (),
        show_empty: bool = True,
    ) -> "Table":
        """Open a table, creating an empty one if it does not exist.

        With ``sort_by``, rows are shuffled into a few evenly sized, sorted files per partition.
        Otherwise they are written without a shuffle. If ``show_empty`` is false, a new table is
        not visible to readers until its first write commits.
        """
        expected_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        try:
            table = cls.open(spark, path)
        except FileNotFoundError:
            state = {
                "schema": expected_schema.jsonValue(),
                "partition_by": partition_by,
                "sort_by": list(sort_by),
                "partitions": {},
                "notes": {},
            }
            table = cls(spark, path, 0, state)
            if show_empty:
                table._commit({}, None)
        if table.schema.simpleString() != expected_schema.simpleString():
            raise ValueError(
                f"{path} already holds a table of {table.schema.simpleString()}"
            )
        return table

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._state["schema"])

    @property
    def notes(self) -> Mapping:
        """Metadata committed together with the data, such as the last applied batch."""
        return self._state["notes"]

    @property
    def partitions(self) -> list[str]:
        """The non-null partition values, as sorted strings."""
        return sorted(
            name for name in self._state["partitions"] if name != _NULL_PARTITION
        )

    def partitions_between(self, start: object, end: object = None) -> list[str]:
        """Return the partition values from ``start`` to the optional ``end``, inclusive."""
        return [
            name for name in self.partitions if str(start) <= name <= str(end or name)
        ]

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing files in the others."""
        partition_dirs = self._state["partitions"]
        names = (
            partition_dirs
            if partitions is None
            else sorted(set(map(_partition_name, partitions)))
        )
        paths = [
            f"{self.path}/data/{subdir}"
            for name in names
            for subdir in partition_dirs.get(name, [])
        ]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", f"{self.path}/data"
        )
        with default_settings(self.spark, file_listing_settings(self.spark)):
            return reader.parquet(*paths).select(*self.schema.names)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Drop the given partitions (all by default) and add ``df`` in a single commit."""
        partition_dirs = self._state["partitions"]
        dropped = (
            partition_dirs
            if partitions is None
            else set(map(_partition_name, partitions))
        )
        updated_dirs = {
            name: subdirs
            for name, subdirs in partition_dirs.items()
            if name not in dropped
        }
        for name, subdir in self._write(df).items():
            updated_dirs[name] = [*updated_dirs.get(name, []), subdir]
        self._commit(updated_dirs, notes)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        written_dirs = {name: [subdir] for name, subdir in self._write(df).items()}
        self._commit({**self._state["partitions"], **written_dirs}, None)

    def append(
        self,
        df: DataFrame,
        notes: Mapping | None = None,
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append ``df`` and compact any partitions fragmented by repeated appends.

        ``condense`` is applied to the existing rows of those partitions to drop superseded ones.
        """
        partition_dirs = self._state["partitions"]
        fragmented = [
            name
            for name, subdirs in partition_dirs.items()
            if len(subdirs) >= MAX_PIECES
        ]
        if fragmented:
            df = df.select(*self.schema.names).unionByName(
                condense(self.read(fragmented))
            )
        self.replace(df, fragmented, notes)

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        deletes: DataFrame | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Insert the rows of ``df``, replacing existing rows with the same ``key``.

        Only the partitions present in ``df`` are scanned and rewritten. To also remove rows from
        other partitions, pass their key and partition value in ``deletes``. Both inputs are
        evaluated more than once, so they should be cheap to read.
        """
        partition_col = self._state["partition_by"]
        affected_keys = df.select(*dict.fromkeys([*key, partition_col]))
        if deletes is not None:
            affected_keys = affected_keys.unionByName(
                deletes.select(*affected_keys.columns)
            )
        affected_partitions = [
            row[0] for row in affected_keys.select(partition_col).distinct().collect()
        ]
        if not affected_partitions:
            if notes:
                self._commit(self._state["partitions"], notes)
            return
        unchanged = self.read(affected_partitions).join(
            affected_keys.select(*key), list(key), "left_anti"
        )
        self.replace(
            unchanged.unionByName(df.select(*self.schema.names)),
            affected_partitions,
            notes,
        )

    def unused_paths(self) -> list[str]:
        """List paths unused by this version: older manifests, their data and uncommitted writes."""
        referenced = {
            subdir
            for subdirs in self._state["partitions"].values()
            for subdir in subdirs
        }
        data_dir = Folder(self.spark, f"{self.path}/data")
        versions_dir = Folder(self.spark, f"{self.path}/versions")
        unused_data = [
            f"{data_dir.path}/{write_dir}/{partition}"
            for write_dir in (data_dir.names() if data_dir.exists() else [])
            for partition in Folder(self.spark, f"{data_dir.path}/{write_dir}").names()
            if f"{write_dir}/{partition}" not in referenced
        ]
        old_manifests = [
            name for name in versions_dir.names() if name < _version_file(self.version)
        ]
        return [
            *unused_data,
            *(f"{versions_dir.path}/{name}" for name in old_manifests),
        ]

    def _write(self, df: DataFrame) -> dict[str, str]:
        partition_col = self._state["partition_by"]
        sort_by = self._state["sort_by"]
        df = df.select(*self.schema.names)
        if sort_by:
            # Unlike repartitioning by the column, rebalancing splits skewed partitions.
            df = df.hint("rebalance", partition_col).sortWithinPartitions(
                partition_col, *sort_by
            )
        write_dir = f"write={uuid.uuid4().hex}"
        folder = Folder(self.spark, f"{self.path}/data/{write_dir}")
        df.write.partitionBy(partition_col).parquet(folder.path)
        return {
            unquote(name.partition("=")[2]): f"{write_dir}/{name}"
            for name in folder.names()
        }

    def _commit(self, partitions: dict, notes: Mapping | None) -> None:
        state = {
            **self._state,
            "partitions": partitions,
            "notes": {**self.notes, **(notes or {})},
        }
        versions_dir = Folder(self.spark, f"{self.path}/versions")
        versions_dir.write_text(_version_file(self.version + 1), json.dumps(state))
        self.version, self._state = self.version + 1, state
