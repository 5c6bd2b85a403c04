"""Materialization of intermediate results on storage shared by all executors.

Iterative jobs truncate their lineage by writing Parquet under ``spark.checkpoint.dir``. The output
survives executor loss and gives the planner accurate size statistics, so the next join broadcasts
it only if it really is small.
"""

import functools
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storylink.session import default_settings, runs_on_one_machine
from storylink.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Shuffle files are never reused once a write completes. Without eager cleanup, they would fill the
# executors' disks until the next full garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@functools.cache
def _temporary_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="storylink-", ignore_cleanup_errors=True)


def process_temp_folder() -> str:
    """Return a local temp directory that lasts until process exit. Not usable on a cluster."""
    return _temporary_folder().name


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temp directory."""
    base_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if base_dir:
        return base_dir.rstrip("/")
    if not runs_on_one_machine(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return process_temp_folder()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a new scratch path and return a DataFrame that reads them back."""
    return write_and_read(rows, new_scratch_path(rows.sparkSession, label))


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also compute aggregate metrics in the same pass."""
    observed_df, observation = observe_metrics(rows, **metrics)
    return materialize(observed_df, label), observation.get


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an Observation to ``rows``. Its metrics are available once the rows are written."""
    observation = Observation()
    metric_columns = (expr.alias(name) for name, expr in metrics.items())
    return rows.observe(observation, *metric_columns), observation


class Workspace:
    """Context manager for intermediate results that are deleted on exit or when released.

    Each result is written to a new directory, and only those directories are deleted. A DataFrame
    used after the ``with`` block must not depend on them: pass it through ``materialize`` first.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._shared = Folder(spark, shared_folder(spark))
        self._label = label
        self._folders: dict[DataFrame, ExitStack] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._folders)

    def hold(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a temporary directory and return a DataFrame that reads them back."""
        with ExitStack() as stack:
            path = stack.enter_context(self._shared.temporary_child(self._label))
            result_df = write_and_read(rows, path)
            self._folders[result_df] = stack.pop_all()
        return result_df

    def hold_buckets(
        self, rows: DataFrame, keys: Sequence[str], n_buckets: int
    ) -> DataFrame:
        """Like ``hold``, but bucket the output for repeated joins or aggregations on ``keys``."""
        with ExitStack() as stack:
            path = stack.enter_context(self._shared.temporary_child(self._label))
            write_buckets(rows, path, keys, n_buckets)
            result_df = read_buckets(
                rows.sparkSession, path, rows.schema.toDDL(), keys, n_buckets
            )
            self._folders[result_df] = stack.pop_all()
        return result_df

    def hold_measured(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like ``hold``, but also compute aggregate metrics in the same pass."""
        observed_df, observation = observe_metrics(rows, **metrics)
        return self.hold(observed_df), observation.get

    def hold_counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Like ``hold``, but also count the rows in the same pass."""
        result_df, metrics = self.hold_measured(rows, n_rows=F.count("*"))
        return result_df, metrics["n_rows"]

    def release(self, *results: DataFrame) -> None:
        """Delete materialized results early, such as those of completed iterations."""
        for result_df in results:
            self._folders.pop(result_df).close()


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` in a temporary directory and yield them, read back through ``spark``.

    The directory is deleted on exit, so long-running jobs do not leak one per micro-batch.
    """
    with Folder(spark, shared_folder(spark)).temporary_child("staged") as path:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to ``path``, which must not exist, and read them back."""
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_buckets(
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    n_buckets: int,
    in_order: bool = False,
) -> None:
    """Write ``rows`` to a new path, bucketed by ``keys`` and sorted by them if ``in_order`` is set.

    Spark only supports bucketing for tables, so the path is temporarily registered as one.
    """
    spark = rows.sparkSession
    table = f"buckets_{uuid.uuid4().hex}"
    df = rows.repartition(n_buckets, *keys)
    if in_order:
        # The writer's own sort hashes both rows in every comparison, which is cheap only for
        # presorted input. The observe() call stops the optimizer from eliminating the presort.
        writer = (
            df.sortWithinPartitions(*keys)
            .observe(table, F.count("*"))
            .write.sortBy(*keys)
        )
    else:
        writer = df.write
    with default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        writer.bucketBy(n_buckets, *keys).saveAsTable(
            table, "parquet", path=Folder(spark, path).qualified, compression="zstd"
        )
    spark.sql(f"DROP TABLE {table}")


def read_buckets(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str], n_buckets: int
) -> DataFrame:
    """Read ``write_buckets`` output from the directories matching ``path`` as a bucketed table.

    The result can be joined and grouped by ``keys`` without a shuffle.
    """
    table = f"buckets_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE TABLE {table} ({schema}) USING parquet CLUSTERED BY ({', '.join(keys)})"
        f" INTO {n_buckets} BUCKETS LOCATION {{place}}",
        place=Folder(spark, path).qualified,
    )
    bucketed_df = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return bucketed_df
