"""JDBC access to a relational database, with the URL and credentials taken from Spark settings.

Every setting under ``spark.storylink.jdbc.`` is passed as an option to Spark's JDBC source, for
example ``spark.storylink.jdbc.url``, ``.user`` and ``.password``.
"""

import datetime
import itertools
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storylink.scratch import process_temp_folder
from storylink.session import runs_in_one_process, settings_with_prefix

SETTINGS_PREFIX = "spark.storylink.jdbc."
# numPartitions caps the number of concurrent connections per read or write.
_DEFAULT_OPTIONS = {"numPartitions": "8", "batchsize": "1000", "fetchsize": "1000"}


def text_equals(column: str, text: str) -> Column:
    """Build an exact-match predicate that is independent of database collation and text type.

    A prefix filter is pushed down so the database can use an index; Spark then compares the bytes.
    The prefix stops before the first character that would need escaping in a LIKE pattern.
    """
    prefix = re.match(r"[^'\\%_\[]*", text)[0]
    return F.col(column).startswith(prefix) & (
        F.encode(column, "UTF-8") == text.encode()
    )


@dataclass(frozen=True)
class Database:
    """JDBC reader and writer with its connection options. Database errors fail the job."""

    options: Mapping[str, str] = field(repr=False)

    @staticmethod
    def is_configured(spark: SparkSession) -> bool:
        return spark.conf.get(f"{SETTINGS_PREFIX}url", None) is not None

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        if not cls.is_configured(spark):
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url to the address of the database"
            )
        return cls({**_DEFAULT_OPTIONS, **settings_with_prefix(spark, SETTINGS_PREFIX)})

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create a process-local Derby database for trying the jobs without a database server."""
        if not runs_in_one_process(spark):
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url to a database that the executors reach"
            )
        spark._jvm.System.setProperty(
            "derby.stream.error.file", f"{process_temp_folder()}/derby.log"
        )
        db_dir = f"{process_temp_folder()}/database-{uuid.uuid4().hex}"
        return cls({**_DEFAULT_OPTIONS, "url": f"jdbc:derby:{db_dir};create=true"})

    def append(self, df: DataFrame, table: str) -> None:
        """Append ``df`` to a table, creating the table if it does not exist.

        The data is repartitioned to one partition per connection. Otherwise the JDBC writer would
        coalesce, limiting the parallelism of the entire final stage. Each task is one transaction.
        """
        output_df = df.repartition(int(self.options["numPartitions"]))
        output_df.write.format("jdbc").options(**self.options, dbtable=table).mode(
            "append"
        ).save()

    def read(self, spark: SparkSession, table: str, **options: str) -> DataFrame:
        """Read a table. Spark pushes subsequent filters and projections down to the database."""
        jdbc_options = {**self.options, **options}
        return spark.read.format("jdbc").options(**jdbc_options, dbtable=table).load()

    def read_id_ranges(self, spark: SparkSession, table: str, column: str) -> DataFrame:
        """Read a table in parallel, range-partitioned on a numeric ID column stored as text.

        An index on the column serves both the range queries and the single ID scan that computes
        the partition bounds.
        """
        n_partitions = int(self.options["numPartitions"])
        probs = [i / n_partitions for i in range(1, n_partitions)] or [1.0]
        abs_id = F.abs(F.col(column).try_cast("decimal(20)"))
        ids = (
            self.read(spark, table)
            .select(F.percentile_approx(abs_id, probs, 1_000))
            .first()[0]
        )
        bounds = sorted({f"'{bound}'" for bound in ids or [0]})
        url = self.options["url"]
        expr = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            url
        ).quoteIdentifier(column)
        if url.startswith("jdbc:derby:"):
            # Derby stores text as CLOBs, which do not support comparisons.
            expr = f"CAST({expr} AS VARCHAR(64))"
        predicates = [
            f"{expr} < {bounds[0]} OR {expr} IS NULL",
            *(
                f"{expr} >= {low} AND {expr} < {high}"
                for low, high in itertools.pairwise(bounds)
            ),
            f"{expr} >= {bounds[-1]}",
        ]
        return spark.read.jdbc(
            url, table, predicates=predicates, properties=dict(self.options)
        )

    def read_days(
        self,
        spark: SparkSession,
        table: str,
        column: str,
        start_date: datetime.date,
        end_date: datetime.date,
    ) -> DataFrame:
        """Read an inclusive date range in parallel, partitioned on the date ``column``."""
        upper = max(start_date, end_date) + datetime.timedelta(days=1)
        df = self.read(
            spark,
            table,
            partitionColumn=column,
            lowerBound=str(start_date),
            upperBound=str(upper),
        )
        return df.filter(F.col(column).between(start_date, end_date))
