"""Entry points that run each job and report on an archive: functions of ``(spark, archive_dir)``.

A plan selects the archive's input tables, gives the job new output paths in the shared scratch
directory, and returns the result. If the job writes output, the result is read back from it.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from storylink.plans import feeds, matching, networks, reach, streams, views

Plan = Callable[[SparkSession, str], DataFrame]
