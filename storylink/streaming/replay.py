"""Replay archived rows as a stream in arrival order, for backfills and testing."""

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storylink.scratch import new_scratch_path
from storylink.sources.files import Folder, stream_parquet


@dataclass(frozen=True)
class Period:
    """A half-open interval ``[start, end)`` in epoch microseconds. None means unbounded."""

    start: int | None = None
    end: int | None = None

    def holds(self, time_col: str) -> Column:
        in_range = F.lit(True)
        if self.start is not None:
            in_range &= F.col(time_col) >= F.timestamp_micros(F.lit(self.start))
        if self.end is not None:
            in_range &= F.col(time_col) < F.timestamp_micros(F.lit(self.end))
        return in_range


def split_into_periods(boundaries: list[int]) -> list[Period]:
    """Split the timeline into contiguous periods, with the first and last unbounded."""
    return [
        Period(*bounds)
        for bounds in itertools.pairwise([None, *sorted(set(boundaries)), None])
    ]


class Replay:
    """Writes a DataFrame to a scratch directory, one period of ``time_col`` at a time."""

    def __init__(self, df: DataFrame, time_col: str):
        self._rows = df
        self._time = time_col
        self.path = new_scratch_path(df.sparkSession, "replay")
        Folder(df.sparkSession, self.path).create()

    def even_periods(self, n_periods: int) -> list[Period]:
        """Return up to ``n_periods`` (which must be at least 2) periods of similar row counts."""
        quantiles = [i / n_periods for i in range(1, n_periods)]
        boundaries = self._rows.select(
            F.percentile_approx(F.unix_micros(self._time), quantiles, 100)
        )
        return split_into_periods(boundaries.first()[0] or [])

    def deliver(self, period: Period) -> None:
        """Atomically publish the period's rows to the stream's source directory."""
        name = f"from-{period.start}"
        self._rows.filter(period.holds(self._time)).write.parquet(
            f"{self.path}/_{name}"
        )
        Folder(self._rows.sparkSession, self.path).rename(f"_{name}", name)

    def stream(self) -> DataFrame:
        return stream_parquet(self._rows.sparkSession, self.path, self._rows.schema)
