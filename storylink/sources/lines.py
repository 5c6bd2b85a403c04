"""Read text files as rows of ``file_name`` and ``raw_line``.

An input file is either a plain file or a ``file_name=<name>`` directory of part files, which is
how Spark writes a file too large for one task. A directory may contain both kinds.
"""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storylink.functions.times import truncating_divide
from storylink.session import (
    default_settings,
    file_listing_settings,
    shuffle_partitions,
)
from storylink.sources.files import Folder, escape_glob, empty_dataframe

_PARTITION_PREFIX = "file_name="
_LINES_PER_PART = 50_000
# Split on line feeds only, so carriage returns inside a field are preserved.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


def list_deliveries(
    spark: SparkSession, folder: str, suffix: str = "", prefixes: Sequence[str] = ("",)
) -> dict[str, str]:
    """Return a name-to-path mapping of input files matching the suffix and any of the prefixes."""
    paths_by_name = {}
    for entry in Folder(spark, folder).names():
        is_partition_dir = entry.startswith(_PARTITION_PREFIX)
        name = (
            unquote(entry.removeprefix(_PARTITION_PREFIX))
            if is_partition_dir
            else entry
        )
        if name.startswith(tuple(prefixes)) and name.endswith(suffix):
            paths_by_name[name] = f"{folder}/{escape_glob(entry)}"
    return paths_by_name


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines from ``paths``, or return an empty DataFrame if no paths are given."""
    if not paths:
        return empty_dataframe(spark, "file_name string, raw_line string")
    with default_settings(spark, file_listing_settings(spark)):
        return _with_file_name(spark.read.text(list(paths), **_TEXT_OPTIONS))


def read_folder(
    spark: SparkSession, folder: str, suffix: str = "", prefixes: Sequence[str] = ("",)
) -> DataFrame:
    """Read lines from the files in ``folder`` with matching names, without opening the others."""
    return read_lines(
        spark, list(list_deliveries(spark, folder, suffix, prefixes).values())
    )


def stream_folder(
    spark: SparkSession, folder: str, suffix: str = "", files_per_batch: int = 10_000
) -> DataFrame:
    """Stream lines from files as they arrive in ``folder``. Files must appear atomically."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    with default_settings(spark, file_listing_settings(spark)):
        lines = _with_file_name(reader.text(folder, **_TEXT_OPTIONS))
    return lines.filter(F.col("file_name").endswith(suffix)) if suffix else lines


def restore_files(archived_lines: DataFrame, folder: str) -> str:
    """Rebuild text files from rows of ``file_name``, ``line_no`` and ``raw_line``."""
    n_partitions = shuffle_partitions(archived_lines.sparkSession)
    part_index = truncating_divide("line_no", _LINES_PER_PART)
    # Readers strip a BOM at the start of a part file. Prepend a blank line (skipped) to keep it.
    line = F.concat_ws(
        "\n", F.when(F.col("raw_line").startswith("\ufeff"), ""), "raw_line"
    )
    sorted_lines = (
        archived_lines.repartition(n_partitions, "file_name", part_index)
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", line)
    )
    sorted_lines.write.partitionBy("file_name").text(folder)
    return folder


def _with_file_name(df: DataFrame) -> DataFrame:
    parent_dir = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    # Directory names are percent-encoded twice: by the writer, and again as part of the URI.
    folder_name = _decode_file_name(
        _decode_file_name(F.substr(parent_dir, F.lit(len(_PARTITION_PREFIX) + 1)))
    )
    base_name = _decode_file_name(F.col("_metadata.file_name"))
    name = F.when(parent_dir.startswith(_PARTITION_PREFIX), folder_name).otherwise(
        base_name
    )
    return df.select(name.alias("file_name"), F.col("value").alias("raw_line"))


def _decode_file_name(name: Column) -> Column:
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
