"""Read and write index weights as CSV."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    get,
    lit,
    nullif,
    posexplode,
    raise_error,
    regexp_extract,
    regexp_replace,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from barloom.sources.filesystem import Folder
from barloom.sources.reports import read_csv, write_csv

REFRESHED_SCHEMA = "index_id bigint, line_no bigint, symbol string, weight double, source string, page_id bigint"

_SEPARATOR_OUTSIDE_QUOTES = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'


def read_weights_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``symbol,weight`` CSV file, or a directory with one per index, into the ``index_weights`` schema.

    ``7.csv`` and ``index_7.csv`` map to index 7; any other file name is hashed to a stable ID. Line order is preserved
    because backtests and refreshes prioritize an index's first lines. A file missing either column raises an error.
    """
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"No index weights at {path}")

    def get_required_field(name: str) -> Column:
        position = array_position("header", name).cast("int")
        error_message = concat(lit(f"Missing required column {name} in "), "file_name")
        value = nullif(get("fields", position - 1), lit(""))
        return when(position > 0, value).otherwise(raise_error(error_message))

    files_df = spark.read.text(path, wholetext=True, pathGlobFilter="*.csv").select(
        "_metadata.file_name",
        transform(array_remove(split("value", r"\r?\n"), ""), _fields).alias("lines"),
    )
    parsed_index_id = regexp_extract(
        "file_name", r"\A(?:index_)?(\d+)\.csv\z", 1
    ).try_cast("long")
    data_lines = posexplode(F.slice("lines", 2, size("lines"))).alias(
        "position", "fields"
    )
    return files_df.select(
        "file_name", get("lines", 0).alias("header"), data_lines
    ).select(
        coalesce(parsed_index_id, xxhash64("file_name")).alias("index_id"),
        (col("position") + 1).cast("long").alias("line_no"),
        get_required_field("symbol").alias("symbol"),
        get_required_field("weight").try_cast("double").alias("weight"),
    )


def write_refreshed_weights(weights_df: DataFrame, path: str) -> None:
    """Overwrite the refreshed weights of all indices, preserving line order within each index."""
    write_csv(weights_df.sortWithinPartitions("index_id", "line_no"), path)


def read_refreshed_weights(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_refreshed_weights``. A parsed symbol may be empty but is never null."""
    return read_csv(spark, path, REFRESHED_SCHEMA).fillna("", "symbol")


def _fields(line: Column) -> Column:
    return transform(
        split(line, _SEPARATOR_OUTSIDE_QUOTES),
        lambda field: regexp_replace(field, r'\A"|"\z|"(")', "$1"),
    )
