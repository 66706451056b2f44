"""CSV I/O for bars: archives with one file per series, and a lossless export of the store.

Spark's CSV reader assumes that all files share one header. Archive files do not, so each is read as text and parsed
against its own header. This also preserves line numbers and lets malformed files be reported without failing the job.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    first,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    nullifzero,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    when,
)

from barloom.functions import times
from barloom.functions.barrier import pushdown_barrier
from barloom.functions.numbers import parse_number
from barloom.sources.reports import from_records, read_csv, write_csv
from barloom.sources.scratch import materialize
from barloom.sources.tables import OHLCV_COLUMNS, EXTERNAL_OHLCV_COLUMNS, SERIES_KEY

FILE_HEADER = ("timestamp", *EXTERNAL_OHLCV_COLUMNS)

_FILE_NAME_PATTERN = r"(?s)\A(.+)_(1h|5m)\.csv\z"
_EXPORT_SCHEMA = (
    "symbol string, bar_interval string, seq bigint, timestamp string, "
    + ", ".join(f"{name} double" for name in EXTERNAL_OHLCV_COLUMNS)
)


@dataclass(frozen=True)
class BarFolder:
    """A scanned folder: each ``file_name`` with its ``first_line``, and the data ``lines`` of the readable files."""

    files: DataFrame
    lines: DataFrame


# Either rows of the ``bar_files`` table or a scanned folder.
BarFileSource = DataFrame | BarFolder


def read_bar_folder(spark: SparkSession, folder: str) -> BarFolder:
    """Scan a folder of ``SYMBOL_interval.csv`` files of any size. Large files are split into blocks read in parallel.

    A task only knows a line's position within its block, so each block is aggregated to its first line and line count.
    These give every block its file's header and its starting row number. The lines are materialized once to
    guarantee that they and the aggregates come from the same input splits.
    """
    text_df = spark.read.text(folder, lineSep="\n", pathGlobFilter="*.csv")
    raw_lines_df = text_df.select(
        expr("url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"),
        col("_metadata.file_block_start").alias("block"),
        regexp_replace("value", r"\r\z", "").alias("line"),
    )
    lines_df = materialize(
        raw_lines_df.filter("line != ''").withColumn(
            "place", monotonically_increasing_id()
        )
    )
    blocks_df = lines_df.groupBy("file_name", "block").agg(
        count("*").alias("size"),
        F.min("place").alias("first_place"),
        min_by("line", "place").alias("line"),
    )
    window = Window.partitionBy("file_name").orderBy("block")
    offset = (F.sum("size").over(window) - col("size") - col("first_place")).alias(
        "shift"
    )
    blocks_df = materialize(
        blocks_df.select(
            "file_name", "block", offset, first("line").over(window).alias("first_line")
        )
    )
    joined_df = lines_df.join(
        _audit_headers(blocks_df).filter(col("missing_columns") == ""),
        ["file_name", "block"],
    )
    # Empty files produce no rows, so they only appear in Spark's input file listing.
    file_records = [
        {"file_name": unquote(path.rpartition("/")[2])} for path in text_df.inputFiles()
    ]
    file_names_df = from_records(spark, file_records, "file_name string")
    return BarFolder(
        file_names_df.join(
            blocks_df.select("file_name", "first_line").distinct(), "file_name", "left"
        ),
        joined_df.selectExpr(
            *SERIES_KEY, "field_at", "place + shift AS row_no", "line"
        ).filter("row_no > 0"),
    )


def audit_files(source: BarFileSource) -> DataFrame:
    """Return series files, matched by name, with ``symbol``, ``bar_interval``, ``header`` and ``missing_columns``."""
    if isinstance(source, BarFolder):
        return _audit_headers(source.files)
    split_df = source.select(
        "file_name", array_remove(split("csv_text", r"\r?\n"), "").alias("lines")
    )
    return _audit_headers(split_df.withColumn("first_line", get("lines", 0)))


def skipped_files(source: BarFileSource) -> DataFrame:
    """Return the series files that fail header validation, with their missing columns."""
    return (
        audit_files(source)
        .filter(col("missing_columns") != "")
        .select("file_name", "missing_columns")
    )


def parse_file_rows(source: BarFileSource) -> DataFrame:
    """Parse each data line of the readable files into a typed row with a 1-based ``row_no`` and the raw ``stamp``.

    Missing, empty or unparseable fields become null; no line is dropped.
    """

    def get_field(index: int) -> Column:
        return get("fields", get("field_at", index))

    ohlcv = [
        parse_number(get_field(index)).alias(name)
        for index, name in enumerate(OHLCV_COLUMNS, start=1)
    ]
    bar = struct(
        get_field(0).alias("stamp"),
        times.parse_stamp(get_field(0)).alias("bar_ts"),
        *ohlcv,
    )
    lines_df = (
        source.lines if isinstance(source, BarFolder) else _extract_data_lines(source)
    )
    parsed_df = lines_df.withColumn("fields", split("line", ",")).select(
        *SERIES_KEY, "row_no", pushdown_barrier(bar).alias("bar")
    )
    return parsed_df.select(*SERIES_KEY, "row_no", "bar.*")


def filter_files_by_interval(source: BarFileSource, interval: str) -> BarFileSource:
    """Return the files for the given bar interval."""
    matches_interval = col("file_name").endswith(f"_{interval}.csv")
    if isinstance(source, BarFolder):
        return BarFolder(
            source.files.filter(matches_interval),
            source.lines.filter(col("bar_interval") == interval),
        )
    return source.filter(matches_interval)


def write_export(sequenced_df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a CSV export in exchange time. Each file is sorted by series and ``seq``."""
    ohlcv = [
        col(name).alias(external)
        for name, external in zip(OHLCV_COLUMNS, EXTERNAL_OHLCV_COLUMNS)
    ]
    timestamp = times.exchange_stamp(col("bar_ts")).alias("timestamp")
    write_csv(
        sequenced_df.sortWithinPartitions(*SERIES_KEY, "seq").select(
            *SERIES_KEY, "seq", timestamp, *ohlcv
        ),
        path,
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_export``, returning both the raw ``stamp`` and the parsed ``bar_ts``."""
    return read_csv(spark, path, _EXPORT_SCHEMA).select(
        *[coalesce(name, lit("")).alias(name) for name in SERIES_KEY],
        "seq",
        col("timestamp").alias("stamp"),
        times.parse_stamp(col("timestamp")).alias("bar_ts"),
        *[
            col(external).alias(name)
            for name, external in zip(OHLCV_COLUMNS, EXTERNAL_OHLCV_COLUMNS)
        ],
    )


def _audit_headers(df: DataFrame) -> DataFrame:
    positions = [
        nullifzero(array_position("header", name)).cast("int") - 1
        for name in FILE_HEADER
    ]
    missing = [
        when(get("field_at", index).isNull(), name)
        for index, name in enumerate(FILE_HEADER)
    ]
    return (
        df.filter(col("file_name").rlike(_FILE_NAME_PATTERN))
        .withColumns(
            {
                name: regexp_extract("file_name", _FILE_NAME_PATTERN, group)
                for group, name in enumerate(SERIES_KEY, 1)
            }
        )
        .withColumn("header", split("first_line", ","))
        .withColumn("field_at", array(*positions))
        .withColumn("missing_columns", pushdown_barrier(concat_ws(",", *missing)))
    )


def _extract_data_lines(files_df: DataFrame) -> DataFrame:
    valid_df = audit_files(files_df).filter(col("missing_columns") == "")
    lines_df = valid_df.selectExpr(
        *SERIES_KEY,
        "field_at",
        "posexplode(slice(lines, 2, size(lines))) AS (position, line)",
    )
    return lines_df.withColumn("row_no", expr("position + 1L"))
