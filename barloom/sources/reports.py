"""CSV, JSON and Parquet job outputs. Each report is a folder of part files that is overwritten on rerun."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.functions.times import utc_instant
from barloom.sources.filesystem import Folder

# Symbols are compared as exact strings, so whitespace and quotes must survive a round trip.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
JSON_OPTIONS = {
    "ignoreNullFields": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
ROWS_PER_CSV_FILE = 2_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV report. Rows per file are capped because quoted line breaks make the files unsplittable."""
    df.write.mode("overwrite").options(
        **CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_CSV_FILE
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a CSV report. Without a schema, columns are named from the header and read as strings."""
    return spark.read.options(**CSV_OPTIONS, multiLine=True).csv(path, schema=schema)


def write_json(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Overwrite a JSON report with one object per line."""
    df.write.mode("overwrite").options(**JSON_OPTIONS).json(
        path, compression=compression
    )


def write_record(spark: SparkSession, record: dict, path: str) -> None:
    """Overwrite a JSON report with a single small record."""
    write_json(spark.createDataFrame(pa.Table.from_pylist([record])), path)


def write_and_read_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet report and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a JSON report with its file modification time as ``last_updated``. Missing or corrupt data is skipped."""
    if not Folder(spark, path).exists():
        return no_rows(spark, f"{schema}, last_updated timestamp_ntz")
    lines_df = spark.read.option("ignoreCorruptFiles", True).text(path)
    record = from_json("value", f"{schema}, _corrupt_record string")
    modified_at = utc_instant(col("_metadata.file_modification_time"))
    return (
        lines_df.select(inline(array(record)), modified_at.alias("last_updated"))
        .where(col("_corrupt_record").isNull())
        .dropna("all", subset=StructType.fromDDL(schema).names)
        .drop("_corrupt_record")
    )


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognises as an empty relation."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


def from_records(spark: SparkSession, records: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame from a few driver-side records, such as one per model, without needing a Python worker."""
    if not records:
        return no_rows(spark, schema)
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
