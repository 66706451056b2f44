"""Parsing and validation of JSON requests with inline bars.

Bodies are parsed as VARIANT, which preserves the JSON type of every value. ``from_json`` would accept a number as
the symbol and could not distinguish a null interval from a missing one.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    forall,
    lit,
    posexplode_outer,
    schema_of_variant,
    size,
    struct,
    transform,
    trim,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zeroifnull,
)

from barloom.functions.barrier import pushdown_barrier
from barloom.functions.casing import upper
from barloom.functions.numbers import parse_number
from barloom.functions.times import parse_stamp
from barloom.params import HOURLY
from barloom.sources.tables import OHLCV_COLUMNS, EXTERNAL_OHLCV_COLUMNS, SERIES_KEY

_RAW_BARS_SCHEMA = f"array<struct<timestamp: variant, {', '.join(f'{name}: string' for name in EXTERNAL_OHLCV_COLUMNS)}>>"


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Parse each request body into ``symbol``, ``bar_interval`` and typed ``bars``, all null if the body is invalid.

    A valid body is an object with a string ``symbol``, an optional string ``interval`` and an array ``bars``
    whose objects hold five finite OHLCV values, quoted or not, and an optional string ``timestamp``. An unparseable
    timestamp becomes null without invalidating the request. For duplicate keys, the last value is used if the session
    enables ``ALLOW_DUPLICATE_KEYS_SETTING``; otherwise the body is invalid.
    """

    def get_field(path: str, data_type: str = "variant") -> Column:
        return try_variant_get("json", f"$[0].{path}", data_type)

    def parse_bar(bar: Column) -> Column:
        timestamp = bar["timestamp"]
        ohlcv = [
            parse_number(trim(bar[raw])).alias(name)
            for raw, name in zip(EXTERNAL_OHLCV_COLUMNS, OHLCV_COLUMNS)
        ]
        return when(
            _json_type(timestamp).isin("STRING", "VOID", "ABSENT"),
            struct(parse_stamp(timestamp.try_cast("string")).alias("bar_ts"), *ohlcv),
        )

    # The parser ignores trailing content, so append a sentinel it only reaches if the body is one complete JSON value.
    sentinel = xxhash64("body_json").cast("string")
    wrapped_json = try_parse_json(
        concat(lit("["), "body_json", lit(","), sentinel, lit("]"))
    )
    is_valid = (
        (try_variant_get("json", "$[1]", "string") == sentinel)
        & (_json_type(get_field("symbol")) == "STRING")
        & _json_type(get_field("interval")).isin("STRING", "ABSENT")
        & forall(
            "bars",
            lambda bar: reduce(and_, [bar[name].isNotNull() for name in OHLCV_COLUMNS]),
        )
    )
    content = struct(
        upper(get_field("symbol", "string")).alias("symbol"),
        coalesce(get_field("interval", "string"), lit(HOURLY)).alias("bar_interval"),
        "bars",
    )
    return (
        requests_df.withColumn("json", wrapped_json)
        .withColumn("bars", transform(get_field("bars", _RAW_BARS_SCHEMA), parse_bar))
        .withColumn("content", pushdown_barrier(when(is_valid, content)))
        .select("request_id", "received_at", "content.*")
    )


def explode_request_bars(validated_df: DataFrame) -> DataFrame:
    """Explode to one row per bar with a 1-based ``bar_no``. An 'empty' or 'invalid' request gets one row numbered 0."""
    status = (
        when(col("bars").isNull(), "invalid")
        .when(size("bars") == 0, "empty")
        .otherwise("ok")
    )
    with_status_df = validated_df.withColumns(
        {"status": status, "n_bars": array_size("bars")}
    )
    bar_no = zeroifnull(col("position") + 1).alias("bar_no")
    return with_status_df.select(
        "*", posexplode_outer("bars").alias("position", "bar")
    ).select(
        "request_id", bar_no, "status", *SERIES_KEY, "bar.*", "received_at", "n_bars"
    )


def _json_type(value: Column) -> Column:
    return coalesce(schema_of_variant(value), lit("ABSENT"))
