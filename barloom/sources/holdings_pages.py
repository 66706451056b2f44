"""Parsing of holdings from stored HTML pages. Each page is parsed within its own row, so no shuffle is needed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    exists,
    get,
    inline_outer,
    least,
    lit,
    size,
    struct,
    transform,
    translate,
    when,
)

from barloom.functions import markup
from barloom.functions.barrier import pushdown_barrier
from barloom.functions.numbers import parse_number


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Return one row per page with a ``status`` and the ``holdings`` (line number, symbol, weight) of its first table.

    The status is 'ok', or else the first of 'fetch_failed', 'no_table', 'bad_header', 'no_rows' and 'bad_weight'
    that applies. A single unparseable row invalidates the page, because partial weights would misstate the index.
    Already parsed pages are returned unchanged.
    """
    if "html" not in pages_df.columns and "holdings" in pages_df.columns:
        return pages_df

    def extract_cell_texts(row: Column, row_index: Column) -> Column:
        return transform(
            markup.extract_row_cells(row),
            lambda cell: when(
                (row_index > 0) | markup.is_header_cell(cell), markup.cell_text(cell)
            ),
        )

    def parse_holding(cells: Column, row_index: Column) -> Column:
        percent = markup.strip(translate(get(cells, col("weight_at")), "%", ""))
        return struct(
            (row_index + 1).cast("long").alias("line_no"),
            get(cells, col("symbol_at")).alias("symbol"),
            (parse_number(percent) / 100).alias("weight"),
        )

    def find_column_index(name: str) -> Column:
        return (coalesce(array_position(get("grid", 0), name), lit(0)) - 1).cast("int")

    status = (
        when(col("table").isNull(), "fetch_failed")
        .when(col("table") == "", "no_table")
        .when(least("symbol_at", "weight_at") < 0, "bad_header")
        .when(size("holdings") == 0, "no_rows")
        .when(
            exists(
                "holdings",
                lambda holding: holding.symbol.isNull() | holding.weight.isNull(),
            ),
            "bad_weight",
        )
        .otherwise("ok")
    )
    return (
        pages_df.withColumn(
            "table",
            when(col("http_status") == 200, markup.extract_first_table(col("html"))),
        )
        .withColumn(
            "grid",
            transform(markup.extract_table_rows(col("table")), extract_cell_texts),
        )
        .withColumns(
            {
                "symbol_at": find_column_index("Symbol"),
                "weight_at": find_column_index("Weight"),
            }
        )
        .withColumn(
            "holdings",
            pushdown_barrier(
                transform(F.slice("grid", 2, size("grid")), parse_holding)
            ),
        )
        .select("page_id", "index_id", "fetched_at", status.alias("status"), "holdings")
    )


def explode_page_lines(pages_df: DataFrame) -> DataFrame:
    """Explode valid pages to one row per holding. Each invalid page gets one row with ``line_no`` 0."""
    valid_holdings = when(col("status") == "ok", col("holdings"))
    return (
        parse_pages(pages_df)
        .select("page_id", "index_id", "status", inline_outer(valid_holdings))
        .fillna(0, "line_no")
    )
