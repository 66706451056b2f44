"""Index weights, with one row per holdings line in listed order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, inline, lit, min_by, when

from barloom.functions.casing import upper
from barloom.functions.numbers import finite_or_null
from barloom.operators.bars import filter_by_interval, nullify_non_finite
from barloom.operators.joins import lookup_join
from barloom.operators.ordered import last_row
from barloom.operators.slices import Ordering
from barloom.params import HOURLY
from barloom.sources.holdings_pages import parse_pages
from barloom.sources.tables import require_columns

LINE_COLUMNS = ("index_id", "line_no", "symbol", "weight")
PAGE_VERSION_ORDERING = Ordering(("index_id",), ("fetched_at", "page_id"))
LEADING_SYMBOLS = 10
FALLBACK_SALTS = 128


def normalize_weights(raw_weights: DataFrame) -> DataFrame:
    """Uppercase the symbols and divide each index's finite weights by their total, if it is positive.

    The total includes lines that will never be scored, so missing symbols bias the signal towards zero.
    """
    lines = uppercase_symbols(raw_weights).withColumn(
        "weight", finite_or_null(col("weight"))
    )
    totals = lines.groupBy("index_id").agg(F.sum("weight").alias("_total"))
    normalized_weight = expr("if(_total > 0, weight / _total, weight)")
    return (
        lookup_join(lines, totals, "index_id")
        .withColumn("weight", normalized_weight)
        .select(*LINE_COLUMNS)
    )


def uppercase_symbols(raw_weights: DataFrame, *extra_cols: str) -> DataFrame:
    """Uppercase the symbols to match the bar store. Whitespace is not trimmed."""
    require_columns(raw_weights, LINE_COLUMNS, "index weights")
    return raw_weights.select(*LINE_COLUMNS, *extra_cols).withColumn(
        "symbol", upper("symbol")
    )


def aggregate_constituents(lines: DataFrame) -> DataFrame:
    """Return one row per index and symbol, with ``first_line_no``, that line's ``weight`` and ``total_weight``."""
    weight = coalesce("weight", lit(0.0))
    return (
        lines.filter(col("symbol").isNotNull())
        .groupBy("index_id", "symbol")
        .agg(
            F.min("line_no").alias("first_line_no"),
            min_by(weight, "line_no").alias("weight"),
            F.sum(weight).alias("total_weight"),
        )
    )


def with_first_flag(lines: DataFrame) -> DataFrame:
    """Add ``is_first``, which marks the first occurrence of each symbol within an index."""
    first_lines = aggregate_constituents(lines).selectExpr(
        "index_id", "first_line_no AS line_no", "true AS is_first"
    )
    return lines.join(first_lines, ["index_id", "line_no"], "left").fillna(
        False, "is_first"
    )


def limit_lines_per_index(lines: DataFrame, max_symbols: int | None) -> DataFrame:
    """Keep each index's first ``max_symbols`` lines in listed order, not by weight. None or 0 means no limit."""
    if not max_symbols:
        return lines
    row_number = F.row_number().over(Window.partitionBy("index_id").orderBy("line_no"))
    return (
        lines.withColumn("_place", row_number)
        .filter(col("_place") <= max_symbols)
        .drop("_place")
    )


def universe_bars(
    bars: DataFrame,
    lines: DataFrame,
    max_symbols: int | None = LEADING_SYMBOLS,
    interval: str = HOURLY,
) -> DataFrame:
    """Return bars for symbols in any index's first ``max_symbols`` lines. ``n_indices`` counts those indices."""
    constituents = aggregate_constituents(limit_lines_per_index(lines, max_symbols))
    universe = constituents.groupBy("symbol").agg(count("*").alias("n_indices"))
    return lookup_join(
        nullify_non_finite(filter_by_interval(bars, interval)), universe, "symbol"
    )


def missing_symbols(
    lines: DataFrame, bars: DataFrame, interval: str = HOURLY
) -> DataFrame:
    """Return the constituents with no stored bars at ``interval``, with their unscored index weight."""
    stored_symbols = filter_by_interval(bars, interval).select("symbol").distinct()
    missing = lookup_join(
        aggregate_constituents(lines), stored_symbols, "symbol", "left_anti"
    )
    return missing.select(
        "index_id",
        "symbol",
        "first_line_no",
        col("total_weight").alias("missing_weight"),
    )


def get_latest_holdings(pages: DataFrame) -> DataFrame:
    """Extract holdings from each index's latest page. Older pages are ignored even if the latest is invalid."""
    return extract_page_holdings(last_row(pages, PAGE_VERSION_ORDERING))


def extract_page_holdings(pages: DataFrame) -> DataFrame:
    """Parse each page's ``holdings`` and set ``source`` to 'page' if it is valid, otherwise 'fallback'.

    A valid page with no data rows yields empty holdings.
    """
    is_valid = col("status").isin("ok", "no_rows")
    return parse_pages(pages).select(
        "index_id",
        "fetched_at",
        "page_id",
        when(is_valid, "page").otherwise("fallback").alias("source"),
        when(is_valid, col("holdings")).alias("holdings"),
    )


def explode_holdings(holdings: DataFrame, fallback: DataFrame) -> DataFrame:
    """Explode the output of ``get_latest_holdings`` into lines with normalized weights, ``source`` and ``page_id``.

    Indices with an invalid page are joined to all fallback lines, regardless of the fallback table's size. The join
    key ``source`` has only two values, so the join is salted by index to avoid skew.
    """
    fallback_lines = fallback.selectExpr(
        "'fallback' AS source", "array(struct(line_no, symbol, weight)) AS fixed"
    )
    fallback_total = fallback.agg(F.sum("weight")).scalar()
    page_total = expr("aggregate(holdings, 0D, (total, line) -> total + line.weight)")
    salted_fallback = fallback_lines.withColumn(
        "_salt", expr(f"explode(sequence(0, {FALLBACK_SALTS - 1}))")
    )
    salt = expr(
        f"if(source = 'page', hash(index_id), pmod(hash(index_id), {FALLBACK_SALTS}))"
    )
    joined = holdings.withColumn("_salt", salt).join(
        salted_fallback, ["source", "_salt"], "left"
    )
    with_totals = joined.withColumn("_total", coalesce(page_total, fallback_total))
    return with_totals.select("*", inline(coalesce("holdings", "fixed"))).selectExpr(
        "index_id",
        "line_no",
        "symbol",
        "if(_total > 0, weight / _total, weight) AS weight",
        "source",
        "page_id",
    )
