"""Numeric helpers for validation, parsing, rounding, formatting and building SQL expressions."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    floor,
    format_string,
    from_json,
    lit,
    signum,
    when,
)

_DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. NaN returns false because Spark orders it above infinity; null returns null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, or return null. Stricter than a cast, which also accepts '1d' or '0x1p3'."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def quantize(value: Column, decimals: int) -> Column:
    """Round half away from zero using double arithmetic, which is several times faster than ``round``."""
    scale = 10.0**decimals
    needs_rounding = F.abs(value) < 2.0**52 / scale
    return when(
        needs_rounding, signum(value) * floor(F.abs(value) * scale + 0.5) / scale
    ).otherwise(value)


def constant_array(values: Sequence) -> Column:
    """Build a single array literal from a possibly nested list of doubles."""
    json_str = json.dumps(values)
    depth = len(json_str) - len(json_str.lstrip("["))
    return from_json(lit(json_str), "array<" * depth + "double" + ">" * depth)


def sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum that is null if any term is null. Long sums are split to keep the expression tree shallow."""
    if len(terms) > 32:
        terms = [sum_sql(terms[: len(terms) // 2]), sum_sql(terms[len(terms) // 2 :])]
    return f"({' + '.join(terms)})"


def dot_sql(weights: str, values: str, scale: float = 1.0) -> str:
    """Build SQL for the scaled dot product of two arrays. The expression size is independent of array length."""
    products = (
        f"zip_with({weights}, {values}, (weight, value) -> weight * {scale!r}D * value)"
    )
    return f"aggregate({products}, 0D, (total, product) -> total + product)"


def format_fixed(value: Column, decimals: int) -> Column:
    """Format a number as a locale-independent fixed-point string.

    Rounding to nine decimal places first prevents floating-point error from affecting how ties are rounded.
    """
    return format_string(f"%.{decimals}f", F.round(F.round(value, 9), decimals))


def format_percent(fraction: Column) -> Column:
    """Format a fraction as a percentage, such as '7.5%'."""
    return concat(format_fixed(fraction * 100, 1), lit("%"))
