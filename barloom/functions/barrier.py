"""Optimization barriers that control how Spark evaluates large expressions without changing their results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, when


def pushdown_barrier(value: Column) -> Column:
    """Return ``value`` unchanged while blocking predicate pushdown through the projection that computes it.

    Pushing a filter through a projection inlines each column's expression once per reference. For expressions
    that parse text or span a window, this duplicates work with no benefit. The optimizer does not push filters
    through a projection containing the nondeterministic ``spark_partition_id()``.
    """
    return when(expr("spark_partition_id() >= 0"), value)


def codegen_barrier(sql_expr: str) -> str:
    """Wrap a SQL expression so that its projection compiles to one small method per column.

    Whole-stage code generation fuses a projection into a single method, and the JVM does not JIT-compile methods
    over 8,000 bytes. Adding a higher-order function excludes the projection from whole-stage codegen. The
    expression stays outside that function because Spark evaluates its arguments in interpreted mode.
    """
    return f"if(exists(array(true), same -> same), {sql_expr}, NULL)"
