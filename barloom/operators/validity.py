"""Point-in-time (as-of) lookups on versioned records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lead, size

from barloom.functions.times import instant
from barloom.operators.ordered import last_row
from barloom.operators.slices import Ordering


def get_versions_as_of(
    versions: DataFrame,
    ordering: Ordering,
    cutoffs: Sequence[datetime],
    index_col: str = "run",
) -> DataFrame:
    """Return each key's latest version at or before each cutoff, with the zero-based cutoff index in ``index_col``.

    ``cutoffs`` must be ascending, and the first ordering column must be the arrival time. A version is valid from
    the first cutoff at or after its arrival until a later version supersedes it. Each version is exploded over its
    validity interval only, so the input is read once for all cutoffs. Versions not valid at any cutoff are dropped
    before the shuffle, which limits even a hot key to one version per cutoff.
    """
    earlier_cutoffs = F.filter(
        array(*map(instant, cutoffs)), lambda cutoff: cutoff < col(ordering.order[0])
    )
    eligible_versions = versions.filter(
        col(ordering.order[0]) <= instant(cutoffs[-1])
    ).withColumn("_first", size(earlier_cutoffs))
    latest_versions = last_row(
        eligible_versions, Ordering((*ordering.keys, "_first"), ordering.order)
    )
    end_index = lead("_first", 1, len(cutoffs)).over(
        Window.partitionBy(*ordering.keys).orderBy("_first")
    )
    return latest_versions.withColumn("_end", end_index).selectExpr(
        *versions.columns, f"explode(sequence(_first, _end - 1)) AS {index_col}"
    )
