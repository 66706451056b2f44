"""Join helpers that handle key skew on the larger side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from barloom.session import get_shuffle_partitions
from barloom.sources.scratch import materialize

# Target number of output rows per salt bucket when a salted join splits a hot key.
ROWS_PER_SALT = 250_000
MAX_BROADCAST_ROWS = 50_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Evaluate a DataFrame that is expected to be small, such as one row per interval, and mark it for broadcast.

    If it exceeds ``MAX_BROADCAST_ROWS``, materialize it as a table without a broadcast hint instead.
    """
    broadcast_df = _try_broadcast(df)
    return materialize(df) if broadcast_df is None else broadcast_df


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Use a broadcast semi join to drop rows that a later join would discard.

    If there are too many keys to broadcast, return ``df`` unchanged to avoid a shuffle.
    """
    broadcast_df = _try_broadcast(keys_df.distinct())
    return (
        df
        if broadcast_df is None
        else df.join(broadcast_df, keys_df.columns, "left_semi")
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a per-key lookup table that grows with the data and so may be too large to broadcast.

    AQE broadcasts the lookup table when its runtime size allows, and otherwise splits skewed partitions. It only
    splits them when both sides come directly from a shuffle, which is not the case for a table that was just
    aggregated by the join key. Rebalancing the lookup table, the smaller side, re-enables skew handling.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    rebalanced_df = (
        lookup_df.withColumn("_spread", xxhash64(*join_keys))
        .hint("rebalance", "_spread")
        .drop("_spread")
    )
    return df.join(rebalanced_df, join_keys, how)


def salted_join(left_df: DataFrame, right_df: DataFrame, on: str) -> DataFrame:
    """Run a salted inner join, for cases where the output far exceeds the inputs and input sizes do not reveal skew.

    Both sides are counted first, so pass materialized tables. Only keys with a large output are salted: their
    ``left_df`` rows are distributed across salt buckets, and their ``right_df`` rows are replicated to each bucket.
    """
    key_counts = (
        left_df.groupBy(on)
        .count()
        .toDF(on, "_dealt")
        .join(right_df.groupBy(on).count(), on)
    )
    salt_counts = key_counts.selectExpr(
        on, f"int(least(ceil(_dealt / {ROWS_PER_SALT} * count), _dealt)) AS _salts"
    )
    hot_keys = broadcast_if_small(salt_counts.filter("_salts > 1"))
    n_salts = coalesce("_salts", lit(1))
    salted_df = left_df.join(hot_keys, on, "left").withColumn(
        "_salt", pmod(F.hash(*left_df.columns), n_salts)
    )
    replicated_df = right_df.join(hot_keys, on, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    # Pin the partition count and join strategy, or Spark would coalesce partitions or broadcast based on input sizes.
    n_partitions = get_shuffle_partitions(left_df.sparkSession)
    salted_df, replicated_df = (
        side.drop("_salts").repartition(n_partitions, on, "_salt")
        for side in (salted_df, replicated_df)
    )
    return salted_df.join(replicated_df.hint("merge"), [on, "_salt"]).drop("_salt")


def _try_broadcast(df: DataFrame) -> DataFrame | None:
    arrow_table = df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if arrow_table.num_rows > MAX_BROADCAST_ROWS:
        return None
    return broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))
