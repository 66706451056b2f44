"""Helpers for building small test inputs and comparing results."""

import json
import uuid
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from barloom.models.bundle import ModelBundle
from barloom.models.linear import LinearClassifier
from barloom.operators.scoring import score
from barloom.params import FEATURES
from barloom.plans.statements import build_statement
from barloom.sources.reports import from_records
from barloom.sources.scratch import materialize
from barloom.sources.tables import SCHEMAS

# A Monday at 09:30 in New York.
MARKET_OPEN = datetime(2025, 1, 6, 14, 30)


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def run_duckdb_statement(connection, name):
    """Run the named statement in DuckDB and return the result as an Arrow table."""
    return pa.table(connection.sql(build_statement(name)))


def assert_same_rows(actual, expected):
    """Assert equal columns and rows, ignoring row order. Only floating-point columns are compared with a tolerance."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    exact_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    actual, expected = (
        data.sort_by([(name, "ascending") for name in exact_columns])
        for data in (actual, expected)
    )
    for name in exact_columns:
        assert actual[name].to_pylist() == expected[name].to_pylist(), name
    for name in set(actual.column_names) - set(exact_columns):
        assert actual[name].is_null().equals(expected[name].is_null()), name
        arrays = [
            data[name].cast(pa.float64()).to_numpy() for data in (actual, expected)
        ]
        np.testing.assert_allclose(*arrays, rtol=1e-9, atol=1e-10, err_msg=name)


def table(spark, name, records):
    """Build a DataFrame from dicts using the named table's schema. Omitted columns are null."""
    return from_records(spark, records, SCHEMAS[name])


def bar(close=100.0, at=MARKET_OPEN, symbol="AAA", **overrides):
    prices = dict.fromkeys(("open_px", "high_px", "low_px", "close_px"), close)
    return {
        "symbol": symbol,
        "bar_interval": "1h",
        "bar_ts": at,
        **prices,
        "volume": 1000.0,
    } | overrides


def make_bars(
    closes, symbol="AAA", start=MARKET_OPEN, step=timedelta(minutes=1), **overrides
):
    return [
        bar(float(close), start + i * step, symbol, **overrides)
        for i, close in enumerate(closes)
    ]


def random_walk(length, seed):
    return np.round(
        100 * np.exp(np.random.default_rng(seed).normal(0, 0.004, length).cumsum()), 2
    )


def with_ids(records, id_column="bar_id"):
    return [
        {id_column: row_id} | record for row_id, record in enumerate(records, start=1)
    ]


def make_bars_table(spark, *record_lists):
    return table(
        spark,
        "bars",
        with_ids([record for records in record_lists for record in records]),
    )


def make_weights_table(spark, holdings_by_index):
    """Build the index weights table from ``{index_id: [(symbol, weight), ...]}``."""
    records = [
        {"index_id": index_id, "line_no": line_no, "symbol": symbol, "weight": weight}
        for index_id, holdings in holdings_by_index.items()
        for line_no, (symbol, weight) in enumerate(holdings, start=1)
    ]
    return table(spark, "index_weights", records)


def make_signal_dataset(spark, n_rows, seed, symbols=("CALM", "A", "B")):
    """Build a labelled dataset with a learnable signal.

    CALM is always labelled hold, which only the symbol predicts. Other symbols' labels follow the sign of ``rsi``.
    """
    rng = np.random.default_rng(seed)
    records = []
    for i in range(n_rows):
        symbol = symbols[i % len(symbols)]
        features = dict(zip(FEATURES, rng.normal(size=len(FEATURES))))
        action = (
            "hold" if symbol == "CALM" else "buy" if features["rsi"] > 0 else "sell"
        )
        row = {
            "bar_id": i,
            "symbol": symbol,
            "bar_ts": MARKET_OPEN + timedelta(minutes=i),
            "action": action,
        }
        records.append(row | features | {"volume": 5.0})
    fields = [
        "bar_id long, symbol string, bar_ts timestamp_ntz, action string",
        *[f"{col} double" for col in FEATURES],
    ]
    return materialize(from_records(spark, records, ", ".join(fields)))


def make_noise_dataset(spark, n_rows):
    """Build a single-symbol labelled dataset whose features are independent of the labels."""
    return spark.range(n_rows).selectExpr(
        "id AS bar_id",
        "'A' AS symbol",
        "CAST(NULL AS timestamp_ntz) AS bar_ts",
        "array('buy', 'hold', 'sell')[pmod(hash(id), 3)] AS action",
        *[f"double(hash(id, '{name}')) AS {name}" for name in FEATURES],
    )


def log_loss(model, df):
    true_class_prob = "CASE actual_action WHEN 'buy' THEN p_buy WHEN 'sell' THEN p_sell ELSE p_hold END"
    return (
        score(df.filter("symbol != 'UNSEEN'"), model)
        .selectExpr(f"-avg(ln({true_class_prob}))")
        .first()[0]
    )


def macro_f1(actual, predicted):
    class_masks = [
        (actual == label, predicted == label) for label in {*actual, *predicted}
    ]
    return np.mean(
        [
            2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum())
            for y_true, y_pred in class_masks
        ]
    )


def trend_model():
    """Build a model that predicts buy after a rise, sell after a fall and hold on a flat bar."""
    classifier = LinearClassifier(
        ["log_return"],
        ["buy", "hold", "sell"],
        [0.0, 0.01, 0.0],
        [[1e3], [0.0], [-1e3]],
    )
    return ModelBundle(classifier, version=7)


def collect_column(df, column, order_by=None):
    return [row[column] for row in df.orderBy(order_by or column).collect()]


def collect_by_key(df, key):
    return {row[key]: row for row in df.collect()}


def read_json_report(path):
    return [
        json.loads(line)
        for part in sorted(Path(path).glob("*.json"))
        for line in part.read_text().splitlines()
    ]


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_and_count_jobs(spark, func):
    """Call ``func`` and return its result and the number of Spark jobs it triggered."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        return func(), len(sc.statusTracker().getJobIdsForGroup(job_group_id))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class UncheckedLookupTable(np.ndarray):
    """Lookup table whose ``take`` rejects the slower bounds-checked mode and any out-of-range index."""

    def take(self, indices, mode="raise"):
        assert mode != "raise"
        return np.asarray(self)[np.unravel_index(indices, self.shape)]
