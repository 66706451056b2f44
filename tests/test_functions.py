"""Boundary and edge-case tests for column expression builders."""

from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from pyspark.sql.functions import col

from barloom.functions import actions, barrier, casing, markup, numbers, times
from barloom.params import LabelParams, SignalParams
from barloom.sources.reports import from_records


@pytest.fixture
def applied(spark):
    def apply(function, values, data_type):
        df = from_records(
            spark, [{"value": value} for value in values], f"value {data_type}"
        )
        return [row[0] for row in df.select(function(col("value"))).collect()]

    return apply


@pytest.fixture
def check(applied):
    def assert_cases(function, data_type, cases):
        assert dict(zip(cases, applied(function, cases, data_type))) == cases

    return assert_cases


def test_label_bins_are_right_inclusive(check):
    cases = {
        -0.003: "strong_sell",
        -0.001: "sell",
        0.001: "hold",
        0.003: "buy",
        0.0031: "strong_buy",
        None: None,
    }
    check(lambda value: actions.label_action(value, LabelParams()), "double", cases)


@pytest.mark.parametrize(
    "bounds", [(0.0, 0.003), (0.003, 0.003), (0.004, 0.003), (float("nan"), 1.0)]
)
def test_label_thresholds_must_be_positive_and_ordered(bounds):
    with pytest.raises(ValueError, match="0 < t1 < t2"):
        LabelParams(*bounds)


def test_momentum_thresholds_are_exclusive(check):
    cases = {
        2.1: "strong_buy",
        2.0: "buy",
        0.5: "hold",
        -0.5: "hold",
        -2.0: "sell",
        -2.1: "strong_sell",
        None: "hold",
    }
    check(actions.momentum_action, "double", cases)


def test_signal_thresholds_are_inclusive(check):
    cases = {0.5: "BUY /NQ", 0.49: "HOLD", -0.5: "SELL /NQ"}
    check(lambda value: actions.trading_signal(value, SignalParams()), "double", cases)


def test_unknown_actions_score_zero(check):
    check(
        actions.action_score,
        "string",
        {"strong_sell": -2, "sell": -1, "buy": 1, "strong_buy": 2, "BUY": 0, None: 0},
    )


def test_upper_case_is_unicode_aware(check):
    check(
        casing.upper,
        "string",
        {" brk.b-i": " BRK.B-I", "éiß": "ÉISS", "": "", None: None},
    )


def test_parse_number_accepts_only_finite_decimals(check):
    invalid = dict.fromkeys(
        ["", "NaN", "inf", "1e999", "1d", "0x10", " 1", "1\n", "1,5", ".", None]
    )
    check(
        numbers.parse_number,
        "string",
        {"1.5": 1.5, "-.5e1": -5.0, "+3.": 3.0} | invalid,
    )


def test_format_fixed_rounds_half_away_from_zero(check):
    cases = {
        0.0005: "0.001",
        -0.1495: "-0.150",
        -0.0001: "0.000",
        1.0004999999999: "1.001",
        12345.0: "12345.000",
    }
    check(lambda value: numbers.format_fixed(value, 3), "double", cases)


def test_timestamps_parse_to_utc_or_null(check):
    noon = datetime(2025, 3, 9, 12)
    valid = {
        "2025-03-09 12:00:00": noon,
        "2025-03-09T12:00:00Z": noon,
        "2025-03-09 08:00:00-04:00": noon,
        "2025-03-09T17:30:00.25+05:30": noon + timedelta(milliseconds=250),
        "2025-03-09 11:30:00-00:30": noon,
    }
    invalid = [
        "2025-02-30 10:00:00",
        "2025-03-09 24:00:00",
        "2025-03-09 23:59:60",
        "2025-03-09",
        "",
        None,
    ]
    invalid += [
        "2025-03-09 12:00:00.1234567",
        " 2025-03-09 12:00:00",
        "2025-03-09 12:00:00+0100",
    ]
    check(times.parse_stamp, "string", valid | dict.fromkeys(invalid))


def test_exchange_time_across_dst_transitions(applied):
    # The last two dates are DST transitions in the Spark session time zone.
    starts = [
        datetime(2024, 11, 3),
        datetime(2025, 3, 9),
        datetime(2024, 10, 6),
        datetime(2025, 4, 6),
    ]
    utc_times = [
        start + step * timedelta(minutes=25, microseconds=10)
        for start in starts
        for step in range(24)
    ]
    local_times = [
        ts.replace(tzinfo=UTC).astimezone(ZoneInfo("America/New_York"))
        for ts in utc_times
    ]

    def evaluate(function):
        return applied(function, utc_times, "timestamp_ntz")

    assert evaluate(times.exchange_time) == [
        ts.replace(tzinfo=None) for ts in local_times
    ]
    assert evaluate(times.exchange_stamp) == [ts.isoformat(" ") for ts in local_times]
    assert evaluate(times.exchange_iso) == [
        ts.isoformat(timespec="seconds") for ts in local_times
    ]
    assert (
        evaluate(lambda value: times.parse_stamp(times.exchange_stamp(value)))
        == utc_times
    )
    assert evaluate(times.hour_start) == [
        ts.replace(minute=0, microsecond=0) for ts in utc_times
    ]


def test_trading_session_is_narrower_than_market_hours(check):
    def exchange_to_utc(*time_parts):
        return datetime(2025, 1, 6, *time_parts) + timedelta(hours=5)

    session_cases = {
        exchange_to_utc(9, 29, 59, 999999): False,
        exchange_to_utc(9, 30): True,
        exchange_to_utc(16, 0, 59, 999999): True,
        exchange_to_utc(16, 1): False,
    }
    check(times.in_session, "timestamp_ntz", session_cases)
    off_hours_cases = {
        exchange_to_utc(8, 59): True,
        exchange_to_utc(9, 0): False,
        exchange_to_utc(16, 59): False,
        exchange_to_utc(17, 0): True,
        None: None,
    }
    check(times.outside_market_hours, "timestamp_ntz", off_hours_cases)


def test_cell_text_strips_tags_and_decodes_entities(check):
    cases = {
        '<td title="a > b"> <b>A</b>&amp;B\n</td>': "A&B",
        "<td>&nbsp;7&#46;5&#x25;&percnt;</td>": "7.5%%",
        "<td>&amp;lt; &unknown; &#0; & &eacute;</td>": "&lt; &unknown; &#0; & é",
        "<td>&lt;b&gt;1 < 2</td>": "<b>1 < 2",
        "<td></td>": "",
    }
    check(markup.cell_text, "string", cases)


def test_codegen_barrier_avoids_whole_stage_codegen_and_interpreted_evaluation(spark):
    df = spark.range(3).selectExpr(
        f"{barrier.codegen_barrier('nullif(id, 1) * 7')} AS product"
    )
    assert [row.product for row in df.collect()] == [0, None, 14]
    projection = df._jdf.queryExecution().executedPlan().toString().splitlines()[0]
    assert projection.startswith("Project") and projection.index(
        "lambdafunction"
    ) < projection.index("* 7")
