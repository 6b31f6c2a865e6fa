from __future__ import annotations

import csv
import io
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridloom.functions import cells, names, times
from gridloom.functions.values import series_signature
from tests.support.samples import make_df


def evaluate(spark, type_name, values, build_expr):
    """Evaluate ``build_expr(column)`` for each of ``values``, returning tuples if it builds a list of columns."""
    expr = build_expr(F.col("x"))
    columns = expr if isinstance(expr, list) else [expr]
    rows = (
        make_df(spark, f"x {type_name}", [(value,) for value in values])
        .select(*columns)
        .collect()
    )
    return [tuple(row) if isinstance(expr, list) else row[0] for row in rows]


def assert_evaluates_to(spark, build_expr, expected, type_name="string"):
    assert (
        dict(zip(expected, evaluate(spark, type_name, expected, build_expr)))
        == expected
    )


def test_parses_kind_and_run_key_from_file_name(spark):
    expected = {
        "data/1y_base_results_rollinghorizon.csv": ("timeseries", "1y", "base"),
        "1y_high_v2_results_PLAN.csv": ("plan", "1y", "high"),
        "1y_results_PLAN.csv": ("plan", "1y", "Unknown"),
        "1y__results_PLAN.csv": ("plan", "1y", ""),
        "_results_PLAN.csv": ("plan", "", "Unknown"),
        "01_007_results_PLAN.csv": ("plan", "01", "007"),
        "1y_a b+c_results_PLAN.csv": ("plan", "1y", "a b+c"),
        "1y_base_results_plan.csv": ("ignored", "1y", "base"),
        "a_b.csv": ("ignored", "a", "b.csv"),
        "notes.csv": ("ignored", "notes.csv", "Unknown"),
    }
    assert_evaluates_to(
        spark,
        lambda name: [names.file_kind(name), *names.parse_run_key(name)],
        expected,
    )


def test_component_key_and_series_labels_use_different_parsing_rules(spark):
    expected = {
        "Pump_North.Flow": ("Pump", "Pump", "North", "Flow"),
        "Tank_East_2.Level.max": ("Tank", "Tank", "East_2", "Level.max"),
        "Pump": ("Pump", None, None, None),
        "Pump_North": ("Pump_North", None, None, None),
        "Pump.flow_rate": ("Pump.flow_rate", None, None, None),
        "A.b_C.d": ("A.b_C.d", "A.b", "C", "d"),
        "A_.p": ("A", None, None, None),
        "_x.y": ("", None, None, None),
    }
    assert_evaluates_to(
        spark,
        lambda name: [names.component_key(name), *names.split_series_name(name)],
        expected,
    )


def test_split_model_splits_on_first_underscore(spark):
    expected = {
        "Pump_North": ("Pump", "North"),
        "\u00a0Tank_East_2 \t": ("Tank", "East_2"),
        "Grid": ("Grid", "Central"),
        "Fan_": ("Fan", ""),
        " ": ("", "Central"),
        None: ("nan", "Central"),
    }
    assert_evaluates_to(spark, names.split_model, expected)


def test_coerce_numeric_accepts_only_decimals_and_infinities(spark):
    numbers = {
        "6.": 6.0,
        ".5": 0.5,
        " +2.5E+1 ": 25.0,
        "-INF": float("-inf"),
        "Infinity": float("inf"),
    }
    non_numeric = [
        "",
        ".",
        "1e",
        "1,5",
        "3d",
        "2f",
        "0x1p3",
        "NaN",
        "True",
        "1 000",
        "\t4",
        "4\n",
        "٣",
        None,
    ]
    assert_evaluates_to(
        spark, cells.coerce_numeric, {**numbers, **dict.fromkeys(non_numeric)}
    )


def test_seconds_to_timestamp_has_microsecond_precision(strict_spark):
    expected = {
        0.0: datetime(2019, 1, 1),
        7200.5: datetime(2019, 1, 1, 2, 0, 0, 500_000),
        -0.0000014: datetime(2018, 12, 31, 23, 59, 59, 999_999),
        24_027_300.0: datetime(2019, 10, 6, 2, 15),
        7e9: None,
        float("inf"): None,
    }
    assert_evaluates_to(strict_spark, times.seconds_to_timestamp, expected, "double")


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.datetimes(datetime(1700, 1, 1), datetime(2300, 1, 1)),
        min_size=20,
        max_size=50,
    )
)
def test_micros_round_trip_is_independent_of_time_zone(strict_spark, timestamps):
    def build_conversions(ts):
        return [
            times.to_micros(ts),
            times.from_micros(times.to_micros(ts)),
            times.hour_start(ts),
        ]

    assert evaluate(strict_spark, "timestamp_ntz", timestamps, build_conversions) == [
        (
            (timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1),
            timestamp,
            timestamp.replace(minute=0, second=0, microsecond=0),
        )
        for timestamp in timestamps
    ]


@pytest.mark.parametrize("sep", [";", ",", "|", "\t", "^", "§"])
@settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a" ;,|\t^§\\'), min_size=1, max_size=5),
        min_size=10,
        max_size=30,
    )
)
def test_split_and_join_fields_match_csv_module(spark, sep, records):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=sep, lineterminator="\n").writerows(records)
    lines = buffer.getvalue().split("\n")[:-1]

    def split_and_join(line):
        fields = F.transform(cells.split_fields(line, sep), cells.unquote)
        return [fields, cells.join_fields(fields, sep)]

    assert evaluate(spark, "string", lines, split_and_join) == list(zip(records, lines))


def test_large_quoted_cells_are_not_truncated(spark):
    cell = 'a";' * 100_000
    line = '1;"' + cell.replace('"', '""') + '"'
    assert evaluate(
        spark,
        "string",
        [line],
        lambda x: cells.cell_text(cells.split_fields(x, ";")[1]),
    ) == [cell]


def test_series_signature_ignores_order_but_not_duplicates(spark):
    series = {
        "a": [1.0, 2.0, 2.0],
        "b": [2.0, 1.0, 2.0],
        "c": [1.0, 1.0, 2.0],
        "d": [1.0],
    }
    df = make_df(
        spark,
        "name string, val double",
        [(n, v) for n, vals in series.items() for v in vals],
    )
    signatures = dict(
        df.groupBy("name").agg(series_signature(F.xxhash64("val"))).collect()
    )
    assert signatures["a"] == signatures["b"]
    assert len({tuple(signature) for signature in signatures.values()}) == 3
