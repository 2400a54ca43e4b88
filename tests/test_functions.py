"""Edge-case tests for column expressions."""

import csv
import math
import random

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgersift.functions import display, numbers, times
from ledgersift.functions.cells import split_cells
from ledgersift.functions.risk import risk_level
from tests.support import create_df, settings, parse_utc, values


def assert_expression_results(spark, data_type, expression, cases):
    input_df = create_df(spark, f"given {data_type}", [(case,) for case in cases])
    results = values(
        input_df.select(expression(col("given")).alias("result")), "result"
    )
    assert dict(zip(cases, results)) == cases


def test_supported_time_formats_parse_to_same_timestamp(spark):
    inputs = [
        "1741694400.123456",
        "1741694400.1234569",
        "2025-03-11T12:00:00.123456",
        "2025-03-11T12:00:00.123456999Z",
        "2025-03-11T17:30:00.123456+05:30",
        "2025-03-11T04:00:00.123456-08:00",
    ]
    expected = parse_utc("2025-03-11T12:00:00.123456")
    assert_expression_results(
        spark, "string", times.parse_time, dict.fromkeys(inputs, expected)
    )


def test_parse_time_accepts_short_and_fractional_epoch_strings(spark):
    cases = {"0": parse_utc("1970-01-01"), "61.5": parse_utc("1970-01-01T00:01:01.500")}
    assert_expression_results(spark, "string", times.parse_time, cases)


def test_parse_time_returns_null_for_invalid_input(spark):
    inputs = [
        None,
        "",
        "n/a",
        " 1741694400",
        "1741694400\n",
        "17416944000",
        "-5",
        "1.7e9",
        "12.",
    ]
    inputs += [
        "2025-03-11",
        "2025-03-11 12:00:00",
        "2025-02-30T00:00:00",
        "2025-03-11T24:00:00",
    ]
    assert_expression_results(spark, "string", times.parse_time, dict.fromkeys(inputs))


def test_epoch_seconds_round_to_nearest_microsecond(spark):
    cases = {
        1741694400.000001: parse_utc("2025-03-11T12:00:00.000001"),
        1741694400.9999997: parse_utc("2025-03-11T12:00:01"),
        None: None,
    }
    assert_expression_results(spark, "double", times.from_epoch_seconds, cases)


def test_daily_windows_start_at_utc_midnight_including_before_epoch(spark):
    cases = {
        parse_utc("2025-03-11T23:59:59.999999"): parse_utc("2025-03-11"),
        parse_utc("1969-12-31T00:00:01"): parse_utc("1969-12-31"),
    }
    assert_expression_results(
        spark, "timestamp", lambda timestamp: times.window_start(timestamp, 1440), cases
    )


def test_only_finite_decimal_strings_parse_as_numbers(spark):
    cases = {"1.25E7": 1.25e7, " -3 ": -3.0, "7.": 7.0, ".5": 0.5, "--": None}
    cases |= dict.fromkeys(
        [None, "", "n/a", "NaN", "Infinity", "1e999", "1d", "0x1p3", "1.2.3"]
    )
    assert_expression_results(
        spark,
        "string",
        lambda text: numbers.finite_or_null(numbers.parse_number(text)),
        cases,
    )


def test_whole_numbers(spark):
    cases = {1.0: 1, -2.0: -2, 1.5: None, 1e12: None, math.inf: None, None: None}
    assert_expression_results(spark, "double", numbers.whole_number, cases)


def test_round_half_up_matches_spark_round(spark):
    rng = random.Random(1)
    midpoints = [(2 * rng.randrange(-(10**7), 10**7) + 1) / 20000 for _ in range(2000)]
    random_values = [
        rng.uniform(-1, 1) * 10 ** rng.randrange(-8, 20) for _ in range(2000)
    ]
    input_df = create_df(
        spark,
        "value double",
        [(value,) for value in [*midpoints, *random_values, None]],
    )
    is_mismatch = ~numbers.round_half_up(col("value"), 4).eqNullSafe(
        F.round("value", 4)
    )
    assert input_df.filter(is_mismatch).isEmpty()


def test_money_formatting(spark):
    cases = {
        1234.5: "$1,234.50",
        -80.0: "$-80.00",
        0.125: "$0.13",
        2.675: "$2.68",
        None: "N/A",
    }
    assert_expression_results(
        spark,
        "double",
        display.money,
        {**cases, 999999.995: "$1,000,000.00", math.nan: "N/A"},
    )


def test_format_decimal_with_and_without_ansi_mode(spark):
    cases = {
        0.0: "0.000",
        0.0625: "0.063",
        1e-9: "0.000",
        1e40: f"1{'0' * 40}.000",
        None: "N/A",
    }
    for ansi in ("true", "false"):
        with settings(spark, ansi__enabled=ansi):
            assert_expression_results(
                spark, "double", lambda value: display.format_decimal(value, 3), cases
            )


def test_percent_formatting(spark):
    assert_expression_results(
        spark, "double", display.percent, {0.6984: "69.8%", 1.0: "100.0%", None: "N/A"}
    )


def test_zero_contribution_has_plus_sign_but_does_not_increase_risk(spark):
    cases = {
        0.0: "  - amount: +0.0000 (decreases fraud risk)",
        0.00005: "  - amount: +0.0001 (increases fraud risk)",
        -0.031: "  - amount: -0.0310 (decreases fraud risk)",
    }
    assert_expression_results(
        spark,
        "double",
        lambda value: display.format_risk_bullet(lit("amount"), value),
        cases,
    )


def test_risk_level_lower_bounds_are_inclusive(spark):
    cases = {
        0.91: "CRITICAL",
        0.9: "CRITICAL",
        0.8999: "HIGH",
        0.7: "HIGH",
        0.5: "MEDIUM",
    }
    cases |= {0.3: "LOW", 0.2999: "MINIMAL", math.nan: "MINIMAL", None: "MINIMAL"}
    assert_expression_results(spark, "double", risk_level, cases)


def test_split_cells_matches_csv_reader(spark):
    lines = [
        "a,b",
        ",,",
        'a,"b,c",d',
        '"say ""hi""",""',
        'a"b,c',
        ' "a",b',
        '"open,end',
        "é,家",
    ]
    assert_expression_results(
        spark, "string", split_cells, {line: next(csv.reader([line])) for line in lines}
    )
