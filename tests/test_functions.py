import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, LongType, StringType

from grainwise.functions.casts import exact_cast_sql
from grainwise.functions.money import divide_money
from grainwise.functions.temporal import (
    time_diff,
    parse_date,
    parse_time,
    period_start,
    shift_time,
)
from grainwise.functions.text import fold_case, quote_literal
from grainwise.session import create_literal_df
from tests.awkward import EDGE_CASE_DATES, EDGE_CASE_TIMESTAMPS
from tests.support import settings


def evaluate(spark, expression, values, data_type="string"):
    df = create_literal_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_divide_money_rounds_half_up_without_double_rounding(spark):
    rng = random.Random(1)
    cases = [
        (469, 2),
        (-469, 2),
        (469, -2),
        (234_499_999_999, 10**9),
        (10**29, 7),
        (1, 3 * 10**18),
    ]
    cases += [
        (rng.randint(-(10**12), 10**12), rng.choice([-8, 2, 3, 16, 10**7 + 1]))
        for _ in range(200)
    ]
    df = create_literal_df(
        spark,
        [(Decimal(f"{cents}e-2"), count) for cents, count in cases],
        "a decimal(38,2), n bigint",
    )
    decimal_context = Context(prec=80, rounding=ROUND_HALF_UP)
    for amount, count, quotient in df.withColumn(
        "q", divide_money(col("a"), col("n"))
    ).collect():
        assert quotient == decimal_context.quantize(
            decimal_context.divide(amount, count), Decimal("0.01")
        )


def test_divide_money_by_zero_returns_null(spark):
    assert evaluate(spark, divide_money(lit(1), col("x")), [0], "bigint") == [None]


def test_parse_date_accepts_only_valid_iso_dates(spark):
    parsed = evaluate(spark, parse_date("x"), EDGE_CASE_DATES)
    assert parsed == [*map(date.fromisoformat, EDGE_CASE_DATES[:7]), *[None] * 10]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Paris", "America/New_York"])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_timestamps_are_independent_of_session_time_zone_and_ansi_mode(
    spark, zone, ansi
):
    timestamp = parse_time("x")
    with settings(
        spark, {"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi}
    ):
        assert evaluate(spark, timestamp, EDGE_CASE_TIMESTAMPS) == [
            *map(datetime.fromisoformat, EDGE_CASE_TIMESTAMPS[:6]),
            *[None] * 9,
        ]
        day_before = shift_time(timestamp, timedelta(days=-1))
        assert evaluate(spark, day_before, ["2025-03-31 02:30"]) == [
            datetime(2025, 3, 30, 2, 30)
        ]
        assert set(
            evaluate(
                spark,
                time_diff(day_before, timestamp, "minute"),
                EDGE_CASE_TIMESTAMPS[:5],
            )
        ) == {1440}


def test_weeks_start_on_monday(spark):
    assert evaluate(spark, period_start(parse_date("x"), "week"), ["2025-01-05"]) == [
        date(2024, 12, 30)
    ]
    with pytest.raises(ValueError):
        period_start(col("x"), "fortnight")


@pytest.mark.parametrize(
    ("source", "target", "cases"),
    [
        (
            StringType(),
            IntegerType(),
            {" +7 ": 7, "-2147483648": -(2**31), "2147483648": None, "7.0": None},
        ),
        (
            StringType(),
            IntegerType(),
            {"": None, "7\n": None, "\t7": None, "٧": None, "1e3": None},
        ),
        (
            StringType(),
            DecimalType(5, 2),
            {"-3.105": Decimal("-3.11"), "0.005": Decimal("0.01"), "1e2": 100},
        ),
        (
            StringType(),
            DecimalType(5, 2),
            {"3,10": None, "999.995": None, "NaN": None, ".": None},
        ),
        (DoubleType(), IntegerType(), {2.0: 2, 2.7: None, 1e12: None}),
        (LongType(), IntegerType(), {5: 5, 2**31: None}),
    ],
)
def test_exact_cast_returns_null_for_invalid_or_out_of_range_values(
    spark, source, target, cases
):
    cast_expr = expr(exact_cast_sql("x", source, target))
    assert evaluate(spark, cast_expr, cases, source.simpleString()) == list(
        cases.values()
    )


def test_fold_case_is_ascii_only_by_default(spark):
    assert evaluate(spark, fold_case(col("x")), ["ÉCRAN"]) == ["Écran"]
    assert evaluate(spark, fold_case(col("x"), ascii_only=False), ["ÉCRAN"]) == [
        "écran"
    ]


def test_quote_literal_preserves_quotes_and_backslashes(spark):
    text = "it's a \\n, not a newline"
    assert evaluate(spark, expr(quote_literal(text)), [None]) == [text]
