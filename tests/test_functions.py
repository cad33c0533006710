import sys
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from lodgestar.functions import dates, money, text
from tests.support import create_df


def evaluate(spark, schema, rows, expression):
    return [
        row[0] for row in create_df(spark, schema, rows).select(expression).collect()
    ]


def test_round_to_cents_uses_shortest_decimal_representation(spark):
    cases = {
        1.005: "1.01",
        2.675: "2.68",
        -0.125: "-0.13",
        99999999.995: "0",
        float("nan"): "0",
        None: "0",
    }
    rounded = evaluate(
        spark, "x double", [(x,) for x in cases], money.round_to_cents("x")
    )
    assert rounded == [Decimal(amount) for amount in cases.values()]


def test_whole_dollars_truncates_toward_zero(spark):
    amounts = [(Decimal(amount),) for amount in ("12.99", "-12.99", "0.50")]
    assert evaluate(spark, "x decimal(10,2)", amounts, money.whole_dollars("x")) == [
        12,
        -12,
        0,
    ]


def test_sum_line_amounts_is_exact_when_cents_exceed_int64(spark):
    lines = [(Decimal("99999999.99"), 2**31 - 1)] * 3 + [
        (Decimal("-12.99"), 7),
        (Decimal("-0.01"), -(2**31)),
    ]
    (total,) = evaluate(
        spark, "amount_per decimal(10,2), quantity int", lines, money.sum_line_amounts()
    )
    assert total == sum(price * quantity for price, quantity in lines)


def test_rounded_percent_avoids_double_rounding(spark):
    # The first ratio is 12.3449999...%, which would become 12.35 if the quotient were first rounded to six decimals.
    raw_pairs = [
        ("12344999999.99", "100000000000"),
        ("1", "800"),
        ("-1", "800"),
        ("2", "3"),
        ("1e18", "0.01"),
    ]
    pairs = [(Decimal(part), Decimal(whole)) for part, whole in raw_pairs]
    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        expected = [
            (100 * part / whole).quantize(Decimal("0.01")) for part, whole in pairs
        ]
    schema = "part decimal(38,2), whole decimal(38,2)"
    assert (
        evaluate(spark, schema, pairs, money.rounded_percent("part", "whole"))
        == expected
    )


def test_percent_returns_default_unless_denominator_is_positive(spark):
    rows = [(1, 4), (1, 0), (1, -4), (1, None)]
    schema = "part bigint, whole bigint"
    assert evaluate(spark, schema, rows, money.percent("part", "whole")) == [
        25,
        None,
        None,
        None,
    ]
    assert evaluate(spark, schema, rows, money.percent("part", "whole", 0.0)) == [
        25,
        0,
        0,
        0,
    ]


def test_date_range_includes_entire_end_date(spark, at_scale):
    date_range = dates.DateRange(date(2024, 3, 10), date(2024, 3, 31))
    timestamps = map(
        datetime.fromisoformat,
        ["2024-03-09T23:59", "2024-03-10", "2024-03-31T23:59", "2024-04-01"],
    )
    in_range = evaluate(
        spark,
        "t timestamp_ntz",
        [(timestamp,) for timestamp in timestamps],
        date_range.holds("t"),
    )
    assert in_range == [False, True, True, False]


def test_date_range_rejects_start_after_end():
    with pytest.raises(ValueError, match="after its end"):
        dates.DateRange(date(2024, 1, 2), date(2024, 1, 1))


def test_date_keys_round_trip_over_full_calendar(spark):
    days_df = spark.range(1).select(F.explode(dates.CALENDAR.days()).alias("day"))
    key_col = dates.date_key("day")
    rows = days_df.select(
        "day", key_col, dates.date_from_key(key_col), dates.is_weekend("day")
    ).collect()
    assert len(rows) == 4018
    for day, date_key, decoded, is_weekend in rows:
        assert (date_key, decoded, is_weekend) == (
            int(f"{day:%Y%m%d}"),
            day,
            day.isoweekday() >= 6,
        )


def test_normalization_trims_only_leading_and_trailing_unicode_whitespace(spark):
    separators = range(0x1C, 0x20)
    spaces = [
        chr(code)
        for code in range(sys.maxunicode)
        if chr(code).isspace() and code not in separators
    ]
    padded = [(f"{space}A{space}Ж{space}",) for space in spaces]
    normalized = evaluate(spark, "x string", [*padded, (None,)], text.normalized("x"))
    assert normalized == [*(f"a{space}ж" for space in spaces), ""]


def test_strip_accents_handles_composed_and_decomposed_forms(spark):
    names = [
        ("zo\N{LATIN SMALL LETTER E WITH ACUTE}",),
        ("zoe\N{COMBINING ACUTE ACCENT}",),
        ("жук",),
    ]
    assert evaluate(spark, "x string", names, text.strip_accents("x")) == [
        "zoe",
        "zoe",
        "жук",
    ]
