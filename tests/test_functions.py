"""Test casts, date keys, ratios and text functions on edge cases where engines often differ."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product
from random import Random

import pytest
from pyspark.errors import PySparkException

from starmart.functions import casts, dates, measures, text
from starmart.operators.frames import create_literal_df

COMMON_INVALID_INPUTS = [None, "", "  ", "NaN", "\t1", "1\n", "١"]

CAST_CASES = {
    casts.read_integer: {
        "01": 1,
        " +7 ": 7,
        "-999999999": -999_999_999,
        "1000000000": None,
        "8.0": None,
        "3x": None,
    },
    casts.read_number: {
        "1.000001": Decimal("1.000001"),
        "1.0000001": None,
        "1e3": None,
    },
    casts.read_rounded_integer: {
        "225.5": 226,
        "-225.5": -226,
        "225.499999": 225,
        ".5": None,
    },
    casts.read_money: {
        "19.995": Decimal("20.00"),
        "-0.005": Decimal("-0.01"),
        "99999999.994": Decimal("99999999.99"),
        "99999999.995": None,
        "12,90": None,
        "$12.90": None,
    },
    casts.read_unrounded_money: {"19.995": Decimal("19.995"), "99999999.995": None},
    casts.read_time: {
        "2017-10-15": datetime(2017, 10, 15),
        " 2017-10-15T00:30:00 ": datetime(2017, 10, 15, 0, 30),
        "2016-02-29 23:59:59": datetime(2016, 2, 29, 23, 59, 59),
        "2017-02-29": None,
        "2017-10-15 24:00:00": None,
        "2017-10-15 10:00": None,
        "2017-10-15 10:00:00Z": None,
        "2017-1-5": None,
    },
    casts.read_date: {
        "2017-10-02 23:59:59": date(2017, 10, 2),
        "2017-10-02 25:00:00": None,
    },
}


def evaluate_expression(spark, schema, inputs, expression) -> list:
    rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
    return [
        row[0]
        for row in create_literal_df(spark, rows, schema).select(expression).collect()
    ]


@pytest.mark.parametrize("reader", CAST_CASES, ids=lambda reader: reader.__name__)
def test_casts_accept_only_valid_formats(spark, reader):
    expected = CAST_CASES[reader] | dict.fromkeys(COMMON_INVALID_INPUTS)
    actual = evaluate_expression(spark, "value string", expected, reader("value"))
    assert dict(zip(expected, actual, strict=True)) == expected


def generate_typos(samples: list[str], count: int = 20_000) -> list[str]:
    """Fuzz ``samples`` by randomly inserting, deleting or replacing up to two characters."""
    rng, results = Random(1), set()
    for characters in map(list, rng.choices(samples, k=count)):
        for _ in range(rng.randint(0, 2)):
            position = rng.randrange(len(characters) + 1)
            replacement = rng.choices("0123456789 .,:+-TZe\t", k=rng.randint(0, 1))
            characters[position : position + rng.randint(0, 1)] = replacement
        results.add("".join(characters))
    return sorted(results)


def test_fuzzed_timestamps_parse_only_if_they_round_trip_in_python(spark):
    def reference_parse(value: str) -> datetime | None:
        try:
            parsed = datetime.fromisoformat(value.strip(" ")).replace(
                microsecond=0, tzinfo=None
            )
        except ValueError:
            return None
        return (
            parsed
            if value.strip(" ") in (str(parsed), parsed.isoformat(), str(parsed.date()))
            else None
        )

    values = generate_typos(
        ["2016-02-29 23:59:50", "1500-02-28T20:00:00", "1000-10-30", "1582-10-10"]
    )
    actual = evaluate_expression(
        spark, "value string", values, casts.read_time("value")
    )
    assert actual == [reference_parse(value) for value in values]


def test_fuzzed_money_matches_python_decimal_parsing(spark):
    def reference_parse(value: str) -> Decimal | None:
        trimmed = value.strip(" ")
        integer_part, point, fraction = (
            trimmed[1:] if trimmed[:1] in "+-" else trimmed
        ).partition(".")
        fits_precision = len(integer_part) <= 9 and len(fraction) <= 6
        if not (
            fits_precision
            and integer_part.isdigit()
            and (fraction.isdigit() or not point)
        ):
            return None
        rounded = Decimal(trimmed).quantize(Decimal("0.01"), ROUND_HALF_UP)
        return rounded if abs(rounded) < 100_000_000 else None

    values = generate_typos(["19.995", "-0.004999", "99999999.99", "000000012", "7"])
    actual = evaluate_expression(
        spark, "value string", values, casts.read_money("value")
    )
    assert actual == [reference_parse(value) for value in values]


def test_strict_cast_allows_blanks_and_reports_invalid_value(spark):
    strict_cast = casts.strict(casts.read_integer, "units")
    assert evaluate_expression(
        spark, "units string", ["4", " ", None], strict_cast
    ) == [4, None, None]
    with pytest.raises(PySparkException, match="unreadable value in units: '8.0'"):
        evaluate_expression(spark, "units string", ["4", "8.0"], strict_cast)


def test_strict_cast_rejects_blanks_when_disallowed(spark):
    strict_cast = casts.strict(casts.read_date, "day", allow_blank=False)
    assert evaluate_expression(spark, "day string", [None], strict_cast) == [None]
    with pytest.raises(PySparkException, match="unreadable value in day: ''"):
        evaluate_expression(spark, "day string", [""], strict_cast)


def test_date_keys_round_trip(spark):
    days = [date(2017, 10, 2), date(1, 1, 1), date(9999, 12, 31), None]
    keys = evaluate_expression(spark, "day date", days, dates.date_key("day"))
    assert keys == [20171002, 10101, 99991231, None]
    assert (
        evaluate_expression(spark, "key int", keys, dates.date_from_key("key")) == days
    )
    assert evaluate_expression(spark, "key int", keys, dates.month_key("key")) == [
        201710,
        101,
        999912,
        0,
    ]


def test_delivery_on_the_estimated_day_is_not_late(spark):
    estimated_at = datetime(2018, 3, 5)
    delivery_times = [datetime(2018, 3, 5, 23, 59), datetime(2018, 3, 6), None]
    rows = [(delivered_at, estimated_at) for delivered_at in delivery_times]
    schema = "came timestamp_ntz, due timestamp_ntz"
    late_flags = evaluate_expression(spark, schema, rows, dates.is_late("came", "due"))
    assert late_flags == [False, True, None]


def test_percent_rounds_once_with_halves_away_from_zero(spark):
    amounts = [
        Decimal(v) for v in ("0", "0.01", "-0.01", "3", "-8", "200", "200.01", "1e12")
    ]
    cases = [*product(amounts, amounts), (Decimal("499999.99"), Decimal("1e10"))]
    expected = [
        (
            (100 * numerator / denominator).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if denominator
            else None
        )
        for numerator, denominator in cases
    ]
    schema = "part decimal(20, 2), whole decimal(20, 2)"
    assert (
        evaluate_expression(spark, schema, cases, measures.percent("part", "whole"))
        == expected
    )


def test_total_is_zero_for_null_or_empty_input(spark):
    assert evaluate_expression(
        spark, "price decimal(10, 2)", [None], measures.total("price")
    ) == [0]
    assert evaluate_expression(
        spark, "price decimal(10, 2)", [], measures.total("price")
    ) == [0]


def test_only_exact_null_tokens_become_null(spark):
    non_tokens = [" ", " NA", "none", "Null", "0"]
    actual = evaluate_expression(
        spark, "v string", [*text.NULL_TOKENS, *non_tokens], text.null_if_token("v")
    )
    assert actual == [None] * 19 + non_tokens
