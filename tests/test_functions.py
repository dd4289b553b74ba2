"""Tests for column expressions: type coercion, text cleaning and timestamp arithmetic."""

import random
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext
from functools import partial

from tests.support import apply_column_function
from tillroll.functions import dates, parsing, text

# This time falls in the DST gap in New York, the test session's time zone.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)


def assert_maps(spark, function, cases: dict, data_type: str = "string") -> None:
    assert (
        dict(zip(cases, apply_column_function(spark, function, list(cases), data_type)))
        == cases
    )


def test_coerce_integer_accepts_only_integers_in_range(spark):
    valid = {
        "6": 6,
        "6.0": 6,
        "6.": 6,
        " +6\t": 6,
        "0.6e1": 6,
        "600e-2": 6,
        "-0": 0,
        "0e999999": 0,
    }
    limits = {"2147483647": 2**31 - 1, "-2147483648.0": -(2**31), "0" * 50 + "7": 7}
    invalid = [
        "6.5",
        "1." + "0" * 45 + "1",
        "2147483648",
        "1e999999999",
        "1e-999999999",
        "1,200",
    ]
    non_numeric = [
        "",
        ".",
        "e1",
        "nan",
        "inf",
        "0x10",
        "6d",
        "1_0",
        "\u0663",
        "6\u00a0",
        None,
    ]
    assert_maps(
        spark,
        parsing.coerce_integer,
        valid | limits | dict.fromkeys(invalid + non_numeric),
    )


def test_coerce_number_rounds_half_up_to_two_decimals(spark):
    valid = {
        "2.5499999999999998": "2.55",
        "0.001": "0.00",
        "0.005": "0.01",
        "-0.005": "-0.01",
        "0.004" + "9" * 50: "0.00",
        ".5": "0.50",
        "1e2": "100.00",
        "1e-999999999": "0.00",
        "99999999.994": "99999999.99",
    }
    invalid = [
        "99999999.995",
        "123456789.00",
        "1e999999999",
        "nan",
        "4,95",
        "$4",
        "",
        None,
    ]
    cases = {cell: Decimal(price) for cell, price in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_maps(spark, parsing.coerce_number, cases)


def test_numeric_coercion_matches_python_decimal_on_random_input(spark):
    rng = random.Random(7)

    def digits() -> str:
        return "".join(rng.choices("0000459", k=rng.choice([1, 1, 2, 3, 9, 42])))

    numeric_strings = [
        rng.choice(["", "+", "-"])
        + rng.choice(
            [digits(), f"{digits()}.", f".{digits()}", f"{digits()}.{digits()}"]
        )
        + rng.choice(["", f"e{rng.randint(-4, 4)}", f"E{rng.randint(-60, 60):+d}"])
        for _ in range(5000)
    ]
    with localcontext(prec=200):
        exact = {cell: Decimal(cell) for cell in numeric_strings}
        rounded = {
            cell: n.quantize(Decimal("0.01"), ROUND_HALF_UP)
            for cell, n in exact.items()
        }
    expected_prices = {
        cell: n if abs(n) < 10**8 else None for cell, n in rounded.items()
    }
    expected_integers = {
        cell: int(n) if n == int(n) and -(2**31) <= n < 2**31 else None
        for cell, n in exact.items()
    }
    assert_maps(spark, parsing.coerce_number, expected_prices)
    assert_maps(spark, parsing.coerce_integer, expected_integers)


def test_customer_ids_are_normalized_to_integer_strings(spark):
    valid = {"13085.0": "13085", " 0042.0 ": "42", "-7": "-7", "1e3": "1000"}
    max_long = {"9223372036854775807.0": "9223372036854775807"}
    invalid = ["9223372036854775808", "42.5", "NaN", "<NA>", "walk-in", " ", None]
    assert_maps(
        spark, parsing.canonical_customer_id, valid | max_long | dict.fromkeys(invalid)
    )


def test_coerce_timestamp_accepts_only_iso_and_preserves_wall_clock_time(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        " 2024-03-10T02:30\n": DST_GAP_TIME,
        "2024-03-10 02:30:00.25": DST_GAP_TIME + timedelta(milliseconds=250),
    }
    out_of_range = [
        "2023-02-29",
        "2024-13-01",
        "2024-01-10 24:00",
        "2024-01-10 10:00:60",
    ]
    unsupported = [
        "45310",
        "2024",
        "2024-1-5",
        "10/01/2024",
        "2024-01-10 10:00Z",
        "today",
        None,
    ]
    assert_maps(
        spark,
        parsing.coerce_timestamp,
        valid | dict.fromkeys(out_of_range + unsupported),
    )


def test_slash_separated_date_must_fully_match_layout(spark):
    valid = {
        "12/1/2010 8:26": datetime(2010, 12, 1, 8, 26),
        " 03/10/2024 2:30\t": DST_GAP_TIME,
        "2/29/2024": datetime(2024, 2, 29),
        "1/2/0001 23:59:59": datetime(1, 1, 2, 23, 59, 59),
    }
    out_of_range = ["13/1/2024", "2/29/2023", "0/1/2024", "1/1/0000", "1/1/2024 24:00"]
    malformed = [
        "1/1/24",
        "001/1/2024",
        "1/1/2024  8:26",
        "1/1/2024 8:6",
        "1/1/2024 8:26:60",
        None,
    ]
    cases = valid | dict.fromkeys([*out_of_range, *malformed, "2024-01-01"])
    assert_maps(spark, lambda cell: parsing.coerce_layout(cell, "mdy"), cases)
    for layout, cell in {"dmy": "13/1/2024", "ymd": "2024/1/13"}.items():
        parse_date = partial(parsing.coerce_layout, layout=layout)
        assert_maps(spark, parse_date, {cell: datetime(2024, 1, 13)})


def test_ensure_timestamp_converts_strings_and_dates_to_wall_clock_time(spark):
    valid = {"2024-03-10 02:30:00": DST_GAP_TIME, "2024-03-10": datetime(2024, 3, 10)}
    assert_maps(
        spark,
        dates.ensure_timestamp,
        valid | dict.fromkeys(["soon", "2023-02-29", None]),
    )
    assert_maps(
        spark,
        dates.ensure_timestamp,
        {DST_GAP_TIME.date(): datetime(2024, 3, 10)},
        "date",
    )


def test_staging_parsers_reject_padding_and_partial_timestamps(spark):
    assert_maps(
        spark, parsing.parse_digits, {"+6": 6, "6.0": None, " 6": None, "6\n": None}
    )
    cases = {
        "2024-03-10 02:30:00": DST_GAP_TIME,
        "2024-03-10 02:30": None,
        "2024-03-10": None,
    }
    assert_maps(spark, parsing.parse_full_timestamp, cases)


def test_text_cleaning_does_not_over_normalize(spark):
    assert_maps(
        spark, text.scrub_description, {" a\r\nb\tc ": " a  b c ", "": "", None: None}
    )
    assert_maps(
        spark, text.blank_null_tokens, {" <Na>\t": None, "NAN": None, " nano ": "nano"}
    )
    assert_maps(
        spark, text.fold_spelling, {"\tRed  MUG ": "red mug", "redmug": "redmug"}
    )


def test_labels_are_truncated_by_code_point(spark):
    assert_maps(
        spark, text.short_label, {"\U0001f338" * 40: "\U0001f338" * 35, " a ": " a "}
    )


def test_timestamp_arithmetic_ignores_dst(spark):
    with_fraction = DST_GAP_TIME + timedelta(milliseconds=500)
    micros = (with_fraction - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    formatted = {
        DST_GAP_TIME: "2024-03-10 02:30:00",
        with_fraction: "2024-03-10 02:30:00.500000",
    }

    assert_maps(
        spark,
        dates.hour_start,
        {DST_GAP_TIME: datetime(2024, 3, 10, 2)},
        "timestamp_ntz",
    )
    assert_maps(spark, dates.clock_micros, {with_fraction: micros}, "timestamp_ntz")
    assert_maps(spark, dates.timestamp_text, formatted, "timestamp_ntz")
