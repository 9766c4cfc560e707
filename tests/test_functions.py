"""Tests for the column functions, using synthetic dirty data."""

import math
import re
import sys
import unicodedata
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from eventlake.functions import cleaning, file_names, geo, money, timestamps
from tests.helpers import assert_rows, make_df

few_large_examples = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)


def assert_function_results(spark, function, expected: dict) -> None:
    """Assert that a column function maps each input to its expected value, and null to null."""
    expected = {None: None} | expected
    input_df = make_df(spark, ([text] for text in expected), "text string")
    assert_rows(input_df.select("text", function(col("text"))), expected.items())


def text_lists_from_pools(*pools: list[str]):
    """Return a strategy for lists of strings, each built from one random choice per pool."""
    return st.randoms(use_true_random=True).map(
        lambda rng: ["".join(map(rng.choice, pools)) for _ in range(400)]
    )


def test_space_separators_match_unicode_zs_category():
    characters = map(chr, range(sys.maxunicode + 1))
    assert cleaning.SPACE_SEPARATORS == "".join(
        c for c in characters if unicodedata.category(c) == "Zs"
    )


def test_extreme_exponents_return_null_or_zero_without_raising(spark):
    expected = {
        "1e2147483647": None,
        "-9.9E+99999999999": None,
        "1e-2147483647": 0,
        "0e2147483647": 0,
        "1e19": None,
    }
    for function in (cleaning.to_int, cleaning.to_bigint):
        assert_function_results(spark, function, expected)


def test_clean_text_trims_only_space_separators(spark):
    padding = cleaning.SPACE_SEPARATORS
    unchanged = {text: text for text in ("\t", "a\n", "\N{ZERO WIDTH SPACE}a", "a  b")}
    assert_function_results(
        spark,
        cleaning.clean_text,
        {f"{padding}é{padding}": "é", padding: None, "": None, **unchanged},
    )


def test_to_hhmm_pads_or_truncates_to_four_characters(spark):
    assert_function_results(
        spark,
        cleaning.to_hhmm,
        {"5": "0005", " 930 ": "0930", "12:30": "12:3", " ": None},
    )


def test_to_int_parses_and_rounds_numbers(spark):
    valid = {
        "12": 12,
        "\t+12\n": 12,
        "12.": 12,
        "2.5": 3,
        "-0.5": -1,
        "1e3": 1000,
        "15E-1": 2,
        "000000000007": 7,
    }
    edge_cases = {
        "0.49999999999999999999": 0,
        "2147483647.4": 2147483647,
        "0e50": 0,
        "1e-99999999": 0,
    }
    invalid = [
        "",
        "2147483647.5",
        "1e99999999",
        "1f",
        "NaN",
        "1 2",
        "1,5",
        "0x10",
        "\x0112",
        "\xa012",
        "１２",
        ".",
    ]
    assert_function_results(
        spark, cleaning.to_int, valid | edge_cases | dict.fromkeys(invalid)
    )


def test_to_bigint_is_exact_at_range_limits(spark):
    max_bigint = 2**63 - 1
    cases = {
        str(max_bigint): max_bigint,
        f"{max_bigint - 1}.5": max_bigint,
        f"{max_bigint}.5": None,
        str(-max_bigint - 1): -max_bigint - 1,
        "9" * 50: None,
    }
    assert_function_results(spark, cleaning.to_bigint, cases)


def test_to_double_parses_numbers_nan_and_infinity(spark):
    valid = {
        " 1.5\t": 1.5,
        ".5": 0.5,
        "-1e2": -100.0,
        "nan": math.nan,
        "-NAN": math.nan,
        "1e400": math.inf,
    }
    infinite = {"inf": math.inf, " -Infinity ": -math.inf, "+INF": math.inf}
    assert_function_results(
        spark,
        cleaning.to_double,
        valid | infinite | dict.fromkeys(["1d", "1.5f", "0x1p3", "1,5", "", "infx"]),
    )


@few_large_examples
@given(
    text_lists_from_pools(
        ["", " ", "\t", "\xa0"],
        ["", "", "+", "-"],
        ["", "0", "7", "2147483647", "9223372036854775807"],
        ["", "", ".", ".5", ".49", ".500001"],
        ["", "", "", "e1", "E-2", "e", "f"],
        ["", "", " ", "\r\n"],
    )
)
def test_to_bigint_matches_python_decimal(spark, texts):
    def parse_with_decimal(text: str) -> int | None:
        if not re.fullmatch(
            r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text, re.ASCII
        ):
            return None
        number = int(Decimal(text).to_integral_value(ROUND_HALF_UP))
        return number if -(2**63) <= number < 2**63 else None

    assert_function_results(
        spark, cleaning.to_bigint, {text: parse_with_decimal(text) for text in texts}
    )


def test_parses_dollar_amounts(spark):
    valid = {
        "2.5M": 2_500_000,
        ".25k": 250,
        "2.": 2,
        "0.5": 1,
        "0.00K": 0,
        "1.0005K": 1001,
        "3b": 3 * 10**9,
    }
    edge_cases = {
        "0.0000000004999999999999B": 0,
        "9223372036.854775807B": 2**63 - 1,
        "9223372036.854775808B": None,
    }
    invalid = [
        "K",
        ".",
        "5T",
        "-5K",
        "+5",
        "$1,500",
        "1.5 K",
        "1e3",
        "1.2.3",
        "5K\n",
        "5KK",
        "5\N{KELVIN SIGN}",
    ]
    assert_function_results(
        spark, money.dollars, valid | edge_cases | dict.fromkeys(invalid)
    )


def test_parses_event_timestamps(spark):
    valid = {
        "07-JUN-57 16:20:00": datetime(2057, 6, 7, 16, 20),
        "31-dec-68 23:59:59": datetime(2068, 12, 31, 23, 59, 59),
        "\xa0\t1-Jan-69 \t 0:1:2\n ": datetime(1969, 1, 1, 0, 1, 2),
        "29-FEB-0 00:00:00": datetime(2000, 2, 29),
        "10-MAR-24 02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    invalid = [
        "29-FEB-01 00:00:00",
        "01-ANF-01 00:00:00",
        "01-JAN-01 24:00:00",
        "01-JAN-01 00:00:60",
        "",
    ]
    invalid += [
        "01-JAN-01 00:00",
        "01-JAN-2001 00:00:00",
        "01-JAN-01 00:00:00 LST",
        "\t\xa001-JAN-01 00:00:00",
    ]
    assert_function_results(
        spark, timestamps.parse_event_time, valid | dict.fromkeys(invalid)
    )


def test_parses_fatality_timestamps(spark):
    valid = {
        "03/14/1962 09:05:00": datetime(1962, 3, 14, 9, 5),
        " 3/4/62  9:5:0": datetime(62, 3, 4, 9, 5),
    }
    invalid = ["14/03/1962 09:05:00", "03/14/1962", "03/14/19620 09:05:00"]
    assert_function_results(
        spark, timestamps.parse_fatality_time, valid | dict.fromkeys(invalid)
    )


def test_parse_fatality_time_preserves_year_zero(spark):
    def parse_and_cast_to_string(text):
        return timestamps.parse_fatality_time(text).cast("string")

    assert_function_results(
        spark,
        parse_and_cast_to_string,
        {
            "07/16/00 08:49:00": "0000-07-16 08:49:00",
            "2/29/0 0:0:0": "0000-02-29 00:00:00",
        },
    )


@few_large_examples
@given(
    text_lists_from_pools(
        ["", "", " ", "\xa0", "\t"],
        ["1-", "01-", "29-", "31-", "00-"],
        ["JAN-", "feb-", "Apr-", "DEC-", "APRIL-"],
        ["0", "00", "68", "69", "96", "1996"],
        [" ", " ", "  ", "\t", ""],
        ["0:0:0", "23:59:59", "02:30:00", "24:00:00", "12:60:00", "12:00:60", "12:00"],
        ["", "", " ", "\n", "x"],
    )
)
def test_parse_event_time_matches_duckdb(spark, texts):
    query = "SELECT text, try_strptime(trim(text), '%d-%b-%y %H:%M:%S') FROM unnest(?) AS given(text)"
    with duckdb.connect() as db:
        assert_function_results(
            spark,
            timestamps.parse_event_time,
            dict(db.execute(query, [texts]).fetchall()),
        )


def test_century_is_corrected_unless_yearmonth_confirms_it(spark):
    cases = [
        (2052, None, 1952),
        (2052, 195202, 1952),
        (2052, 205211, 2052),
        (2048, 194802, 2048),
    ]
    rows = [
        (datetime(parsed_year, 2, 29), yearmonth, datetime(expected_year, 2, 29))
        for parsed_year, yearmonth, expected_year in cases
    ]
    input_df = make_df(spark, rows, "moment timestamp_ntz, yearmonth int")
    assert_rows(
        input_df.select("*", timestamps.fix_century(col("moment"), col("yearmonth"))),
        rows,
    )


def test_parses_utc_offsets(spark):
    valid = {"CST-6": -6, "GST10": 10, "x+05": 5, "est": -5, "PST": -8}
    assert_function_results(
        spark,
        timestamps.utc_offset_hours,
        valid | dict.fromkeys(["CDT", "-6", "CST-100", "CST\n", "CſT"]),
    )


def test_series_drops_first_release_date(spark):
    cases = {
        "a_c20240110_b1_c20240111.gz": "a_b1_c20240111.gz",
        "a_c202401101": "a1",
        "a_c2024011": None,
    }
    assert_function_results(spark, file_names.series_of, cases)


def test_computes_great_circle_distances(spark):
    quarter_circle_km = math.pi * 6371 / 2
    rows = [
        (0.0, 0.0, 90.0, 5.0, quarter_circle_km),
        (0.0, 179.0, 0.0, -179.0, quarter_circle_km / 45),
        (0.0, 0.0, None, 0.0, None),
    ]
    rows.append((12.0, 0.0, -12.0, 180.0, 2 * quarter_circle_km))
    pairs_df = make_df(spark, rows, "a double, b double, c double, d double")
    assert_rows(pairs_df.select("*", geo.distance_km(*map(col, "abcd"))), rows)
