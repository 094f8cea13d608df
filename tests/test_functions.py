"""Tests for column functions on fixed cases and against Python references on random inputs."""

import csv
import io
import json
import random
import re
import sys
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakemart.functions import dates, formats, measures, numbers, text
from tests.support import (
    evaluate_column_function,
    make_df,
    collect_sorted_rows,
    settings,
)


def generate_random_strings(
    tokens, count: int = 3000, max_tokens: int = 8
) -> list[str]:
    rng = random.Random(7)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


def assert_function_results(
    spark, function, cases: dict, sql_type: str = "string"
) -> None:
    assert (
        dict(
            zip(cases, evaluate_column_function(spark, function, list(cases), sql_type))
        )
        == cases
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_mode(request, spark):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def test_title_case_matches_python_reference(spark):
    values = generate_random_strings("aZbY1 |-'&.\t\n\xa0éÑжЖ楓😀$\\")
    expected = [
        re.sub(r"[^\W_]+", lambda match: match[0].capitalize(), value)
        for value in values
    ]
    assert evaluate_column_function(spark, text.title_case, [*values, None]) == [
        *expected,
        None,
    ]
    assert_function_results(spark, text.title_case, {"ǆem": "Ǆem", "aǅ": "Aǆ"})


def test_whitespace_characters_match_regex_class(spark):
    candidates = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    regex_matches = evaluate_column_function(
        spark, lambda value: value.rlike(text.WHITE_SPACE_CLASS), candidates
    )
    assert regex_matches == [character in text.WHITE_SPACE for character in candidates]
    assert_function_results(
        spark, text.strip, {f"{text.WHITE_SPACE}a b{text.WHITE_SPACE}": "a b"}
    )


def test_parses_amounts(any_mode):
    cases = {
        "$1,204.50": Decimal("1204.50"),
        "-5": Decimal(5),
        "5.": Decimal(5),
        ".995": Decimal(1),
        "0.004" + "9" * 200: Decimal(0),
        "0" * 200 + "7": Decimal(7),
        "9999999999.99": Decimal("9999999999.99"),
        **dict.fromkeys(["9999999999.995", "1.2.3", ".", "n/a", "", None]),
    }
    assert_function_results(any_mode, numbers.read_amount, cases)


def test_parses_counts(any_mode):
    cases = {
        "2 pcs": 2,
        "2.0": 20,
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "٣": None,
    }
    assert_function_results(any_mode, numbers.read_count, cases)


def test_parses_only_valid_iso_dates(any_mode):
    invalid_values = [
        "2023-02-29",
        "2024-1-01",
        " 2024-01-01",
        "2024-01-01\n",
        "0000-01-01",
        "20x4-01-01",
    ]
    assert_function_results(
        any_mode,
        dates.read_date,
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_values)},
    )


def test_batch_time_is_not_shifted_in_session_time_zone_dst_gap(any_mode):
    invalid_values = [
        "manual-07",
        "20240230T000000Z",
        "20240101T240000Z",
        "20240101T000060Z",
        "2024",
    ]
    cases = {
        "20240310T023000Z": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(invalid_values),
    }
    assert_function_results(any_mode, dates.batch_time, cases)


def test_fiscal_year_starts_in_february(spark):
    input_dates = [date(2024, month, 28) for month in range(1, 13)]
    assert (
        evaluate_column_function(spark, dates.fiscal_year, input_dates, "date")
        == [2023] + [2024] * 11
    )
    quarters = evaluate_column_function(
        spark, dates.fiscal_quarter, input_dates, "date"
    )
    assert quarters == [4, 1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4]


def test_profit_margin_is_exact_near_rounding_boundary(any_mode):
    sales_df = make_df(
        any_mode,
        "id int, profit decimal(24,2), amount decimal(12,2)",
        (1, "0.01", "200.00"),
        (2, "-0.01", "200.00"),
        (3, "499999.99", "9999999800.01"),
        (4, "1.00", "0"),
    )
    margins_df = sales_df.select(
        "id", measures.profit_margin(F.col("profit"), F.col("amount"))
    )
    assert [row[1] for row in collect_sorted_rows(margins_df)] == [
        Decimal("0.0001"),
        Decimal("-0.0001"),
        0,
        None,
    ]


def _try_parse_json(document: str):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return True, json.loads(document, parse_constant=reject_constant)
    except ValueError:
        return False, None


def test_is_json_matches_strict_parser(spark):
    tokens = [
        *'{}[],:" \n1-.',
        '"a"',
        "true",
        "null",
        "NaN",
        "'a'",
        "01",
        '"a":',
        "\\",
        "//",
    ]
    values = generate_random_strings(tokens, 6000, 5) + [
        '1],"closed":true}',
        '1},"closed":true}',
        '"\\x"',
    ]
    assert evaluate_column_function(spark, formats.is_json, values) == [
        _try_parse_json(value)[0] for value in values
    ]
    assert evaluate_column_function(spark, formats.is_json, [None]) == [False]


def test_get_json_string_field_extracts_only_top_level_strings(spark):
    cases = {
        '{"sql": "a\\u0062"}': "ab",
        '{"sql": "first", "sql": "last"}': "last",
        '{"x": {"k": 1, "k": 2}, "sql": "a"}': "a",
        **dict.fromkeys(
            ['{"sql": ["a"]}', '{"sql": 1}', '[{"sql": "a"}]', '{"SQL": "a"}', '"a"']
        ),
    }
    assert_function_results(
        spark, lambda document: formats.get_json_string_field(document, "sql"), cases
    )


def test_csv_records_round_trip(spark):
    values = generate_random_strings('a ,"\n\\#é', 300)
    records = evaluate_column_function(
        spark, lambda value: formats.to_csv_record(value, F.lit(None), value), values
    )
    assert list(csv.reader(io.StringIO("\n".join(records)))) == [
        [v, "", v] for v in values
    ]
