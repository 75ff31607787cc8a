"""Test column expressions with ANSI mode on and off. The malformed values are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from hooplake.errors import InvalidRunDateError
from hooplake.functions.casts import (
    as_count,
    as_date,
    as_flag,
    as_number,
    positive_or_null,
)
from hooplake.functions.dates import (
    age_on,
    as_run_date,
    parse_run_date,
    get_season,
    week_start,
)
from hooplake.functions.keys import fingerprint, surrogate_key, wide_key
from hooplake.functions.measures import feet_and_inches, inches_to_cm, pounds_to_kg
from hooplake.operators.shapes import create_literal_df
from tests.awkward import COLLIDING_IDS
from tests.support import assert_same_rows, session_with

NAN, INFINITY = float("nan"), float("inf")
MALFORMED_RUN_DATES = [
    "",
    "2025-3-5",
    "20250305",
    " 2025-03-05",
    "2025-03-05\n",
    "2025-02-30",
    "２０２５-03-05",
]

# Case name -> (expression on a string column, {input: expected output}). Null input always returns null.
PARSER_CASES = {
    "number": (
        as_number,
        {
            "31.25": 31.25,
            " 7 ": 7.0,
            "7d": 7.0,
            "1e12": 1e12,
            "NaN": NAN,
            "": None,
            "31:25": None,
            "4,250": None,
        },
    ),
    "count": (
        as_count,
        {
            "12": 12,
            "12.0": 12,
            "12.7": 12,
            "-12.7": -12,
            "2147483647": 2**31 - 1,
            "1e12": None,
            "NaN": None,
        },
    ),
    "date": (
        as_date,
        {
            "2024-01-05 19:30:00": date(2024, 1, 5),
            "2024-1-5T23:30:00-08:00": date(2024, 1, 5),
            "2024": date(2024, 1, 1),
            "01/05/2024": None,
            "2023-02-29": None,
        },
    ),
    "flag": (
        as_flag,
        {
            "True": True,
            " yes ": True,
            "1": True,
            "N": False,
            "0": False,
            "1.0": None,
            "": None,
        },
    ),
    "positive": (
        lambda text: positive_or_null(as_number(text)),
        {"2": 2.0, "0": None, "NaN": None, "Infinity": None},
    ),
    "centimetres": (
        lambda text: inches_to_cm(as_number(text)),
        {"78": 198.12, "Infinity": INFINITY},
    ),
    "kilograms": (
        lambda text: pounds_to_kg(as_number(text)),
        {"225": 102.06, "0": 0.0},
    ),
    "feet": (
        lambda text: feet_and_inches(as_number(text)),
        {"72": "6,0", "78.5": "6,6", "-78.5": "-7,-6", "NaN": None, "Infinity": None},
    ),
    "season": (
        lambda text: get_season(as_date(text)),
        {"2024-07-31": 2023, "2024-08-01": 2024, "2025-01-01": 2024},
    ),
    "week": (
        lambda text: week_start(as_date(text)),
        {
            "2025-03-03": date(2025, 3, 3),
            "2025-03-09": date(2025, 3, 3),
            "2025-01-01": date(2024, 12, 30),
        },
    ),
    "age of a leap-day child": (
        lambda text: age_on(as_date(text), F.lit(date(2000, 2, 29))),
        {"2000-02-29": 0, "2021-02-28": 20, "2021-03-01": 21, "2024-02-29": 24},
    ),
    "run date": (
        as_run_date,
        {"2025-03-05": date(2025, 3, 5), **dict.fromkeys(MALFORMED_RUN_DATES)},
    ),
}


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "legacy"])
def session(request, spark):
    return session_with(
        spark,
        {
            "spark.sql.ansi.enabled": request.param,
            "spark.sql.session.timeZone": "Asia/Tokyo",
        },
    )


@pytest.mark.parametrize("name", PARSER_CASES)
def test_expression_parses_string_input(session, name):
    expression, cases = PARSER_CASES[name]
    expected = [*cases.items(), (None, None)]
    input_df = create_literal_df(
        session, [(text,) for text, _ in expected], "text string"
    )
    assert_same_rows(
        input_df.select("text", expression(F.col("text"))), expected, tolerance=0
    )


def compute_keys(spark, key_expr, pairs: list[tuple]) -> list[int]:
    return [
        value
        for (value,) in create_literal_df(spark, pairs, "a string, b string")
        .select(key_expr)
        .collect()
    ]


def test_surrogate_key_is_murmur3_hash_of_string(spark):
    single_keys = {"1610612737": 1896190640, "": 142593372, "é": 2119106806, None: 42}
    assert compute_keys(
        spark, surrogate_key("a"), [(text, None) for text in single_keys]
    ) == list(single_keys.values())
    composite_keys = {
        ("201939", "22300001"): 588092135,
        ("7", "12"): 1750026115,
        ("7", None): 42,
    }
    assert compute_keys(spark, surrogate_key("a", "b"), list(composite_keys)) == list(
        composite_keys.values()
    )


def test_numeric_id_is_hashed_as_string(spark):
    assert (
        spark.range(1610612737, 1610612738).select(surrogate_key("id")).first()[0]
        == 1896190640
    )


def test_wide_key_avoids_surrogate_key_collisions(spark):
    colliding = [(text, "") for text in COLLIDING_IDS]
    assert len(set(compute_keys(spark, surrogate_key("a"), colliding))) == 1
    pairs = [*colliding, ("1:2", "3"), ("1", "2:3"), ("7", None), ("", "7"), ("7", "")]
    assert len(set(compute_keys(spark, wide_key("a", "b"), pairs))) == len(pairs)


def test_wide_key_is_constant_when_any_id_is_null(spark):
    assert compute_keys(
        spark, wide_key("a", "b"), [("7", None), (None, "7"), (None, None)]
    ) == [42, 42, 42]


def test_fingerprint_depends_on_null_position(spark):
    original, swapped, repeated = compute_keys(
        spark, fingerprint("a", "b"), [("7", None), (None, "7"), ("7", None)]
    )
    assert original == repeated != swapped


@pytest.mark.parametrize(
    "value", [*MALFORMED_RUN_DATES, None, datetime(2025, 3, 5, 12)]
)
def test_rejects_malformed_run_dates(value):
    with pytest.raises(InvalidRunDateError):
        parse_run_date(value)
