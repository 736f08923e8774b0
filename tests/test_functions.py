"""Test row-level expressions for missing values, dates, amounts, recodes and scores."""

import datetime as dt
import itertools
import math

import pytest

from claimrisk.functions import recodes, scores, values
from claimrisk.functions.sql import (
    aggregate,
    with_columns,
    literal,
    project,
    create_small_dataframe,
)
from tests.helpers import evaluate_expression


def test_only_exact_missing_markers_become_null(spark):
    non_markers = ["na", "Null", " ", "NA ", "0", "#N/A N/A N/A"]
    actual = evaluate_expression(
        spark,
        values.null_if_missing("x"),
        [*values.MISSING_MARKERS, None, *non_markers],
    )
    assert actual == [None] * 20 + non_markers
    assert evaluate_expression(
        spark, values.null_if_missing("x", "double"), [math.nan, 0.0], "double"
    ) == [None, 0.0]


def test_parse_iso_date_enforces_format_and_range(spark):
    valid = ["2024-02-29", "1678-01-01", "2261-12-31"]
    invalid = [
        "2023-02-29",
        "2023-3-5",
        "2023-03",
        "2023-03-15 ",
        "2023-03-15\n",
        "2023-03-1T",
        "1677-12-31",
        None,
    ]
    actual = evaluate_expression(spark, values.parse_iso_date("x"), valid + invalid)
    assert actual == [*map(dt.date.fromisoformat, valid), *[None] * len(invalid)]


def test_parse_iso_date_rejects_one_or_two_invalid_characters(spark):
    date_strings = []
    for i, j in itertools.combinations(range(10), 2):
        for a, b in itertools.product("019-+T \t\n\0/.é", repeat=2):
            characters = list("2011-11-11")
            characters[i], characters[j] = a, b
            date_strings.append("".join(characters))
    days = (dt.date(1678, 1, 1) + dt.timedelta(offset) for offset in range(213_301))
    valid_dates = {day.isoformat(): day for day in days}
    assert max(valid_dates) == values.MAX_DATE
    assert evaluate_expression(spark, values.parse_iso_date("x"), date_strings) == [
        valid_dates.get(text) for text in date_strings
    ]


def test_days_between_parses_strictly_and_rounds_down_regardless_of_time_zone(
    spark, settings
):
    settings({"spark.sql.session.timeZone": "America/New_York"})
    expected_days = {
        "03/12/2023": -1,
        "20230313": 0,
        "2023-03-13 02:30:00": 1,
        "2023-03-13 02:29:59": 0,
    }
    invalid = [
        "3/12/2023",
        "03/12/+02023",
        " 20230313",
        "20230230",
        "99991231",
        "2023-03-13 24:00:00",
        "2023-03-13 23:59:60",
    ]
    duration_expr = values.days_between(
        "'2023-03-12 02:30:00'", "x", ["MM/dd/yyyy", "yyyyMMdd", "yyyy-MM-dd HH:mm:ss"]
    )
    assert evaluate_expression(spark, duration_expr, [*expected_days, *invalid]) == [
        *expected_days.values(),
        *[None] * len(invalid),
    ]


def test_days_between_preserves_negative_durations(spark):
    end_dates = ["2023-03-01", "2023-02-27", "2023-02-20", "junk"]
    assert evaluate_expression(
        spark, values.days_between("'2023-02-27'", "x"), end_dates
    ) == [2, 0, -7, None]


def test_parse_amount_accepts_only_plain_decimals(spark):
    amount_strings = [
        "007",
        "-1.50",
        "1,250",
        "1e3",
        "+1",
        ".5",
        "5.",
        " 5",
        "5\n",
        "pending",
    ]
    assert evaluate_expression(spark, values.parse_amount("x"), amount_strings) == [
        7.0,
        -1.5,
        *[None] * 8,
    ]


def test_doubles_round_trip_through_plain_decimal_format(spark):
    numbers = [
        0.0,
        0.1,
        1 / 3,
        -1e7,
        1e22,
        1.7976931348623157e308,
        5e-324,
        1.2345678912345e-9,
        123456789.123456,
        None,
    ]
    assert (
        evaluate_expression(
            spark,
            values.parse_amount(values.format_plain_decimal("x")),
            numbers,
            "double",
        )
        == numbers
    )


@pytest.mark.parametrize(
    ("bits", "count", "span"), [(19, 8 * 10**12, 213_300), (32, 9 * 10**18, 2**31 - 1)]
)
def test_mode_is_exact_for_large_counts(spark, bits, count, span):
    histogram = [
        *(("tie", value, count) for value in (span, span - 1, None)),
        *(
            ("lead", value, count + extra_count)
            for value, extra_count in ((-span, 0), (span, 1), (None, 5))
        ),
    ]
    df = create_small_dataframe(
        spark, histogram, "kind string, value int, copies bigint"
    )
    modes_df = aggregate(
        df, ["kind"], mode=values.most_frequent("value", "copies", bits)
    )
    assert dict(modes_df.collect()) == {"tie": span - 1, "lead": span}


def test_unknown_labels_are_null_in_known_label_and_zero_in_fraud_label(spark):
    labels = ["Yes", "No", "yes", "No ", None]
    assert evaluate_expression(spark, recodes.known_label("x"), labels) == [
        1,
        0,
        None,
        None,
        None,
    ]
    assert evaluate_expression(spark, recodes.fraud_label("x"), labels) == [
        1,
        0,
        0,
        0,
        0,
    ]


def test_unknown_disease_codes_pass_through_only_in_lenient_mode(spark):
    assert evaluate_expression(
        spark, recodes.condition_flag("x", strict=True), [1, 2, 9, None], "int"
    ) == [0, 1, None, None]
    assert evaluate_expression(
        spark, recodes.condition_flag("x", strict=False), [1, 2, 9, None], "int"
    ) == [0, 1, 9, None]
    renal_codes = ["0", "Y", "1", "007", "y", "1234567890"]
    assert evaluate_expression(
        spark, recodes.renal_flag("x", strict=True), renal_codes
    ) == [0, 1, None, None, None, None]
    assert evaluate_expression(
        spark, recodes.renal_flag("x", strict=False), renal_codes
    ) == [0, 1, 1, 7, None, None]


def test_argmax_abs_handles_negatives_and_returns_first_index_on_ties(spark):
    arrays = [[1.0, -3.0, 2.0], [0.0, 2.0, -2.0], [0.0, 0.0, 0.0]]
    assert evaluate_expression(
        spark, scores.argmax_abs("x"), arrays, "array<double>"
    ) == [2, 2, 1]


def test_escapes_special_characters_in_identifiers_and_literals(spark):
    col_name, text = "a.b `c`", "it's a \\ and a \n"
    df = with_columns(spark.range(1), **{col_name: literal(text)})
    assert aggregate(
        project(df, col_name), [col_name], rows="count(*)"
    ).first().asDict() == {col_name: text, "rows": 1}
