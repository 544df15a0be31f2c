"""Tests for column expressions against hand-computed results."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from showshelf.functions import display, numbers, text, times, titles
from showshelf.runtime import create_small_dataframe


def evaluate_expression(spark, expression, inputs, data_type="string"):
    """Evaluate the expression on a ``value`` column of inputs and map each input to its result."""
    df = create_small_dataframe(
        spark, [(value,) for value in inputs], f"value {data_type}"
    )
    return dict(zip(inputs, (row[0] for row in df.select(expression).collect())))


def test_series_key(spark):
    cases = {
        "Paper Lantern Season 2": "paper lantern",
        "Paper Lantern: The Final Season": "paper lantern",
        "The Foo 2nd Season": "foo",
        "FOO 2!": "foo",
        "Foo'": "foo",
        "Foo2": "foo2",
        "Foo 1 2": "foo 1",
        "Foo　2 ": "foo",
        "Foo the Bar": "foo  bar",
        "Theatre Party": "theatre party",
        "éthe foo": "éthe foo",
        "K-On!": "k",
        "Foo – Bar": "foo",
        ": Foo": "",
        "ぜんぶ": "",
        None: "",
    }
    assert evaluate_expression(spark, titles.series_key("value"), cases) == cases


def test_compact_count_rounds_half_to_even(spark):
    cases = {
        None: None,
        -2000: "-2000",
        999: "999",
        1000: "1K",
        1500: "2K",
        2500: "2K",
        999_999: "1000K",
        1_000_000: "1.0M",
        1_250_000: "1.2M",
        1_350_000: "1.4M",
        12_960_000: "13.0M",
    }
    assert (
        evaluate_expression(
            spark, display.format_compact_count("value"), cases, "bigint"
        )
        == cases
    )


def test_format_person_name(spark):
    cases = {
        "Last, First": "First Last",
        "A, B, C": "B, C A",
        "A,B": "A,B",
        "": "",
        None: None,
    }
    assert (
        evaluate_expression(spark, display.format_person_name("value"), cases) == cases
    )


def test_synopsis_html(spark):
    cases = {
        "One\n\ntwo <b>\n\n[Written by Staff Rewrite]": "One<br><br>two <b>",
        "a [Written by X Rewrite] b": "ab",
        "a [Written by Two Words Rewrite]": "a [Written by Two Words Rewrite]",
        " ": "",
        "": None,
        None: None,
    }
    assert evaluate_expression(spark, display.synopsis_html("value"), cases) == cases


def test_long_texts_are_processed_in_linear_time_without_truncation(spark):
    whitespace = " " * 300_000
    kana = "あ🎐" * 150_000
    synopses = {
        f"first{whitespace}last [Written by Staff Rewrite]": f"first{whitespace}last"
    }
    assert (
        evaluate_expression(spark, display.synopsis_html("value"), synopses) == synopses
    )
    names = {f"a{whitespace}b 2{kana}": f"a{whitespace}b", f"{kana}a": f"{kana}a"}
    assert evaluate_expression(spark, titles.series_key("value"), names) == names


def test_strip_and_terms_are_unicode_aware(spark):
    padded = "　\t Ünï_猫 x2 "
    assert evaluate_expression(spark, text.strip("value"), [padded]) == {
        padded: "Ünï_猫 x2"
    }
    assert evaluate_expression(spark, text.terms("value"), [padded]) == {
        padded: ["ünï", "猫", "x2"]
    }


def test_parse_timestamp_requires_iso_format_with_numeric_offset(spark):
    def to_epoch_seconds(*parts):
        return int(datetime(*parts, tzinfo=UTC).timestamp())

    cases = {
        "2010-01-01T00:30:00+09:00": to_epoch_seconds(2009, 12, 31, 15, 30),
        "2012-02-29T23:00:00-03:30": to_epoch_seconds(2012, 3, 1, 2, 30),
        "2013-02-29T00:00:00+00:00": None,
        "2013-04-07T25:00:00+00:00": None,
        "2013-04-07T00:30:00Z": None,
        "2013-04-07T00:30:00": None,
        "2013-04-07": None,
        None: None,
    }
    assert (
        evaluate_expression(
            spark, F.unix_seconds(times.parse_timestamp("value")), cases
        )
        == cases
    )


def test_utc_date_ignores_session_timezone(spark):
    date_expr = times.utc_date(F.timestamp_seconds("value")).cast("string")
    cases = {-1: "1969-12-31", 0: "1970-01-01", 86_399: "1970-01-01"}
    assert evaluate_expression(spark, date_expr, cases, "bigint") == cases


@pytest.mark.parametrize(
    ("scores", "mean"),
    [
        ([7.0, 7.01], 7.01),
        ([1.0, 1.01], 1.01),
        ([-1.0, -1.01], -1.01),
        ([0.0, None], 0.0),
        ([], None),
    ],
)
def test_rounded_mean_rounds_half_away_from_zero(spark, scores, mean):
    df = create_small_dataframe(spark, [(score,) for score in scores], "score double")
    assert df.select(numbers.rounded_mean("score", 2)).first()[0] == mean
