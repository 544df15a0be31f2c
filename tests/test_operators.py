"""Tests comparing the generic operators with simple reference implementations."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from showshelf.operators import checks, ranking
from showshelf.operators.documents import with_document
from showshelf.operators.joins import join_lookup
from showshelf.operators.substrings import find_terms
from showshelf.runtime import create_small_dataframe
from tests.comparison import (
    assert_same_rows,
    max_partition_rows,
    get_physical_plan,
    values,
)


@pytest.fixture
def skewed(spark, as_if_large):
    """Build a skewed DataFrame with half its rows in one team, plus null keys, null values and many ties."""
    return spark.range(6000, numPartitions=5).selectExpr(
        "id",
        "if(id % 2 = 0, 0, nullif(id % 37, 1)) AS team",
        "nullif(pmod(hash(id), 9), 3) AS value",
    )


@pytest.mark.parametrize("group", [["team"], []])
def test_number_rows_matches_window_row_number(skewed, group):
    order_by = [F.desc_nulls_last("value"), "id"]
    position = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    expected_df = skewed.withColumn("position", position)
    assert_same_rows(ranking.number_rows(skewed, group, order_by), expected_df)


def test_number_rows_distributes_duplicates_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(8000, numPartitions=16).selectExpr(
        "1 AS team", "1 AS value"
    )
    numbered_df = ranking.number_rows(duplicates_df, ["team"], ["value"])
    assert values(numbered_df, "position") == [
        (position,) for position in range(1, 8001)
    ]
    assert max_partition_rows(numbered_df) < 8000


def test_number_rows_handles_partitions_that_use_every_salt(spark):
    df = spark.range(400_000).selectExpr("id", "id >= 7 AS team")
    numbered_df = ranking.number_rows(df, ["team"], ["id"])
    offsets_df = numbered_df.groupBy("team", F.expr("position - id AS offset")).count()
    assert values(offsets_df) == [(False, 1, 7), (True, -6, 399_993)]


def test_rank_descending_matches_window_rank(skewed):
    rank = F.rank().over(Window.partitionBy("team").orderBy(F.desc("value")))
    expected_df = skewed.withColumn("rank", rank)
    assert_same_rows(
        ranking.rank_descending(skewed, ["team"], "value", "rank"), expected_df
    )


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_matches_window_row_number_filter(skewed, k):
    position = F.row_number().over(Window.partitionBy("team").orderBy("value", "id"))
    expected_df = skewed.withColumn("position", position).filter(F.col("position") <= k)
    assert_same_rows(ranking.top_k(skewed, ["team"], ["value", "id"], k), expected_df)


def test_top_k_applies_group_limit_before_shuffle(skewed):
    assert "3, Partial" in get_physical_plan(ranking.top_k(skewed, ["team"], ["id"], 3))


def test_exclusive_prefix_sum_matches_window_sum(skewed):
    preceding_window = (
        Window.partitionBy("team")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.withColumn(
        "before", F.zeroifnull(F.sum("value").over(preceding_window))
    )
    actual_df = ranking.add_exclusive_prefix_sum(
        skewed, ["team"], "id", "value", "before", block=100
    )
    assert_same_rows(actual_df, expected_df)


def test_join_lookup_matches_null_keys(skewed):
    counts_df = skewed.groupBy("team").count()
    expected_df = skewed.withColumn(
        "count", F.count("*").over(Window.partitionBy("team"))
    )
    assert_same_rows(join_lookup(skewed, counts_df, ["team"]), expected_df)


def test_join_lookup_allows_skew_join_with_aggregated_lookup(spark, as_if_skewed):
    df = spark.range(40_000, numPartitions=8).selectExpr(
        "id", "if(id % 50 = 0, id, 0) AS team"
    )
    joined_df = join_lookup(df, df.groupBy("team").count(), ["team"])
    assert joined_df.toArrow().num_rows == 40_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_with_document_parses_fully_or_returns_null(spark):
    # The invalid documents are synthetic test data.
    invalid_docs = [
        *(
            None,
            "",
            "null",
            "12",
            '[{"a": 1}]',
            "<html>",
            "{'a': 1}",
            '{"a": NaN}',
            '{"a": "x"}',
        ),
        *(
            '{"a": 1',
            '{"a": 1, "b": [',
            '{"a": 1} x',
            '{"a": 1}{"a": 2}',
            '{"a": 1},{"a": 2}',
        ),
    ]
    valid_docs = {
        '{"a": 1}': (1.0,),
        ' {\n "b": [{}],\n "a": 2.5}\n': (2.5,),
        "{}": (None,),
    }
    texts_df = create_small_dataframe(
        spark, [(text,) for text in (*invalid_docs, *valid_docs)], "text string"
    )
    parsed = dict(with_document(texts_df, "text", "struct<a double>").collect())
    assert parsed == {**dict.fromkeys(invalid_docs), **valid_docs}


@pytest.mark.parametrize("inline_limit", [256, 0])
def test_find_terms_matches_brute_force(spark, inline_limit):
    texts = [
        ("lantern", None),
        ("a.b", "100%"),
        ("an", "t"),
        ("😀x\ny", "lan"),
        (None, None),
    ]
    terms = [
        "a",
        "an",
        "an",
        "ant",
        "lantern",
        "lanterns",
        ".",
        "%",
        "_",
        "n t",
        "😀",
        "x\ny",
    ]
    matches_df = find_terms(
        create_small_dataframe(spark, texts, "first string, second string"),
        ["first", "second"],
        create_small_dataframe(spark, [(term,) for term in terms], "term string"),
        inline_limit,
    )
    expected = [
        (*row, term)
        for row in texts
        for term in set(terms)
        if any(term in (x or "") for x in row)
    ]
    assert sorted(values(matches_df), key=repr) == sorted(expected, key=repr)


def test_checks_count_violations(spark):
    rows = [(1, "a"), (1, "a"), (1, "it's"), (0, "b"), (-1, None), (None, "a")]
    df = create_small_dataframe(spark, rows, "n int, s string")
    suite = [
        *checks.not_null("n"),
        *checks.unique("n"),
        *checks.unique_together("n", "s"),
        *checks.positive("n"),
        *checks.non_negative("n"),
        *checks.accepted_values("s", ["a", "b", "it's"]),
    ]
    assert values(checks.run_checks(df, {"things": suite})) == [
        ("things", "n", "non_negative", 1, False),
        ("things", "n", "not_null", 1, False),
        ("things", "n", "positive", 2, False),
        ("things", "n", "unique", 2, False),
        ("things", "n, s", "unique", 1, False),
        ("things", "s", "accepted_values", 0, True),
    ]
