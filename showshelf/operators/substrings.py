"""Multi-term substring search without a cross join."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showshelf.operators.joins import join_lookup

_ANCHOR_LENGTH = 3


def find_terms(
    df: DataFrame, columns: Sequence[str], terms: DataFrame, inline_limit: int = 256
) -> DataFrame:
    """Return one row per input row and distinct ``term`` found in any of its ``columns``.

    ``terms`` must have a ``term`` column of non-empty literal strings. Up to ``inline_limit`` terms
    are matched during the scan, with no shuffle. Above that, candidate matches come from joining
    each row's character n-grams to the term prefixes.
    """

    def contains_term(term: Column | str) -> Column:
        return reduce(operator.or_, (F.contains(column, term) for column in columns))

    distinct_terms = terms.select("term").distinct()
    collected_terms = sorted(
        row.term for row in distinct_terms.limit(inline_limit + 1).collect()
    )
    if len(collected_terms) <= inline_limit:
        matched_terms = F.filter(
            F.lit(collected_terms).cast("array<string>"), contains_term
        )
        return df.withColumn("term", F.explode(matched_terms))

    text = F.concat_ws(" ", *columns)
    ngrams = [
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), 1)
        for length in range(1, _ANCHOR_LENGTH + 1)
    ]
    row_ngrams = df.withColumn(
        "_anchor", F.explode(F.array_distinct(F.concat(*ngrams)))
    )
    term_prefixes = distinct_terms.selectExpr(
        "term", f"left(term, {_ANCHOR_LENGTH}) AS _anchor"
    )
    return (
        join_lookup(row_ngrams, term_prefixes, ["_anchor"], "inner")
        .filter(contains_term("term"))
        .drop("_anchor")
    )
