"""Parse API request logs, which can contain retried, duplicate and missing pages.

A page's *reply* is its first response with status 200. A page is *full* if its reply is a JSON
object with a non-empty ``data`` list. Pagination stops at the first page that is not full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showshelf.functions.times import utc_hour_start
from showshelf.operators.documents import with_document
from showshelf.operators.joins import join_lookup
from showshelf.runtime import materialize

REQUEST_KEY = ("entity", "anime_id", "page")
SUCCESS_CONDITION = "http_status = 200"
EPISODE_ENTRY_SCHEMA = "struct<id bigint, title string, score double, filler boolean>"

# Maps each response outcome to its SQL condition on the HTTP status.
_OUTCOME_CONDITIONS = {
    "succeeded": SUCCESS_CONDITION,
    "rate_limited": "http_status = 429",
    "not_found": "http_status IN (400, 404)",
    "timeouts": "http_status IS NULL",
    "other_errors": "http_status NOT IN (200, 429, 400, 404)",
}


def compute_hourly_health(distinct_responses: DataFrame) -> DataFrame:
    """Count total responses, responses by outcome and retries per UTC hour and entity."""
    return distinct_responses.groupBy(
        utc_hour_start("fetched_at").alias("hour_start"), "entity"
    ).agg(
        F.expr("count(*) AS responses"),
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in _OUTCOME_CONDITIONS.items()
        ),
        F.expr("count_if(attempt > 1) AS retries"),
    )


def find_failed_requests(responses: DataFrame) -> DataFrame:
    """Return requests that never received status 200, with their attempt count and last status.

    A request is retryable unless its last response reported the title as not found.
    """
    last_attempt = "max(struct(response_id, http_status, fetched_at))"
    return (
        responses.select(*REQUEST_KEY, "response_id", "http_status", "fetched_at")
        .distinct()
        .groupBy(*REQUEST_KEY)
        .agg(
            F.expr(f"count_if({SUCCESS_CONDITION}) AS answers"),
            F.expr("count(*) AS tries"),
            F.expr(f"{last_attempt}.http_status AS http_status"),
            F.expr(f"{last_attempt}.fetched_at AS last_tried_at"),
        )
        .filter("answers = 0")
        .selectExpr(
            *REQUEST_KEY,
            "tries",
            "http_status AS last_status",
            "last_tried_at",
            f"({_OUTCOME_CONDITIONS['not_found']}) IS NOT TRUE AS worth_retrying",
        )
    )


def get_page_outcomes(
    responses: DataFrame, key_col: str, entry_schema: str, keep: str
) -> DataFrame:
    """Return one row per ``key_col`` and requested page, with its ``state`` and ``entries``.

    The state is ``full``, ``end`` (an empty list), ``bad_body`` or ``no_reply``. ``keep`` is a SQL
    expression that extracts ``entries`` from the reply's parsed ``document``. It is applied before
    the aggregation to avoid shuffling whole response bodies.
    """
    attempts = responses.selectExpr(
        key_col,
        "page",
        f"if({SUCCESS_CONDITION}, response_id, NULL) AS reply_id",
        "body",
    )
    state_expr = """CASE WHEN document.data IS NULL THEN 'bad_body'
                    WHEN size(document.data) = 0 THEN 'end' ELSE 'full' END"""
    return (
        with_document(attempts, "body", f"struct<data array<{entry_schema}>>")
        .withColumn("got", F.expr(f"struct({state_expr} AS state, {keep} AS entries)"))
        .groupBy(key_col, "page")
        .agg(F.expr("min_by(got, reply_id) AS reply"))
        .selectExpr(
            key_col,
            "page",
            "coalesce(reply.state, 'no_reply') AS state",
            "reply.entries",
        )
    )


def find_stop_pages(full_pages: DataFrame) -> DataFrame:
    """Return ``stop_page``, the first page that is not full, for each title with a full page.

    The stop page is either page 1 or directly follows a full page, so two aggregations find it
    without any task scanning a title's pages sequentially.
    """
    page_flags = full_pages.selectExpr(
        "anime_id",
        "stack(3, bigint(page), true, page + 1L, false, 1L, false) AS (page, is_full)",
    )
    return (
        page_flags.groupBy("anime_id", "page")
        .agg(F.expr("bool_or(is_full) AS is_full"))
        .filter("NOT is_full AND page >= 1")
        .groupBy("anime_id")
        .agg(F.expr("min(page) AS stop_page"))
    )


def audit_episode_pagination(responses: DataFrame) -> DataFrame:
    """Report each title's pages and episodes read, stop reason and full pages after the stop."""
    pages = materialize(
        get_page_outcomes(
            responses.filter("entity = 'episodes'"),
            "anime_id",
            EPISODE_ENTRY_SCHEMA,
            keep="array_size(document.data)",
        )
    )
    stop_pages = find_stop_pages(pages.filter("state = 'full'"))
    reason_expr = "coalesce(max(if(page = stop_page, state, NULL)), 'not_requested')"
    return (
        join_lookup(pages, stop_pages, ["anime_id"])
        .fillna({"stop_page": 1})
        .groupBy("anime_id")
        .agg(
            F.expr("max(stop_page) - 1 AS pages_read"),
            F.expr(
                "sum(if(page >= 1 AND page < stop_page, entries, 0)) AS episodes_read"
            ),
            F.expr(f"{reason_expr} AS stop_reason"),
            F.expr(f"{reason_expr} = 'end' AS is_complete"),
            F.expr("count_if(state = 'full' AND page > stop_page) AS stranded_pages"),
        )
    )
