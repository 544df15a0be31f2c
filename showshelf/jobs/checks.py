"""Write data quality reports and optionally fail the run on failed checks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from showshelf.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)

_FAILURES_SQL = """sort_array(collect_list(if(passed, NULL,
    concat(table_name, '.', column_name, ' ', check_name, ': ', failing_rows))))"""


class DataQualityError(RuntimeError):
    """Raised in strict mode when a data quality check fails."""


def report_checks(
    warehouse: Warehouse,
    name: str,
    report_df: DataFrame,
    strict: bool = False,
    run: str | None = None,
) -> DataFrame:
    """Write ``report_df`` to table ``checks/NAME``, log its failures and return the stored report.

    Failed checks never drop rows. With ``strict``, they raise ``DataQualityError`` after the
    report is written.
    """
    table = warehouse.table(f"checks/{name}")
    commit = table.replace(report_df, tag=run, measures={"failures": _FAILURES_SQL})
    if failures := commit["failures"]:
        message = f"{len(failures)} of {commit['rows']} {name} checks failed: {'; '.join(failures)}"
        if strict:
            raise DataQualityError(message)
        _log.warning(message)
    else:
        _log.info("all %d %s checks passed", commit["rows"], name)
    return table.rows_of(commit)
