"""Read and write the title list as UTF-8 CSV with the header ``anime_id,title,title_english``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from showshelf.schemas import INPUT_SCHEMAS

# Standard CSV: quotes are escaped by doubling, and backslashes and whitespace are preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_title_csv(
    titles: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Write the titles to a new folder, preserving row order within each partition."""
    output_df = titles.select(*partition_by, "anime_id", "title", "title_english")
    output_df.write.partitionBy(*partition_by).options(
        **_CSV_OPTIONS, quoteAll=True
    ).csv(folder)


def read_title_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a title list with multiline support, failing on a header mismatch or malformed row."""
    reader = spark.read.schema(INPUT_SCHEMAS["tracked_titles"]).options(**_CSV_OPTIONS)
    return reader.csv(str(path), multiLine=True, enforceSchema=False, mode="FAILFAST")
