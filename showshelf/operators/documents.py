"""Strict parsing of JSON string columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A schema that matches any JSON object, for callers that only need to validate the input.
ANY_OBJECT = "struct<_any string>"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}


def with_document(
    rows: DataFrame, text: Column | str, data_type: str, name: str = "document"
) -> DataFrame:
    """Parse ``text`` as a single JSON object of ``data_type`` into column ``name``.

    Truncated input, trailing content or a type mismatch in a declared field yields null, never a
    partially populated struct. A ``variant`` field is SQL null only if its key is missing, which
    distinguishes a missing key from a JSON null.

    ``from_json`` ignores anything after the first value, so the text is wrapped in a one-element
    array inside an object that must have exactly two sentinel keys. The keys are derived from the
    text's hash, so the input cannot close the array and forge them. Passing the result through a
    generator stops the optimizer from duplicating the parse in every downstream filter.
    """
    start_key, end_key = (
        F.concat(F.lit(prefix), F.hex(F.xxhash64(text))) for prefix in "<>"
    )
    parts = (F.lit('{"lists":{"'), start_key, F.lit('":['), text, F.lit('],"'), end_key)
    envelope = F.from_json(
        F.concat(*parts, F.lit('":[]}}')),
        f"lists map<string, array<{data_type}>>, rejected string",
        _STRICT_JSON,
    )
    lists = F.col("_envelope.lists")
    items = F.get(F.map_values(lists), 0)
    is_valid = F.col("_envelope.rejected").isNull() & (
        F.map_keys(lists) == F.array(start_key, end_key)
    )
    return (
        rows.withColumn("_envelope", F.explode(F.array(envelope)))
        .withColumn(name, F.when(is_valid & (F.size(items) == 1), F.get(items, 0)))
        .drop("_envelope")
    )
