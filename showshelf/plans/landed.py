"""Parsing and profiling of landed files: rows of path, entity, anime_id, landed_at and content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showshelf.functions.times import SECONDS_PER_DAY, utc_date
from showshelf.operators.documents import ANY_OBJECT, with_document
from showshelf.schemas import ENTITIES, ENTITY_FIELDS, LIST_ENTITIES, to_ddl

# Retention period of the landing bucket.
RETENTION_DAYS = 90

# Maps the first four letters of each inferred Spark type to its JSON type.
_JSON_TYPES = {
    "VOID": "null",
    "BOOL": "boolean",
    "BIGI": "number",
    "DECI": "number",
    "DOUB": "number",
    "STRI": "string",
    "ARRA": "array",
    "OBJE": "object",
}


def get_document_schema(entity: str) -> str:
    """Return the DDL schema of an entity's document.

    The document's ID is only validated, never loaded, so it is a string to accept any value.
    """
    fields_ddl = to_ddl(ENTITY_FIELDS[entity])
    if entity in LIST_ENTITIES:
        fields_ddl = f"{entity} array<struct<{fields_ddl}>>"
    return f"struct<anime_id string, {fields_ddl}>"


def parse_files(
    files: DataFrame, entity: str, data_type: str | None = None
) -> DataFrame:
    """Parse an entity's files into a ``document`` column, which is null for malformed files."""
    entity_files = files.filter(f"entity = '{entity}'")
    return with_document(
        entity_files, "content", data_type or get_document_schema(entity)
    )


def parse_mixed_files(files: DataFrame) -> DataFrame:
    """Parse the files of all entities in one scan, adding ``is_sound`` and a column per entity.

    ``is_sound`` flags valid files. A valid file's document is in its entity's column; the other
    three are null.
    """
    for entity in ENTITIES:
        entity_content = F.expr(f"if(entity = '{entity}', content, NULL)")
        files = with_document(
            files, entity_content, get_document_schema(entity), entity
        )
    is_valid = " OR ".join(f"{entity} IS NOT NULL" for entity in ENTITIES)
    return files.withColumn("is_sound", F.expr(is_valid))


def select_entity(mixed_files: DataFrame, entity: str) -> DataFrame:
    """Filter ``parse_mixed_files`` output to one entity, using the ``parse_files`` schema."""
    entity_files = mixed_files.filter(f"entity = '{entity}'").withColumnRenamed(
        entity, "document"
    )
    return entity_files.drop("is_sound", *ENTITIES)


def to_raw_rows(parsed: DataFrame, entity: str) -> DataFrame:
    """Flatten valid files into raw table rows: one per file, or per element for list entities."""
    fields_expr = (
        f"inline(document.{entity})" if entity in LIST_ENTITIES else "document.*"
    )
    valid_files = parsed.filter("document IS NOT NULL")
    flattened = valid_files.selectExpr("anime_id AS _filed_under", fields_expr).drop(
        "anime_id"
    )
    return flattened.withColumnRenamed("_filed_under", "anime_id")


def with_parse_error(malformed: DataFrame) -> DataFrame:
    """Add ``fault``, classifying each parse failure as a ``syntax`` error or ``type`` mismatch."""
    reparsed = with_document(malformed, "content", ANY_OBJECT, "fault")
    return reparsed.withColumn("fault", F.expr("nvl2(fault, 'type', 'syntax')"))


def malformed_files(parsed: DataFrame) -> DataFrame:
    """Return the files that failed to parse, with their full content for inspection and repair."""
    return with_parse_error(parsed.filter("document IS NULL").drop("document"))


def clear_valid_content(parsed: DataFrame) -> DataFrame:
    """Set ``content`` to null for valid files, which halves their cached size."""
    return parsed.withColumn("content", F.expr("if(document IS NULL, content, NULL)"))


def refetch_backlog(
    tracked: DataFrame, files: DataFrame, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Return each tracked title and entity whose file is missing or expired.

    File age is measured against the latest ``landed_at`` across all files.
    """
    expected = tracked.select(
        F.explode(F.lit(list(ENTITIES))).alias("entity"), "anime_id"
    ).distinct()
    latest_landings = files.groupBy("entity", "anime_id").agg(
        F.expr("max(landed_at) AS landed_at")
    )
    as_of_micros = files.selectExpr("max(unix_micros(landed_at))").scalar()
    return (
        expected.join(latest_landings, ["entity", "anime_id"], "left")
        .withColumn("age", as_of_micros - F.unix_micros("landed_at"))
        .selectExpr(
            "entity",
            "anime_id",
            "if(landed_at IS NULL, 'missing', 'expired') AS reason",
            f"age div {SECONDS_PER_DAY * 1_000_000} AS age_days",
        )
        .filter(f"age_days IS NULL OR age_days >= {retention_days}")
    )


def json_type(value: Column | str) -> Column:
    """Return a ``variant``'s JSON type, using ``integer`` for numbers that fit in a ``bigint``."""
    type_names = {**_JSON_TYPES, "BIGI": "integer"}
    type_map = F.map_from_arrays(
        F.lit(list(type_names)), F.lit(list(type_names.values()))
    )
    return type_map[F.schema_of_variant(value).substr(1, 4)]


def _encode_field_types(json_object: Column, prefix: Column) -> Column:
    """Encode each JSON object member as a four-letter type code followed by its prefixed key."""

    def encode_member(member: Column) -> Column:
        return F.concat(
            F.schema_of_variant(member["value"]).substr(1, 4), prefix, member["key"]
        )

    return F.coalesce(F.transform(F.map_entries(json_object), encode_member), F.array())


def _encode_list_field_types(member: Column) -> Column:
    """Encode the field types of all objects in an array member; non-arrays yield an empty array."""
    objects = F.coalesce(
        member["value"].try_cast("array<map<string, variant>>"), F.array()
    )
    prefix = F.concat(member["key"], F.lit("."))
    return F.flatten(F.transform(objects, lambda obj: _encode_field_types(obj, prefix)))


def profile_fields(files: DataFrame) -> DataFrame:
    """Count values and files per entity, field and JSON type across valid documents.

    Fields are top-level keys plus the keys of objects in top-level arrays, written ``LIST.KEY``.
    Each file emits its field occurrences twice, in full to count values and deduplicated to count
    files, so only small partial aggregates are shuffled.
    """
    top_level_fields = _encode_field_types(F.col("document"), F.lit(""))
    nested_fields = F.flatten(
        F.transform(F.map_entries("document"), _encode_list_field_types)
    )
    type_map_args = ", ".join(
        f"'{type_code}', '{type_name}'" for type_code, type_name in _JSON_TYPES.items()
    )
    return (
        with_document(files, "content", "map<string, variant>")
        .filter("document IS NOT NULL")
        .select(
            "entity",
            F.explode(F.array(F.concat(top_level_fields, nested_fields))).alias("seen"),
        )
        .selectExpr(
            "entity",
            "stack(2, false, seen, true, array_distinct(seen)) AS (once, seen)",
        )
        .selectExpr("entity", "once", "explode(seen) AS sighting")
        .groupBy(
            "entity",
            F.expr("substr(sighting, 5) AS field"),
            F.expr(f"map({type_map_args})[left(sighting, 4)] AS json_type"),
        )
        .agg(
            F.expr("count_if(NOT once) AS value_count"),
            F.expr("count_if(once) AS file_count"),
        )
    )


def with_landed_month(files: DataFrame) -> DataFrame:
    """Add ``landed_month``, the first day of the UTC month in which a file landed."""
    return files.withColumn("landed_month", F.trunc(utc_date("landed_at"), "month"))


def compute_monthly_volumes(files: DataFrame) -> DataFrame:
    """Compute file count, bytes, malformed count and latest landing time per entity and month."""
    return (
        with_document(files, "content", ANY_OBJECT)
        .groupBy("entity", "landed_month")
        .agg(
            F.expr("count(*) AS file_count"),
            F.expr("sum(octet_length(content)) AS content_bytes"),
            F.expr("count_if(document IS NULL) AS malformed_files"),
            F.expr("max(landed_at) AS newest_landed_at"),
        )
    )
