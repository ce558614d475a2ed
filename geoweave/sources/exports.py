"""Parse raw monthly CSV export lines into typed message rows.

The export files are stored as lines ``(file_name, line_no, line)``. A CSV
record may span several lines when a quoted field holds a line break, so
records are rebuilt first, in many tasks per file.

Each record is split into fields with one regular expression and is valid
only when the fields re-joined give back the record exactly, there are six
of them, both ids are 64-bit integers and the timestamp has one of the two
export formats. Everything else is returned separately for quarantine with
its file, first line number and raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.sources.csv_records import FIELD, QUOTED, csv_records

#: Lines of a file that one task orders.
BLOCK_LINES = 20_000

HEADER = "message_id,user_id,created_at,lang,message,user_location"
FIELDS = ("message_id", "user_id", "created_at", "lang", "message", "user_location")

_INTEGER = r"^-?[0-9]{1,19}$"
_SPACE_STAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_ISO_STAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"


def export_records(lines: DataFrame, header: str = HEADER) -> DataFrame:
    """Rebuild CSV records from lines: ``(file_name, line_no, text)`` with ``line_no`` the first line.

    Blank lines and header lines outside quotes are skipped.
    """
    return csv_records(lines, F.floor(F.col("line_no") / BLOCK_LINES), header)


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"')
    inner, rest = (F.regexp_extract(field, rf'(?s)^"({QUOTED})"(.*)$', i) for i in (1, 2))
    return F.when(quoted, F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)).when(field == "", F.lit(None).cast("string")).otherwise(field)


def _as_long(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def _timestamp(text: Column) -> Column:
    normal = F.regexp_replace(F.regexp_replace(text, "T", " "), "Z$", "")
    return F.when(
        text.rlike(_SPACE_STAMP) | text.rlike(_ISO_STAMP),
        F.try_to_timestamp(F.concat(normal, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")),
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Split and type each record; adds ``problem`` (null for valid records) and the typed fields."""
    fields = F.regexp_extract_all(F.col("text"), F.lit(FIELD), 1)
    split = records.withColumn("_gw_fields", fields)
    values = {name: _unquote(F.get(F.col("_gw_fields"), i)) for i, name in enumerate(FIELDS)}
    typed = split.withColumns({f"_gw_{k}": v for k, v in values.items()})
    typed = typed.withColumns(
        {
            "message_id": _as_long(F.col("_gw_message_id")),
            "user_id": _as_long(F.col("_gw_user_id")),
            "created_at": _timestamp(F.col("_gw_created_at")),
        }
    )
    problem = (
        F.when(F.array_join(F.col("_gw_fields"), ",") != F.col("text"), F.lit("malformed"))
        .when(F.size("_gw_fields") != len(FIELDS), F.lit("field_count"))
        .when(F.col("message_id").isNull(), F.lit("message_id"))
        .when(F.col("user_id").isNull(), F.lit("user_id"))
        .when(F.col("created_at").isNull(), F.lit("created_at"))
    )
    return typed.withColumn("problem", problem).select(
        "file_name",
        "line_no",
        "text",
        "problem",
        "message_id",
        "user_id",
        "created_at",
        F.col("_gw_lang").alias("lang"),
        F.col("_gw_message").alias("message"),
        F.col("_gw_user_location").alias("user_location"),
    )


def period_of(file_name: Column) -> Column:
    """``YYYY_MM`` from an export file name ``msgs_YYYY_MM...``."""
    return F.nullif(F.regexp_extract(file_name, r"^msgs_([0-9]{4}_[0-9]{2})", 1), F.lit(""))


def valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("problem").isNull()).select(
        "message_id",
        "user_id",
        "created_at",
        "lang",
        "message",
        "user_location",
        period_of(F.col("file_name")).alias("period"),
        "file_name",
        "line_no",
    )


def invalid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("problem").isNotNull()).select("file_name", "line_no", F.col("text").alias("raw"), "problem")
