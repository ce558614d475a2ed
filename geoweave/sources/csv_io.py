"""CSV sources and sinks: monthly message files, dictionary files, mapped output.

Reads always use an explicit schema (no inference pass over the data).
Writes double quotes inside quoted fields and never trim values, so what is
written reads back unchanged. A null is an empty field and an empty string a
quoted one, which keeps the two apart.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.sources.csv_records import csv_records

# Spark turns unquoted empty fields into this value and this value into null; it cannot occur in text.
NULL_MARK = "\ufffe\uffff"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("period", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("client", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("user_location", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

PLACE_FIELDS = [
    T.StructField(c, T.StringType())
    for c in ("state_abbreviation", "user_city", "user_admin2", "user_admin1", "user_country")
]
MAPPED_SCHEMA = T.StructType(list(MESSAGE_SCHEMA.fields) + PLACE_FIELDS)

DICTIONARY_SCHEMA = T.StructType(
    [
        T.StructField("ord", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("mapped_data", T.StringType()),
    ]
)


def _writer(df: DataFrame, header: bool):
    return (
        df.write.option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("lineSep", "\n")
        .option("timestampFormat", TIMESTAMP_FORMAT)
    )


#: How the fields of a record are read.
_CSV_FIELDS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARK,
    "timestampFormat": TIMESTAMP_FORMAT,
    "mode": "PERMISSIVE",
}


def _reader(spark: SparkSession, schema: T.StructType, header: bool, multiline: bool = True):
    return (
        spark.read.schema(schema)
        .options(**_CSV_FIELDS)
        .option("header", header)
        .option("multiLine", multiline)
        .option("lineSep", "\n")
    )


def read_messages(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType = MESSAGE_SCHEMA,
    header: bool = True,
    multiline: bool = True,
) -> DataFrame:
    """Scan message CSV files with a header; quoted fields may hold commas, quotes and line breaks.

    Many tasks read one large file: it is split at line breaks anywhere, and lines
    that belong to one record are joined afterwards. Without line breaks in fields
    (``multiline`` off), or without a header, Spark's own reader does.
    """
    paths = [path] if isinstance(path, str) else list(path)
    if not (header and multiline):
        return _reader(spark, schema, header, multiline).csv(paths)
    lines = spark.read.option("lineSep", "\n").text(paths)
    # Ids grow within a split, and splits are ordered by where they start in the file.
    start = F.col("_metadata.file_block_start")
    place = F.struct(start.alias("start"), F.monotonically_increasing_id().alias("at"))
    lines = lines.select(F.col("_metadata.file_path").alias("file_name"), place.alias("line_no"), F.col("value").alias("line"))
    records = csv_records(lines, F.col("line_no.start"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    return records.select(F.from_csv("text", fields, _CSV_FIELDS).alias("row")).select("row.*")


def write_mapped(df: DataFrame, path: str, mode: str = "append", partition_by: Sequence[str] = ()) -> None:
    """Write mapped rows as headerless CSV, appending by default."""
    writer = _writer(df, False).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_mapped(spark: SparkSession, path: str, schema: T.StructType = MAPPED_SCHEMA) -> DataFrame:
    """Read headerless mapped CSV written by ``write_mapped``."""
    return _reader(spark, schema, False).csv(path)


def write_quarantine(df: DataFrame, path: str) -> None:
    """Append rows set aside by a job as Parquet, keeping types exactly."""
    df.write.mode("append").parquet(path)


def _write_named(df: DataFrame, by: str, folder: str, header: bool, replaces: Callable[[str], bool] | None = None) -> None:
    """Write one CSV file per value of ``by``, named ``<value>.csv``, replacing a file of that name.

    The files are first written to a hidden folder beside their place and then
    renamed, so readers never see a partial file and a failed job replaces none.
    Older files of values that ``replaces`` names and that have no rows now become empty.
    """
    context = df.sparkSession.sparkContext
    written = f"{folder.rstrip('/')}/.written-{uuid.uuid4().hex}"
    # A session's limit of records per file must not split a value's file.
    _writer(df, header).option("maxRecordsPerFile", 0).partitionBy(by).csv(written)
    fs, conf = context._jvm.org.apache.hadoop.fs, context._jsc.hadoopConfiguration()
    replace = context._gateway.new_array(getattr(fs, "Options$Rename"), 1)
    replace[0] = getattr(fs, "Options$Rename").OVERWRITE
    path = fs.Path(written)
    store, files = path.getFileSystem(conf), fs.FileContext.getFileContext(path.toUri(), conf)
    found = [status.getPath() for status in store.globStatus(fs.Path(f"{written}/{by}=*/part-*")) or []]
    named = {unquote(part.getParent().getName().split("=", 1)[1]): part for part in found}
    if len(named) < len(found):
        raise RuntimeError(f"{len(found)} files for {len(named)} values of {by}: the rows of each value must be in one partition")
    for old in (store.globStatus(fs.Path(f"{folder.rstrip('/')}/*.csv")) or []) if replaces else []:
        value = old.getPath().getName().removesuffix(".csv")
        if value not in named and replaces(value):
            store.create(old.getPath(), True).close()
    for value, part in named.items():
        files.rename(part, fs.Path(f"{folder.rstrip('/')}/{value}.csv"), replace)


def write_gazetteer(gaz: DataFrame, folder: str) -> None:
    """Write each dictionary as one CSV file ``<name>.csv`` with a header, in ``ord`` order."""
    rows = gaz.select("dictionary", "ord", "name", "mapped_data").repartition("dictionary")
    _write_named(rows.sortWithinPartitions("dictionary", "ord"), "dictionary", folder, header=True)


_DICT_FROM_PATH = r"(?:dictionary=([^/]+)/[^/]*|/([^/=]+)\.csv)$"


def read_gazetteer(
    spark: SparkSession,
    folder: str,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Load dictionary CSV files from ``folder`` as one gazetteer table.

    Two layouts are read: one ``<name>.csv`` file per dictionary, as
    ``write_gazetteer`` writes, and one folder ``dictionary=<name>/`` each.
    The header's first column (the row index, possibly unnamed) becomes
    ``ord``. With ``names`` given, only those dictionaries are kept and a
    missing one is an error.
    """
    raw = (
        _reader(spark, DICTIONARY_SCHEMA, True)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .csv(folder)
    )
    path = F.col("_metadata.file_path")
    dictionary = F.coalesce(
        F.nullif(F.regexp_extract(path, _DICT_FROM_PATH, 1), F.lit("")),
        F.nullif(F.regexp_extract(path, _DICT_FROM_PATH, 2), F.lit("")),
    )
    gaz = raw.select(F.url_decode(dictionary).alias("dictionary"), "ord", "name", "mapped_data")
    if names is None:
        return gaz
    wanted = list(names)
    gaz = gaz.where(F.col("dictionary").isin(wanted))
    present = {r["dictionary"] for r in gaz.select("dictionary").distinct().collect()}
    missing = [n for n in wanted if n not in present]
    if missing:
        raise FileNotFoundError(f"dictionaries not found in {folder}: {missing}")
    return gaz


ALIAS_COLUMNS = ("ord", "city_alias", "city_alias_clean", "city", "country_code")


def read_alias_file(spark: SparkSession, path: str) -> DataFrame:
    """An alias CSV with a header as the alias table ``(ord, city_alias, city_alias_clean, city, country_code)``.

    Every column is read as text (no inference). The clean-alias column may be
    headed ``city alias clean``; a missing index column becomes the row's
    position in the file and a missing country code is null.
    """
    raw = spark.read.option("header", True).option("escape", '"').option("inferSchema", False).csv(path)
    names = {c.strip().lower().replace(" ", "_"): c for c in raw.columns}
    index = names.get("ord") or names.get("unnamed:_0") or names.get("") or names.get("_c0")
    ord_col = F.col(f"`{index}`").cast("long") if index else F.monotonically_increasing_id()

    def text(name: str):
        return F.col(f"`{names[name]}`") if name in names else F.lit(None).cast("string")

    return raw.select(
        ord_col.alias("ord"),
        text("city_alias").alias("city_alias"),
        text("city_alias_clean").alias("city_alias_clean"),
        text("city").alias("city"),
        text("country_code").alias("country_code"),
    )


def read_allowlist_file(spark: SparkSession, path: str) -> DataFrame:
    """An allow-list text file, one country per line, as ``line`` rows."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def export_periods(df: DataFrame, folder: str, months: tuple[str, str] | None = None, prefix: str = "") -> None:
    """Write exactly one headerless CSV file ``<prefix><YYYY_MM>.csv`` per period of ``df``.

    All rows of a period are shuffled into one task, so a period's file is as
    large as its month. Periods without rows get no file; if an earlier run left one
    for a month between the given first and last one, it becomes empty. Other files
    stay as they are.
    """
    rows = df.withColumn("_gw_file", F.concat(F.lit(prefix), "period")).drop("period")

    def covered(name: str) -> bool:
        month = re.fullmatch(re.escape(prefix) + r"(\d{4}_\d{2})", name)
        return bool(months and month and months[0] <= month[1] <= months[1])

    _write_named(rows.repartition("_gw_file").sortWithinPartitions("_gw_file"), "_gw_file", folder, False, covered)


def read_exported(spark: SparkSession, folder: str, schema: T.StructType = MAPPED_SCHEMA) -> DataFrame:
    """Rows of the files written by ``export_periods``, with the period taken from the file name."""
    stored = T.StructType([f for f in schema.fields if f.name != "period"])
    period = F.regexp_extract(F.col("_metadata.file_path"), r"([0-9]{4}_[0-9]{2})\.csv$", 1)
    rows = _reader(spark, stored, False).option("pathGlobFilter", "*.csv").csv(folder)
    return rows.select("*", period.alias("period")).select(*[f.name for f in schema.fields])
