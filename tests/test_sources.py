"""Round trips of the CSV, dictionary and SQL sources and sinks; the export parser."""

import datetime as dt
import os


from geoweave.sources import csv_io
from geoweave.sources.exports import export_records, invalid_rows, parse_records, valid_rows

UTC = dt.timezone.utc

# Made-up message rows with the awkward values a CSV round trip must survive.
MESSAGES = [
    (1, 10, dt.datetime(2021, 1, 2, 3, 4, 5, 123456, tzinfo=UTC), "2021_01", "en", None, 'she said ""hi""', "Goa,IN", dt.datetime(2021, 2, 1, tzinfo=UTC)),
    (2, 10, dt.datetime(2021, 1, 3, tzinfo=UTC), "2021_01", None, "web", "two\nlines, and a comma", "  padded  ", dt.datetime(2021, 2, 1, tzinfo=UTC)),
    (3, 11, dt.datetime(2021, 2, 3, tzinfo=UTC), "2021_02", "und", "", "", "", dt.datetime(2021, 3, 1, tzinfo=UTC)),
    (4, 12, dt.datetime(2021, 2, 4, tzinfo=UTC), "2021_02", "en", "x", "NA", None, dt.datetime(2021, 3, 1, tzinfo=UTC)),
    (0, 12, dt.datetime(2021, 2, 4, tzinfo=UTC), "2021_02", "en", "a\rb", "c\r\nd", "\\N", dt.datetime(2021, 3, 1, tzinfo=UTC)),
]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_mapped_csv_round_trip_keeps_nulls_empties_and_microseconds(spark, scratch):
    df = spark.createDataFrame(MESSAGES, csv_io.MESSAGE_SCHEMA)
    out = os.path.join(scratch, "mapped")
    csv_io.write_mapped(df, out)
    csv_io.write_mapped(df, out)
    back = csv_io.read_mapped(spark, out, csv_io.MESSAGE_SCHEMA)
    assert _rows(back) == sorted(_rows(df) * 2)


def test_read_messages_with_header_and_quoted_line_breaks(spark, scratch):
    path = os.path.join(scratch, "month.csv")
    with open(path, "w") as fh:
        fh.write("message_id,user_id,created_at,lang,message,user_location\n")
        fh.write('1,2,2021-01-01 00:00:00,en,"a ""quoted"" word, and\na new line",Goa\n')
        fh.write("3,4,2021-01-02 00:00:00,,plain,\n")
    schema = "message_id long, user_id long, created_at timestamp, lang string, message string, user_location string"
    from pyspark.sql.types import _parse_datatype_string

    rows = csv_io.read_messages(spark, path, _parse_datatype_string(schema)).orderBy("message_id").collect()
    assert rows[0]["message"] == 'a "quoted" word, and\na new line'
    assert rows[1]["lang"] is None and rows[1]["user_location"] is None


def test_gazetteer_round_trip_one_named_file_per_dictionary(spark, scratch):
    rows = [("state_mapping", 0, "NA", ",,NA,X"), ("state_mapping", 1, "", None), ("country_mapping", 0, None, ",,,Y"), ("country_mapping", 1, "a, b ", '"q",,,Y')]
    gaz = spark.createDataFrame(rows, "dictionary string, ord long, name string, mapped_data string")
    out = os.path.join(scratch, "gaz")
    csv_io.write_gazetteer(gaz, out)
    assert sorted(f for f in os.listdir(out) if f[0] != ".") == ["country_mapping.csv", "state_mapping.csv"]
    assert _rows(csv_io.read_gazetteer(spark, out)) == sorted(rows)


def test_read_gazetteer_flat_files_with_either_index_header(spark, scratch):
    with open(os.path.join(scratch, "country_mapping.csv"), "w") as fh:
        fh.write(",name,mapped_data\n0,India,\",,,India\"\n1,NA,\",,,Namibia\"\n")
    with open(os.path.join(scratch, "state_mapping.csv"), "w") as fh:
        fh.write("Unnamed: 0,name,mapped_data\n5,goa,\",,Goa,India\"\n")
    got = _rows(csv_io.read_gazetteer(spark, scratch))
    assert got == [("country_mapping", 0, "India", ",,,India"), ("country_mapping", 1, "NA", ",,,Namibia"), ("state_mapping", 5, "goa", ",,Goa,India")]
    try:
        csv_io.read_gazetteer(spark, scratch, names=["country_mapping", "city_mapping_overall"])
        raise AssertionError("a missing dictionary must be an error")
    except FileNotFoundError:
        pass


def test_export_periods_writes_one_file_per_period(spark, scratch):
    df = spark.createDataFrame(MESSAGES, csv_io.MESSAGE_SCHEMA).repartition(3)
    out = os.path.join(scratch, "export")
    csv_io.export_periods(df, out)
    csv_io.export_periods(df, out)
    assert sorted(f for f in os.listdir(out) if f[0] != ".") == ["2021_01.csv", "2021_02.csv"]
    assert _rows(csv_io.read_exported(spark, out, csv_io.MESSAGE_SCHEMA)) == _rows(df)


def test_long_quoted_fields_and_records_across_blocks(spark, monkeypatch):
    from geoweave.sources import exports

    monkeypatch.setattr(exports, "BLOCK_LINES", 2)
    head = "1,7,2021-01-01 10:00:00,en,"
    texts = [head + '"a', "b", "c", "d", 'e",', "2" + head[1:] + '"' + "x" * 200_000 + '",']
    lines = spark.createDataFrame([("msgs_2021_01.csv", i + 1, t) for i, t in enumerate(texts)], "file_name string, line_no long, line string")
    rows = valid_rows(parse_records(export_records(lines))).orderBy("line_no").collect()
    assert [(r["line_no"], len(r["message"])) for r in rows] == [(1, 9), (6, 200_000)]


# Raw export lines, made up for the test: valid, multi-line, doubled quotes and broken records.
LINES = [
    "message_id,user_id,created_at,lang,message,user_location",
    '1,7,2021-01-01 10:00:00,en,"hello, ""world""",Goa',
    '2,7,2021-01-01T11:00:00Z,en,"first line',
    'second line",',
    "",
    "message_id,user_id,created_at,lang,message,user_location",
    'x3,7,2021-01-01 12:00:00,en,bad id,Goa',
    "4,7,2021-01-01 13:00:00,en,too,many,fields",
    "5,7,2021-02-30 13:00:00,en,no such day,Goa",
    '6,7,2021-01-01 14:00:00,,"",',
    '6,7,2021-01-01 14:00:00,,"",',
    '7,7,2021-01-01 15:00:00,en,"never closed',
]


def test_parse_export_lines(spark):
    lines = spark.createDataFrame(
        [("msgs_2021_01.part-00000.csv", i + 1, line) for i, line in enumerate(LINES)], "file_name string, line_no long, line string"
    )
    parsed = parse_records(export_records(lines))
    good = {r["line_no"]: r for r in valid_rows(parsed).collect()}
    assert sorted(good) == [2, 3, 10, 11]
    assert good[2]["message"] == 'hello, "world"' and good[2]["period"] == "2021_01"
    assert good[3]["message"] == "first line\nsecond line" and good[3]["user_location"] is None
    assert good[3]["created_at"] == dt.datetime(2021, 1, 1, 11, 0)
    assert good[10]["message"] == "" and good[10]["lang"] is None
    bad = {r["line_no"]: r["problem"] for r in invalid_rows(parsed).collect()}
    assert bad == {7: "message_id", 8: "field_count", 9: "created_at", 12: "malformed"}


def test_read_alias_file_with_spaced_header(spark, scratch):
    path = os.path.join(scratch, "cityAlias2city.csv")
    with open(path, "w") as fh:
        fh.write(",city_alias,city alias clean,city\n0,Bombay,bombay,Mumbai\n1,Madras,madras,Chennai\n")
    rows = [tuple(r) for r in csv_io.read_alias_file(spark, path).orderBy("ord").collect()]
    assert rows == [(0, "Bombay", "bombay", "Mumbai", None), (1, "Madras", "madras", "Chennai", None)]


def test_named_files_keep_every_row_under_a_limit_per_file(spark, scratch):
    rows = spark.createDataFrame([(i, f"2021_0{1 + i % 2}") for i in range(60)], "message_id long, period string")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "10")
    try:
        csv_io.export_periods(rows, scratch)
        gaz = rows.selectExpr("'d' as dictionary", "message_id as ord", "'n' as name", "'p' as mapped_data")
        csv_io.write_gazetteer(gaz, f"{scratch}/dictionaries")
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert _rows(csv_io.read_exported(spark, scratch, rows.schema)) == _rows(rows)
    assert csv_io.read_gazetteer(spark, f"{scratch}/dictionaries").count() == 60


def test_months_exported_again_leave_no_old_rows(spark, scratch):
    rows = spark.createDataFrame([(i, f"2021_0{1 + i % 3}") for i in range(9)], "message_id long, period string")
    csv_io.export_periods(rows, scratch, prefix="m_")
    csv_io.export_periods(rows.where("period = '2021_01'"), scratch, ("2021_01", "2021_02"), "m_")
    found = csv_io.read_exported(spark, scratch, rows.schema)
    assert _rows(found) == _rows(rows.where("period <> '2021_02'"))


def test_one_csv_file_is_read_by_many_tasks(spark, scratch):
    """Made-up messages with line breaks, quotes and commas, in one file that is cut at many places."""
    texts = ['plain', 'two\nlines', '"quoted"\n\n', 'a, b', '', None, ' padded ', 'a "b\n', '\n', 'é\r\nü', '","', 'x' * 300]
    rows = [(i, i % 7, dt.datetime(2021, 1, 1, 0, 0, i % 60, 123456, tzinfo=dt.timezone.utc), "2021_01", "en", texts[i % 5], texts[i % 12], texts[-i % 12], None) for i in range(3000)]
    df = spark.createDataFrame(rows, csv_io.MESSAGE_SCHEMA)
    csv_io._writer(df.coalesce(1), True).csv(f"{scratch}/month")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        found = csv_io.read_messages(spark, f"{scratch}/month")
        assert found.schema == csv_io.MESSAGE_SCHEMA
        assert _rows(found) == _rows(df)
        assert spark.read.text(f"{scratch}/month").rdd.getNumPartitions() > 30
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert _rows(csv_io.read_messages(spark, f"{scratch}/month")) == _rows(df)
