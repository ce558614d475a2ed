"""The export parser against a character-by-character CSV reader over each whole file."""

import datetime as dt
import random
import re

import pyarrow.parquet as pq
import pytest

from geoweave.plans.exports import parse_lines, parse_message_exports
from geoweave.sources import exports

HEADER = "message_id,user_id,created_at,lang,message,user_location"


def _records(lines):
    """Yield (first line number, fields as (text, quoted)) for one file, skipping blank and header lines."""
    i = 0
    while i < len(lines):
        first, line = lines[i]
        if line == "" or line == HEADER:
            i += 1
            continue
        fields, cur, quoted, in_quotes, started = [], [], False, False, False
        text = line
        pos = 0
        while True:
            if pos >= len(text):
                if in_quotes and i + 1 < len(lines):
                    i += 1
                    cur.append("\n")
                    text, pos = lines[i][1], 0
                    continue
                fields.append(("".join(cur), quoted, in_quotes))
                break
            ch = text[pos]
            if in_quotes:
                if ch == '"' and pos + 1 < len(text) and text[pos + 1] == '"':
                    cur.append('"')
                    pos += 2
                    continue
                if ch == '"':
                    in_quotes = False
                    pos += 1
                    continue
                cur.append(ch)
            elif ch == ",":
                fields.append(("".join(cur), quoted, False))
                cur, quoted, started = [], False, False
            elif ch == '"' and not started and not cur:
                in_quotes, quoted, started = True, True, True
            else:
                cur.append(ch)
                started = True
            pos += 1
        i += 1
        yield first, fields


def _valid(fields):
    if len(fields) != 6 or any(open_ for _, _, open_ in fields):
        return None
    values = [None if (t == "" and not q) else t for t, q, _ in fields]
    mid, uid, ts = values[0], values[1], values[2]
    ints = re.compile(r"^-?[0-9]{1,19}$")
    if not (mid and uid and ints.match(mid) and ints.match(uid)):
        return None
    if not (-(2**63) <= int(mid) < 2**63 and -(2**63) <= int(uid) < 2**63):
        return None
    if ts is None:
        return None
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%SZ"):
        try:
            if re.match(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}Z?$", ts):
                stamp = dt.datetime.strptime(ts, fmt)
                break
        except ValueError:
            continue
    else:
        return None
    return int(mid), int(uid), stamp, values[3], values[4], values[5]


def _expected(table):
    files = {}
    for row in table:
        files.setdefault(row["file_name"], []).append((row["line_no"], row["line"]))
    expected = []
    for name, lines in files.items():
        lines.sort()
        period = re.match(r"^msgs_(\d{4}_\d{2})", name).group(1)
        for first, fields in _records(lines):
            row = _valid(fields)
            if row is not None:
                expected.append((*row, period, name, first))
    return expected


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_parser_matches_brute_force(spark, data_root, tables, scratch):
    folder = f"{data_root}/{tables}"
    expected = _expected(pq.read_table(f"{folder}/export_lines.parquet").to_pylist())
    got = [tuple(r) for r in parse_message_exports(spark, folder, quarantine=f"{scratch}/q").collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_stray_quotes_cost_no_other_record(spark, scratch, monkeypatch):
    """Made-up files of which many fields hold quotes in odd places, read in blocks of a few lines."""
    monkeypatch.setattr(exports, "BLOCK_LINES", 7)
    rng = random.Random(4)
    fields = ["plain", 'a 5" pipe', '""', "", '"a, b"', '"two\nlines"', '"one ""word"" quoted"', '"\n\n"', '"x"y', 'y"x"', '"a\n"" b,"']
    table = []
    for number in range(6):
        records = [HEADER]
        for i in range(120):
            records.append(",".join([str(i), "7", "2021-01-02 03:04:05", *rng.choices(fields, k=3)]))
        records += [""] * 3 + ['1,7,2021-01-02 03:04:05,en,"never closed,x'] * (number % 2)
        lines = "\n".join(records).split("\n")
        table += [{"file_name": f"msgs_2021_01.part-{number}.csv", "line_no": i, "line": line} for i, line in enumerate(lines, 1)]
    rows = spark.createDataFrame([tuple(row.values()) for row in table], "file_name string, line_no long, line string")
    got = [tuple(r) for r in parse_lines(rows.repartition(5), f"{scratch}/q").collect()]
    assert len(got) == 720 and sorted(got, key=repr) == sorted(_expected(table), key=repr)
    assert spark.read.parquet(f"{scratch}/q").count() == 3
