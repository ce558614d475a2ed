"""Archives written as files, converted and read back; all records are made up."""

import gzip
import zlib
from pathlib import Path

from geoweave.llm import archives


def _arc(*records: tuple[str, bytes]) -> bytes:
    about = b"1 0 x\nURL IP-address Archive-date Content-type Archive-length\n"
    parts = [b"filedesc://x 0.0.0.0 20200101000000 text/plain %d\n" % len(about) + about]
    return b"\n".join(parts + [b"%s 192.0.2.1 20200102030405 text/html %d\n" % (url.encode(), len(b)) + b for url, b in records]) + b"\n"


def test_converted_archives_keep_every_payload(spark, scratch):
    for folder, records in {"a": [("http://a/", b"HTTP/1.1 200 OK\r\nN: 1\r\n\r\nonly in a"), ("http://both/", b"same")],
                            "b": [("http://b/", b"HTTP/1.1 200 OK\r\nN: 2\r\n\r\nonly in b"), ("http://both/", b"same")]}.items():
        Path(scratch, "arc", folder).mkdir(parents=True)
        Path(scratch, "arc", folder, "same.arc").write_bytes(_arc(*records))
    archives.convert_archives(spark, f"{scratch}/arc", f"{scratch}/warc")
    records = archives.with_origin(archives.read_warc(spark, f"{scratch}/warc").selectExpr("*", "fields['warc-target-uri'] as url"), "url")
    found = sorted((r["url"], r["payload_bytes"], r["fields"]["warc-type"], r["refers_to"]) for r in records.collect())
    assert found == [("http://a/", 9, "response", None), ("http://b/", 9, "response", None),
                     ("http://both/", 4, "resource", None), ("http://both/", 4, "revisit", "http://both/")]
    for path in Path(scratch, "warc").glob("part-*"):
        rest, seen = path.read_bytes(), 0
        while rest:  # one compressed member for each record
            member = zlib.decompressobj(31)
            assert member.decompress(rest).startswith(b"WARC/1.1\r\n")
            rest, seen = member.unused_data, seen + 1
        assert seen


def test_broken_header_costs_one_record():
    content = _arc(("http://a/", b"one\ntwo"), ("http://b/", b"three"), ("http://c/", b"four"))
    broken = content.replace(b"text/html 5\n", b"text/html many\n")
    assert [(r["url"], block) for _, r, block in archives.arc_records(broken)] == [("http://a/", b"one\ntwo"), ("http://c/", b"four")]
    assert not list(archives.arc_records(b"")) and not list(archives.arc_records(b"\n\nno archive\n"))


def test_compressed_records_end_with_a_zero_byte():
    for record in (b"", b"x", b"x" * (1 << 24), b"x" * ((1 << 24) + 5)):
        assert gzip.decompress(archives.gzip_member(record) + b"\0") == record


def test_no_archives(spark, scratch):
    Path(scratch, "arc").mkdir()
    archives.convert_archives(spark, f"{scratch}/arc", f"{scratch}/warc")
    assert archives.read_warc(spark, f"{scratch}/warc").isEmpty()
