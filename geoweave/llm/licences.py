"""Find licence notices and licence identifier tags in whole texts.

One Aho-Corasick automaton finds notice phrases, another the tags. The
expression behind a tag (``MIT OR (Apache-2.0 AND CC-BY-4.0)``) is parsed with
the shunting-yard method and evaluated for whether it permits reuse.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.sources.tables import read_table

#: Licence notices and their labels.
NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further notices, which add labels only.
MORE_NOTICES = {
    "mozilla public license": "mpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "bsd license": "bsd",
    "isc license": "isc",
    "creative commons attribution": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx-license-identifier:"
#: Identifiers that permit reuse begin with one of these.
PERMISSIVE = ("mit", "apache-", "bsd-", "isc", "0bsd", "unlicense", "zlib", "cc0-", "cc-by-1", "cc-by-2", "cc-by-3", "cc-by-4")

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(65, 91)}
_ITEM = re.compile(r"[()]|[a-z0-9][a-z0-9.+:-]*")
_BINDING = {"or": 1, "and": 2, "with": 3}
_RESULT = (
    "id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string,"
    " expressions array<string>, permissive boolean, score double"
)


def parse_expression(text: str) -> list[str]:
    """A licence expression in postfix order; the longest valid start of ``text``, or nothing.

    ``with`` binds closest, then ``and``, then ``or``.
    """
    output: list[str] = []
    waiting: list[str] = []
    valid: list[str] = []
    operand = False
    for item in _ITEM.findall(text):
        if item == "(" and not operand:
            waiting.append(item)
        elif item == ")" and operand and "(" in waiting:
            while waiting[-1] != "(":
                output.append(waiting.pop())
            waiting.pop()
        elif item in _BINDING and operand:
            while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= _BINDING[item]:
                output.append(waiting.pop())
            waiting.append(item)
            operand = False
        elif item not in _BINDING and item not in "()" and not operand:
            output.append(item)
            operand = True
        else:
            break
        if operand and "(" not in waiting:
            valid = output + waiting[::-1]
    return valid


def permits(postfix: list[str]) -> bool:
    """Whether a parsed expression permits reuse; an exception after ``with`` never takes that away."""
    stack: list[bool] = []
    for item in postfix:
        if item not in _BINDING:
            stack.append(item.startswith(PERMISSIVE))
            continue
        right, left = stack.pop(), stack.pop()
        stack.append({"or": left or right, "and": left and right, "with": left}[item])
    return bool(stack) and stack[0]


def _automaton(phrases: list[str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in phrases:
        found.add_word(phrase, phrase)
    found.make_automaton()
    return found


class Scanner:
    """Both automata, built once in each task."""

    def __init__(self):
        self.notices = _automaton([f" {phrase} " for phrase in NOTICES | MORE_NOTICES])
        self.tags = _automaton([TAG])

    def scan(self, text: str) -> tuple:
        """The columns of ``scan_licences`` after the id."""
        lowered = text.translate(_LOWER) if not text.isascii() else text.lower()
        words = _WORD.findall(lowered)
        spaced = f" {' '.join(words)} "
        places, base, labels = [], set(), set()
        for end, phrase in self.notices.iter(spaced):
            name = phrase.strip()
            if name in NOTICES:
                places.append(spaced.count(" ", 0, end - len(phrase) + 1))
                base.add(NOTICES[name])
            else:
                labels.add(MORE_NOTICES[name])
        parsed = []
        for end, _ in self.tags.iter(lowered):
            line = lowered[end + 1 :].split("\n", 1)[0]
            parsed.append(parse_expression(line))
        for postfix in parsed:
            exceptions = {postfix[i - 1] for i, item in enumerate(postfix) if item == "with"}
            labels.update(item for item in postfix if item not in _BINDING and item not in exceptions)
        labels |= base
        tagged = [p for p in parsed if p]
        return (
            len(words),
            len(places),
            min(places, default=None),
            max(places, default=None),
            ",".join(sorted(base)),
            ",".join(sorted(labels)),
            [" ".join(p) for p in tagged],
            all(map(permits, tagged)) if tagged else None,
            1.0 if tagged else 0.9 if base else 0.6 if labels else 0.0,
        )


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    scanner = Scanner()
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.list_(pa.string()), pa.bool_(), pa.float64()]
    names = [part.split()[0] for part in _RESULT.split(",")]
    for batch in batches:
        rows = [scanner.scan(text or "") for text in batch.column(1).to_pylist()]
        columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
        found = [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *found], names=names)


def scan_licences(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Licence notices and tags of every whole text.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased. ``n_base`` counts the places where the words of a phrase in
    ``NOTICES`` stand one after the other, ``first_word`` and ``last_word`` are
    the smallest and largest start among them (from 0, else null) and
    ``base_labels`` their labels. ``labels`` adds those of ``MORE_NOTICES`` and
    the identifiers of tags. ``expressions`` holds the tags' expressions in
    postfix order, ``permissive`` whether all of them permit reuse. ``score`` is
    1 with a readable tag, 0.9 with a notice, 0.6 with only a further notice,
    else 0. A null text is empty.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col))
    return rows.mapInArrow(_scan, _RESULT)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document, and where their notices stand."""
    return scan_licences(read_table(spark, folder, "documents"), "doc_id", "text").withColumnRenamed("id", "doc_id")
