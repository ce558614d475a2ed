"""Column builders that normalise free-text locations.

Everything here is a plain ``Column`` expression, so it runs inside the JVM
and keeps whole-stage code generation where Spark supports it. Higher-order
functions (``transform``, ``filter``) are interpreted but stay JVM-side.

Word characters follow Python's Unicode definition of ``\\w``: letters,
numbers and the underscore. Java's ``\\W`` is ASCII-only and ``(?U)\\W``
treats combining marks as word characters, so both are avoided.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# One character that is not a letter, number or underscore.
NONWORD = r"[^\p{L}\p{N}_]"
# One white-space character as Python's str.strip() sees it.
SPACE = r"[\p{Z}\t-\r\x1c-\x1f\x85]"

# Whole comma parts the hierarchical resolver expands before probing.
ABBREVIATIONS: Mapping[str, str] = {"usa": "united states", "uk": "united kingdom"}

# Country names given back their capitals, in this order, after lowercasing
# the text for the second span-matching pass.
RECASED_NAMES: Sequence[str] = ("South Africa", "Nigeria", "Kenya", "Ghana", "Uganda")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def location_text(col: Column | str, null_as: str | None = "None") -> Column:
    """The location as text; a null becomes the word ``None`` unless ``null_as`` is None."""
    text = _col(col).cast("string")
    return text if null_as is None else F.coalesce(text, F.lit(null_as))


def scrub_commas(col: Column | str) -> Column:
    """Replace each run of non-word characters plus the comma after it by one space."""
    return F.regexp_replace(_col(col), NONWORD + "+,", " ")


def strip_space(col: Column | str) -> Column:
    """Remove white space (tabs, no-break spaces, line breaks included) from both ends."""
    return F.regexp_replace(_col(col), f"^{SPACE}+|{SPACE}+$", "")


def split_parts(col: Column | str) -> Column:
    """Lowercase, split at commas and strip each part; empty parts are kept."""
    return F.transform(F.split(F.lower(_col(col)), ","), strip_space)


def expand_abbreviations(parts: Column | str, table: Mapping[str, str] = ABBREVIATIONS) -> Column:
    """Replace whole parts equal to an abbreviation by its expansion."""

    def expand(p: Column) -> Column:
        out = None
        for short, full in table.items():
            out = F.when(p == short, F.lit(full)) if out is None else out.when(p == short, F.lit(full))
        return p if out is None else out.otherwise(p)

    return F.transform(_col(parts), expand)


def location_parts(col: Column | str, null_as: str | None = "None") -> Column:
    """The lowercase comma parts the hierarchical resolver probes, abbreviations expanded."""
    return expand_abbreviations(split_parts(scrub_commas(location_text(col, null_as))))


def suffix_key(parts: Column | str, k: int, max_parts: int = 3) -> Column:
    """The last ``k`` parts joined by spaces, when ``k <= size(parts) <= max_parts``."""
    p = _col(parts)
    return F.when(F.size(p).between(k, max_parts), F.array_join(F.slice(p, -k, k), " "))


def word_text(col: Column | str) -> Column:
    """Each run of non-word characters replaced by one space."""
    return F.regexp_replace(_col(col), NONWORD + "+", " ")


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, " "), "")


def word_tokens(col: Column | str) -> Column:
    """Words as written, punctuation removed (first span-matching pass)."""
    return _split_words(word_text(col))


def recase_names(col: Column | str, names: Sequence[str] = RECASED_NAMES) -> Column:
    """Lowercase, then give each listed name back its capitals wherever it occurs."""
    out = F.lower(_col(col))
    for name in names:
        out = F.replace(out, F.lit(name.lower()), F.lit(name))
    return out


def recased_tokens(col: Column | str, names: Sequence[str] = RECASED_NAMES) -> Column:
    """Tokens of the second span-matching pass: lowercase with the listed names recased."""
    return _split_words(recase_names(word_text(col), names))


def _span(tokens: Column, s: Column, e: Column) -> Column:
    return F.array_join(F.slice(tokens, s + 1, e - s), " ")


def token_spans(tokens: Column | str, max_len: Column | int | None = None) -> Column:
    """Every contiguous run of tokens as ``struct(start, end, span)``, ``0 <= start < end <= n``.

    ``max_len`` bounds ``end - start``; ``None`` lists every span.
    """
    t = _col(tokens)
    n = F.size(t)
    cap = n if max_len is None else F.greatest(F.lit(max_len) if isinstance(max_len, int) else max_len, F.lit(1))

    def per_start(s: Column) -> Column:
        return F.transform(
            F.sequence(s + 1, F.least(n, s + cap)),
            lambda e: F.named_struct(F.lit("start"), s, F.lit("end"), e, F.lit("span"), _span(t, s, e)),
        )

    starts = F.filter(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))), lambda s: s < n)
    return F.flatten(F.transform(starts, per_start))


def two_pass_spans(tokens0: Column, tokens1: Column, max_len: Column | int | None = None) -> Column:
    """Spans of both passes as ``struct(pass, start, end, span)``.

    A second-pass span equal to the first-pass span at the same position is
    left out: it can only lose to it, so dropping it halves the rows to join.
    """
    n = F.size(tokens0)
    cap = n if max_len is None else F.greatest(F.lit(max_len) if isinstance(max_len, int) else max_len, F.lit(1))

    def per_end(s: Column, e: Column) -> Column:
        sp0 = _span(tokens0, s, e)
        sp1 = _span(tokens1, s, e)
        both = F.array(
            F.named_struct(F.lit("pass"), F.lit(0), F.lit("start"), s, F.lit("end"), e, F.lit("span"), sp0),
            F.named_struct(F.lit("pass"), F.lit(1), F.lit("start"), s, F.lit("end"), e, F.lit("span"), sp1),
        )
        return F.filter(both, lambda x: (x["pass"] == 0) | (x["span"] != sp0))

    def per_start(s: Column) -> Column:
        return F.flatten(F.transform(F.sequence(s + 1, F.least(n, s + cap)), lambda e: per_end(s, e)))

    starts = F.filter(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))), lambda s: s < n)
    return F.flatten(F.transform(starts, per_start))

