"""Fingerprints of texts from the words that say most about them (I-Match with several lexicons).

Words that most texts share and words that almost no text shares are left out:
only those within a band of inverse document frequency form the lexicon. The
lexicon is dealt at random into ``SUBSETS`` parts, and the sorted distinct words
that a text has of each part are hashed together. An edit changes only the
hashes of the parts whose words it touches, so the share of equal hashes tells
how alike two texts are.

In a long text, any edit would touch every part. Long texts therefore use a
random quarter, sixteenth and so on of the lexicon; a fingerprint also holds the
hashes for the next thinner one, so that texts of different length can still be
compared. Only DataFrame operations are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.operators.sizing import broadcast_if_small

#: Random parts of the lexicon, each with a hash of its own: a word's part is the first five bits of its code.
SUBSETS = 32
#: Hexadecimal digits of one hash; all zero where a text has no word of the part.
DIGITS = 4
_NONE = "0" * DIGITS
#: Distinct words that a text may have before it uses a thinner lexicon; about half of them are in the band.
WORDS_KEPT = 2 * SUBSETS


def _words(text: Column) -> Column:
    """The distinct words of a lower-case text: runs of letters and digits."""
    return F.array_distinct(F.array_remove(F.split(text, r"[^\p{L}\p{N}]+"), ""))


def band_lexicon(texts: DataFrame, text_col: str, least_idf: float = 2.0, most_idf: float = 8.0) -> DataFrame:
    """``word``: 64-bit hashes of the words whose inverse document frequency lies within the band.

    The inverse document frequency is ln(texts / texts with the word), over all
    texts that are not null. At most e^8 times as many words as an average text
    has can be in the band, so the lexicon does not grow with the number of texts.
    """
    known = texts.where(F.col(text_col).isNotNull())
    total = float(known.count())
    words = known.select(F.explode(_words(F.lower(text_col))).alias("word")).select(F.xxhash64("word").alias("word"))
    idf = F.log(F.lit(total) / F.col("count"))
    return words.groupBy("word").count().where((idf >= least_idf) & (idf <= most_idf)).select("word")


def _in_thinned(word: Column, thinned: Column) -> Column:
    """Whether a word's code belongs to the lexicon after quartering it so many times."""
    return F.pmod(word, F.pow(F.lit(4), thinned).cast("long")) == 0


def _hashes(words: Column) -> Column:
    """One short hash per part of the lexicon, from the sorted codes of a text's words."""
    numbers = F.sequence(F.lit(0), F.lit(SUBSETS - 1))
    parts = F.transform(numbers, lambda part: F.filter(words, lambda word: F.shiftrightunsigned(word, 27) == part))

    def one(part: Column) -> Column:
        number = F.pmod(F.xxhash64(part), F.lit(16**DIGITS - 1)) + 1  # 0 stands for no word
        return F.when(F.size(part) == 0, _NONE).otherwise(F.lpad(F.lower(F.hex(number)), DIGITS, "0"))

    return F.array_join(F.transform(parts, one), "")


def fingerprints(texts: DataFrame, id_cols: Sequence[str], text_col: str, lexicon: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``id_cols, keep, fingerprint`` of every text, by the words it has of ``lexicon``.

    Texts that are equal but for upper and lower case have equal fingerprints. A
    text without any word of the lexicon gets a hash of the whole text; null and
    empty texts get an empty fingerprint. Rows that agree in ``id_cols`` count as
    copies of one text and come out as one row.
    """
    text = F.lower(F.coalesce(text_col, F.lit("")))
    rows = texts.select(F.struct(*id_cols).alias("key"), F.struct(F.xxhash64(text).alias("whole"), (text == "").alias("empty"), *keep).alias("row"), _words(text).alias("words"))
    thinned = F.greatest(F.ceil(F.log2(F.size("words") / WORDS_KEPT) / 2), F.lit(0)).cast("int")
    # The first of the exploded rows has no word and stands for the text itself.
    word = F.explode(F.concat(F.array(F.lit(None).cast("string")), "words"))
    rows = rows.select("key", "row", F.when(F.size("words") > 0, thinned).otherwise(0).alias("thinned"), word.alias("word"))
    code = F.shiftright(F.xxhash64("word"), 32)
    rows = rows.where(F.col("word").isNull() | _in_thinned(code, F.col("thinned"))).select(
        "key",
        F.when(F.col("word").isNull(), F.struct("row", "thinned")).alias("text"),
        F.when(F.col("word").isNotNull(), F.xxhash64("word")).alias("word"),
    )
    known = broadcast_if_small(lexicon.select("word", F.lit(True).alias("known")))
    found = rows.join(known, "word", "left").where("known or text is not null")
    sets = found.groupBy("key").agg(
        F.first("text", ignorenulls=True).alias("text"),
        F.sort_array(F.collect_set(F.shiftright("word", 32).cast("int"))).alias("words"),
    )
    thinner = F.filter("words", lambda word: _in_thinned(word, F.col("text.thinned") + 1))
    sets = sets.withColumn("thinner", thinner)
    shown = F.concat(F.lpad(F.hex("text.thinned"), 2, "0"), _hashes(F.col("words")), _hashes(F.col("thinner")))
    plain = F.when(F.col("text.row.empty"), "").otherwise(F.lpad(F.lower(F.hex("text.row.whole")), 16, "0"))
    return sets.select(
        *[F.col("key")[name].alias(name) for name in id_cols],
        *[F.col("text.row")[name].alias(name) for name in keep],
        F.when(F.size("words") == 0, plain).otherwise(shown).alias("fingerprint"),
    )


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: the share of equal hashes among the parts that either text has words of."""
    size = SUBSETS * DIGITS

    def share(x: Column, y: Column) -> Column:
        def both(test) -> Column:
            def at(i: Column) -> Column:
                start = i * DIGITS + 1
                return test(F.substr(x, start, F.lit(DIGITS)), F.substr(y, start, F.lit(DIGITS)))

            return F.size(F.filter(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), at))

        used = both(lambda a, b: (a != _NONE) | (b != _NONE))
        return F.when(used > 0, both(lambda a, b: (a == b) & (a != _NONE)) / used).otherwise(0.0)

    def block(of: Column, i: int) -> Column:
        return F.substr(of, F.lit(3 + i * size), F.lit(size))

    longer = F.conv(F.substr(one, F.lit(1), F.lit(2)), 16, 10).cast("int") - F.conv(F.substr(other, F.lit(1), F.lit(2)), 16, 10).cast("int")
    return (
        F.when(one == other, 1.0)
        .when((F.length(one) < size) | (F.length(other) < size), 0.0)
        .when(longer == 0, share(block(one, 0), block(other, 0)))
        .when(longer == 1, share(block(one, 0), block(other, 1)))
        .when(longer == -1, share(block(one, 1), block(other, 0)))
        .otherwise(0.0)
    )
