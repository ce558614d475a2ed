"""Remove lines that an earlier line repeats, allowing one changed word in all but short lines.

Only DataFrame operations are used. Every line emits its deletion variants as
hashed keys, in two steps so that most lines need only a few. Two lines within
one inserted, deleted or replaced word agree in their first or in their last
half, so each line first emits itself without either half. Lines that meet
another one there then emit themselves without each single word; equal variants
now mean at most one edit. The earliest line of a variant is a grouped minimum,
so no pairs arise inside a group, however large it is. The edit distance to that
earliest line is verified on the words before a line is removed.

The tables joined with whole texts grow with the corpus, so these joins are
merge joins at every size instead of turning into broadcasts on small inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoweave.operators.sizing import discard, materialize
from geoweave.sources.tables import read_table

#: Shorter lines (headings, list items) count as copies only when equal: one other word makes them another line.
MIN_WORDS = 8


def _place(row_id: str = "id", at: str = "at") -> Column:
    """A line's place in document and line order as one number, which hash aggregation can take the minimum of."""
    return F.col(row_id).cast("decimal(20,0)") * F.lit(1 << 31).cast("decimal(11,0)") + F.col(at)


def _half_variants(line: Column, n: Column, min_words: int) -> list[Column]:
    """Hashes of the line's first and last half, also as the longer line of a pair; null where it can't be one."""
    keys = []
    for shorter, possible in ((n, n >= min_words), (n - 1, (n % 8 == 0) & (n > min_words))):
        # Multiples of four, so that lines of n and n - 1 words mostly have the same halves.
        half = (F.floor(shorter / 8) * 4).cast("int")
        for side, count in ((0, half), (1, -half)):
            part = F.call_function("substring_index", line, F.lit(" "), count)
            keys.append(F.when(possible, F.xxhash64(F.lit(side), half, part)))
    return keys


#: A line without one word, without one word as the longer line of a pair, and whole.
GAP, SHORTER, WHOLE = 0, 1, 2


def _word_variants(lines: DataFrame) -> DataFrame:
    """``place, kind, key``: keys of each line (place, line), whole and without each one of its words.

    Equal keys of kind ``GAP`` mean one replaced word; a ``SHORTER`` key equal to
    the ``WHOLE`` key of another line means one inserted word.
    """

    def value(*parts: Column) -> Column:
        return F.shiftright(F.xxhash64(*parts), 21)  # sums of a long line's values stay within 64 bits

    words = lines.select("place", F.posexplode(F.split("line", " ")).alias("i", "word")).select(
        "place", "i", value(F.col("i"), F.col("word")).alias("here"), value(F.col("i") - 1, F.col("word")).alias("moved")
    )
    line = Window.partitionBy("place")
    before = line.orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = words.select(
        "place",
        "i",
        F.count("*").over(line).alias("n"),
        F.sum("here").over(line).alias("whole"),
        (F.sum("here").over(before) - F.col("here")).alias("head"),
        (F.sum("moved").over(line) - F.sum("moved").over(before)).alias("tail"),
        "here",
    )

    def keyed(kind: int, key: Column) -> Column:
        return F.struct(F.lit(kind).cast("tinyint").alias("kind"), key.alias("key"))

    keys = F.array(
        keyed(GAP, F.xxhash64("n", "i", F.col("whole") - F.col("here"))),
        keyed(SHORTER, F.xxhash64(F.col("n") - 1, F.lit(-1), F.col("head") + F.col("tail"))),
        F.when(F.col("i") == 0, keyed(WHOLE, F.xxhash64("n", F.lit(-1), "whole"))),
    )
    return sums.select("place", F.inline(keys)).where("key is not null")


def _earliest_partners(keys: DataFrame) -> DataFrame:
    """``place, low``: lines with an earlier line one word apart, and the earliest of those."""
    meets = {GAP: GAP, WHOLE: SHORTER, SHORTER: WHOLE}
    first = [F.min(F.when(F.col("kind") == other, F.col("place"))).alias(f"of_{kind}") for kind, other in meets.items()]
    groups = keys.groupBy("key").agg(*first, F.min("place").alias("low"), F.max("place").alias("high"))
    met = F.coalesce(*(F.when(F.col("kind") == kind, F.col(f"of_{kind}")) for kind in meets))
    pairs = keys.join(groups.where("low < high").drop("low", "high"), "key").select("place", met.alias("low"))
    return pairs.where("low < place").groupBy("place").agg(F.min("low").alias("low"))


def within_one_word(x: Column, y: Column) -> Column:
    """Whether two word arrays differ by at most one inserted, deleted or replaced word."""
    longer = F.when(F.size(x) >= F.size(y), x).otherwise(y)
    other = F.when(F.size(x) >= F.size(y), y).otherwise(x)
    n, m = F.size(longer), F.size(other)
    at = F.array_position(F.zip_with(longer, other, lambda a, b: a.eqNullSafe(b)), F.lit(False)).cast("int")
    rest = F.slice(other, F.greatest(F.when(n == m, at + 1).otherwise(at), F.lit(1)), m + 1)
    return (at == 0) | ((n - m <= 1) & (F.slice(longer, at + 1, n + 1) == rest))


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.where("id is not null and text <> ''").select(
        "id", F.posexplode(F.split("text", "\n")).alias("at", "line")
    )


def repeated_lines(docs: DataFrame, id_col: str, text_col: str, min_words: int = MIN_WORDS) -> DataFrame:
    """``id, lines``: per document the lines that an earlier line repeats.

    Lines are ordered by document id, then by position (from 0). Words are what
    single spaces separate, compared as written. A line is a repeat when any
    earlier line, itself a repeat or not, equals it, or differs from it by one word
    and both have at least ``min_words``. Blank lines are never repeats.
    """
    lines = _lines(docs, id_col, text_col)
    counted = lines.where(F.col("line").rlike(r"\S")).withColumn("n", F.size(F.split("line", " ")))
    halves = [half.alias(f"half_{i}") for i, half in enumerate(_half_variants(F.col("line"), F.col("n"), min_words))]
    names = [f"half_{i}" for i in range(len(halves))]
    places = materialize(
        counted.select(
            "id",
            "at",
            _place().alias("place"),
            F.xxhash64("line").alias("line"),
            F.xxhash64(F.lit(1), "line").alias("check"),
            *halves,
        )
    )
    same = ["line", "check"]
    firsts = materialize(
        places.groupBy(*same).agg(F.min("place").alias("first"), F.count("*").alias("copies"), *[F.min(c).alias(c) for c in names])
    )

    # Distinct lines that share a half with another one, then those within one word of an earlier one.
    halves = firsts.select("line", "first", F.explode(F.array(*names)).alias("key")).where("key is not null")
    shared = halves.groupBy("key").agg(F.min("line").alias("low"), F.max("line").alias("high")).where("low < high")
    near = halves.join(shared, "key").select("first").distinct()
    near_places = materialize(near.join(places.select("id", "at", F.col("place").alias("first")), "first").select("id", "at"))
    near = materialize(lines.join(near_places.hint("merge"), ["id", "at"]).select(_place().alias("place"), "line"))
    keys = materialize(_word_variants(near))
    partner = _earliest_partners(keys)
    earlier = near.select(F.col("place").alias("low"), F.col("line").alias("earlier"))
    edited = (
        near.join(partner, "place")
        .join(earlier, "low")
        .where(within_one_word(F.split("line", " "), F.split("earlier", " ")))
        .select(F.col("place").alias("first"), F.lit(True).alias("edited"))
    )
    gone = (
        firsts.join(edited, "first", "left")
        .where("copies > 1 or edited")
        .select(*same, "first", F.coalesce("edited", F.lit(False)).alias("edited"))
    )
    repeats = places.join(gone, same).where("edited or first <> place").select("id", "at").distinct()
    repeats = materialize(repeats.groupBy("id").agg(F.collect_list("at").alias("lines")))
    discard(places, firsts, near_places, near, keys)
    return repeats


def drop_repeated_lines(docs: DataFrame, id_col: str, text_col: str, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated lines taken out of the text, and ``lines_removed`` counting them.

    See ``repeated_lines`` for what counts as a repeat. Every row stays, with its
    other columns and remaining lines unchanged, but a column ``lines_removed`` is
    replaced; a text that loses all its lines becomes empty. Null texts, and rows
    without an id, stay as they are. Rows that share an id are one document.
    """
    gone = repeated_lines(docs, id_col, text_col, min_words).toDF("__id", "__gone")
    kept = F.array_join(
        F.filter(F.split(F.col(text_col), "\n"), lambda line, at: ~F.array_contains(F.col("__gone"), at)), "\n"
    )
    cleaned = F.when(F.col("__gone").isNull(), F.col(text_col)).otherwise(kept)
    joined = docs.join(gone.hint("merge"), docs[id_col].cast("long") == gone["__id"], "left")
    return joined.select(
        *[cleaned.alias(c) if c == text_col else docs[c] for c in docs.columns if c != "lines_removed"],
        F.coalesce(F.size("__gone"), F.lit(0)).alias("lines_removed"),
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its text rid of lines that earlier documents or lines hold already."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, "doc_id", "text")
