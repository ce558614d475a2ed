"""Rebuild CSV records from the lines of large files, in many tasks per file.

A CSV record may span several lines when a quoted field holds a line break. A
quote opens a field only at the field's start, so whether a line ends inside a
quoted field depends on how it began. Every line is therefore read for both cases,
which gives one of three answers: it always ends the same way, it ends as it began,
or it ends the other way. These answers are combined within blocks of lines; a
window over the few blocks of each file then says how each block really begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What may stand between a field's quotes; a field, quoted (text after the closing quote belongs to it) or not.
QUOTED = r'[^"]*+(?:""[^"]*+)*+'
_ANY = rf'(?:"{QUOTED}"[^,]*+|[^",][^,]*+|)'
FIELD = rf"(?:^|,)({_ANY})"
#: A line that ends inside a quoted field, if it begins outside of one or inside of one.
_OPENS = rf'^(?:{_ANY},)*+"{QUOTED}$'
_STAYS_OPEN = rf'^{QUOTED}(?:"[^,]*+,(?:{_ANY},)*+"{QUOTED})?$'


def _last_sure(rows: DataFrame, order: str, within: list[str]) -> DataFrame:
    """Add ``_gw_turns`` and ``_gw_sure``, from which ``_begins`` tells how a row begins.

    ``rows`` have ``_gw_end_0`` and ``_gw_end_1``: whether they end inside quotes if they begin outside or inside.
    """
    so_far = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = F.sum((F.col("_gw_end_0") > F.col("_gw_end_1")).cast("int")).over(so_far)
    sure = F.when(F.col("_gw_end_0") == F.col("_gw_end_1"), F.struct(order, F.col("_gw_end_0").alias("end"), "_gw_turns"))
    return rows.withColumn("_gw_turns", turns).withColumn("_gw_sure", F.max(sure).over(so_far))


def _state(begin: Column | int, sure: Column, turns: Column) -> Column:
    """Inside quotes (1) or not (0) after ``turns``, counted from the last row whose end is sure, else from ``begin``."""
    begin = F.lit(begin) if isinstance(begin, int) else begin
    return F.coalesce(sure["end"] + turns - sure["_gw_turns"], begin + turns) % 2


def csv_records(lines: DataFrame, block: Column, header: str | None = None) -> DataFrame:
    """``(file_name, line_no, text)`` of every record of the ``lines(file_name, line_no, line)``.

    ``line_no`` may have any type that orders the lines of a file; a record has that
    of its first line. ``block`` numbers runs of neighbouring lines in the same
    order; one task works on a run. Blank lines outside quotes are skipped, and so
    are lines equal to ``header`` or, without one, each file's first record.
    """
    place = ["file_name", "_gw_block"]
    read = lines.select(
        "*",
        block.alias("_gw_block"),
        F.col("line").rlike(_OPENS).cast("int").alias("_gw_end_0"),
        F.col("line").rlike(_STAYS_OPEN).cast("int").alias("_gw_end_1"),
    )
    in_block = Window.partitionBy(*place).orderBy("line_no")
    read = _last_sure(read, "line_no", place)
    sure, turns = F.lag("_gw_sure").over(in_block), F.coalesce(F.lag("_gw_turns").over(in_block), F.lit(0))
    read = read.withColumns({f"_gw_inside_{begin}": _state(begin, sure, turns) for begin in (0, 1)})

    last = F.max_by(F.struct("_gw_sure", "_gw_turns"), "line_no")
    starts = {begin: F.max(F.when(F.col(f"_gw_inside_{begin}") == 0, F.col("line_no"))) for begin in (0, 1)}
    blocks = read.groupBy(*place).agg(last.alias("_gw_last"), *[start.alias(f"_gw_start_{b}") for b, start in starts.items()])
    ends = {f"_gw_end_{begin}": _state(begin, F.col("_gw_last._gw_sure"), F.col("_gw_last._gw_turns")) for begin in (0, 1)}
    blocks = _last_sure(blocks.withColumns(ends), "_gw_block", ["file_name"])
    of_file = Window.partitionBy("file_name").orderBy("_gw_block")
    begins = _state(0, F.lag("_gw_sure").over(of_file), F.coalesce(F.lag("_gw_turns").over(of_file), F.lit(0)))
    blocks = blocks.withColumn("_gw_open", begins)
    start = F.when(F.col("_gw_open") == 0, F.col("_gw_start_0")).otherwise(F.col("_gw_start_1"))
    earlier = of_file.rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.withColumn("_gw_start", start).select(*place, "_gw_open", F.max("_gw_start").over(earlier).alias("_gw_carried"))

    inside = F.when(F.col("_gw_open") == 0, F.col("_gw_inside_0")).otherwise(F.col("_gw_inside_1"))
    marked = read.join(carried, place).withColumn("_gw_starts", inside == 0)
    started = F.max(F.when(F.col("_gw_starts"), F.col("line_no"))).over(in_block.rowsBetween(Window.unboundedPreceding, 0))
    marked = marked.withColumn("_gw_first", F.coalesce(started, "_gw_carried"))
    blank = F.col("_gw_starts") & (F.col("line") == "")
    if header is None:
        first = F.min(F.when(F.col("_gw_starts") & ~blank, F.col("line_no"))).over(Window.partitionBy(*place))
        marked = marked.withColumn("_gw_header", F.when(F.col("_gw_carried").isNull(), first))
        skipped = blank | F.coalesce(F.col("_gw_first") == F.col("_gw_header"), F.lit(False))
    else:
        skipped = blank | (F.col("_gw_starts") & (F.col("line") == header))
    kept = marked.where(~skipped & F.col("_gw_first").isNotNull())
    return kept.groupBy("file_name", F.col("_gw_first").alias("line_no")).agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]), "\n"
        ).alias("text")
    )


