"""Raw export files to typed message rows, with bad records set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoweave.session import scratch_path
from geoweave.sources.csv_io import write_quarantine
from geoweave.sources.exports import export_records, invalid_rows, parse_records, valid_rows
from geoweave.sources.tables import read_table


def parse_lines(lines: DataFrame, quarantine: str) -> DataFrame:
    """Valid message rows of the export lines; invalid records are written to ``quarantine``.

    The parsed records are checkpointed once so the valid and the quarantined
    rows come from a single pass over the lines.
    """
    from geoweave.operators.sizing import materialize

    parsed = materialize(parse_records(export_records(lines)))
    write_quarantine(invalid_rows(parsed), quarantine)
    return valid_rows(parsed)


def parse_message_exports(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Typed message rows from the raw export lines, with period, file and first line number."""
    return parse_lines(read_table(spark, folder, "export_lines"), quarantine or scratch_path(spark, "quarantine"))
