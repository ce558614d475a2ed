"""Column builders for place payloads.

A payload is one string ``city,admin2,admin1,country`` in which unknown
levels are empty. Names that themselves contain a comma shift the later
fields when the payload is split at every comma; splitting only at commas
not followed by a space keeps such names whole.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output columns of the expanded payload, pieces 0 to 3.
PLACE_COLUMNS = ("user_city", "user_admin2", "user_admin1", "user_country")

EVERY_COMMA = ","
COMMA_NOT_BEFORE_SPACE = ",(?! )"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_pieces(payload: Column | str, keep_commas: bool = False) -> Column:
    return F.split(_col(payload), COMMA_NOT_BEFORE_SPACE if keep_commas else EVERY_COMMA)


def place_columns(payload: Column | str, keep_commas: bool = False) -> dict[str, Column]:
    """The four level columns; an empty piece is '', a missing one null, extra pieces ignored."""
    pieces = payload_pieces(payload, keep_commas)
    return {name: F.get(pieces, i) for i, name in enumerate(PLACE_COLUMNS)}


def country_field(payload: Column | str, keep_commas: bool = True) -> Column:
    """Piece 3 of the payload, by default split so that names with ', ' stay whole."""
    return F.get(payload_pieces(payload, keep_commas), 3)
