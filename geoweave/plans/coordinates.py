"""Jobs on messages that were posted with coordinates: place them, and judge the resolvers by them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.functions.place import payload_pieces
from geoweave.operators.attach import PAYLOAD, attach_match, drop_unresolved, expand_place
from geoweave.operators.gazetteer import fold_keys
from geoweave.operators.nearest import nearest_places
from geoweave.operators.sizing import broadcast_if_small, materialize
from geoweave.plans import inputs
from geoweave.session import scratch_path
from geoweave.sources.csv_io import MESSAGE_SCHEMA, PLACE_FIELDS, read_mapped, write_mapped
from geoweave.sources.tables import read_table

LEVELS = ("city", "admin2", "admin1", "country")
PLACED_SCHEMA = T.StructType([*MESSAGE_SCHEMA.fields, T.StructField("source", T.StringType()), *PLACE_FIELDS])


def true_places(points: DataFrame, places: DataFrame) -> DataFrame:
    """``message_id`` and the levels of the place nearest to where the message was posted.

    Written once: it is as long as the table of points and several jobs join it.
    """
    nearest = nearest_places(points, "message_id", places, "place_id")
    named = broadcast_if_small(places.select("place_id", *LEVELS))
    return materialize(nearest.join(named, "place_id").select("message_id", *LEVELS))


def place_messages(msgs: DataFrame, points: DataFrame, places: DataFrame, folded: DataFrame) -> DataFrame:
    """Every message placed by its coordinates, else by its location text; the rest is dropped.

    ``source`` says which of the two it was. A message without usable coordinates, or
    any message while there are no places, goes by its text.
    """
    spot = F.concat_ws(",", *[F.coalesce(level, F.lit("")) for level in LEVELS])
    known = true_places(points, places).select("message_id", spot.alias("_gw_spot"))
    rows = attach_match(msgs.join(broadcast_if_small(known), "message_id", "left"), folded, "hierarchical")
    source = F.when(F.col("_gw_spot").isNotNull(), "coordinates").otherwise("user_location")
    rows = rows.withColumn("source", source).withColumn(PAYLOAD, F.coalesce("_gw_spot", PAYLOAD))
    return expand_place(drop_unresolved(rows)).select(*[f.name for f in PLACED_SCHEMA.fields])


def geotag_coordinates_first(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """All messages placed by coordinates first and by location text otherwise, stored as CSV and read back."""
    placed = place_messages(
        inputs.messages(spark, folder),
        read_table(spark, folder, "msg_points"),
        read_table(spark, folder, "places"),
        fold_keys(inputs.gazetteer(spark, folder)),
    )
    out = output or scratch_path(spark, "placed")
    write_mapped(placed, out)
    return read_mapped(spark, out, PLACED_SCHEMA)


def location_accuracy_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """How often each resolver names the place where a message was really posted, for each level.

    Always eight rows, also when no message has coordinates.
    """
    gaz, aliases = inputs.gazetteer(spark, folder), inputs.aliases(spark, folder)
    truth = true_places(read_table(spark, folder, "msg_points"), read_table(spark, folder, "places"))
    # Only messages with coordinates are compared, so the others leave before the latest version is looked for.
    known = inputs.messages(spark, folder).join(broadcast_if_small(truth), "message_id")
    latest = inputs.latest_versions(known.select("message_id", "ingested_at", "user_location", *LEVELS))
    rows = materialize(latest.groupBy("user_location", *LEVELS).count())
    rows = attach_match(rows, fold_keys(gaz), "hierarchical", out_col="_gw_hierarchical")
    rows = attach_match(rows, gaz, "spans", aliases, out_col="_gw_spans")

    resolvers = [("hierarchical", "_gw_hierarchical"), ("spans", "_gw_spans")]
    cases = []
    for resolver, payload in resolvers:
        for i, level in enumerate(LEVELS):
            piece = F.get(payload_pieces(payload, keep_commas=True), i)
            named = F.coalesce(piece != "", F.lit(False))
            right = named & F.coalesce(piece == F.col(level), F.lit(False))
            cases.append(
                F.struct(F.lit(resolver).alias("resolver"), F.lit(level).alias("level"), named.alias("named"), right.alias("right"))
            )
    counts = rows.select("count", F.inline(F.array(*cases))).groupBy("resolver", "level").agg(
        F.sum("count").alias("messages"),
        F.sum(F.when(F.col("named"), F.col("count"))).alias("compared"),
        F.sum(F.when(F.col("right"), F.col("count"))).alias("agreed"),
    )
    every = spark.createDataFrame([(r, level) for r, _ in resolvers for level in LEVELS], "resolver string, level string")
    filled = every.join(counts, ["resolver", "level"], "left").fillna(0, ["messages", "compared", "agreed"])
    return filled.withColumn("accuracy", F.try_divide(F.col("agreed"), F.col("compared")))
