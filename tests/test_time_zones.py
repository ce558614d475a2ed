"""Results do not depend on the session time zone: calendar values are taken in UTC."""

import pytest

from geoweave.plans import exports, monthly, reports

QUERIES = [
    reports.late_messages,
    reports.daily_country_counts,
    reports.country_counts_by_period,
    exports.parse_message_exports,
    monthly.geotag_month_hierarchical,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_same_rows_in_another_session_time_zone(spark, data_root, query):
    folder = f"{data_root}/sf0.001"
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted((tuple(r) for r in query(spark, folder).collect()), key=repr)
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        far = sorted((tuple(r) for r in query(spark, folder).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert far == utc
