"""Reports without reference SQL, checked against brute force on small made-up rows."""

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from geoweave.operators.heavy_hitters import heavy_hitters
from geoweave.operators.topk import top_k_per_group
from geoweave.plans.reports import approx_distinct_users, country_changes, home_locations

UTC = dt.timezone.utc


def test_heavy_hitters_bounds(spark):
    rng = random.Random(7)
    # One hot value, a few warm ones, a long tail of rare ones, plus nulls.
    values = ["hot"] * 3000 + [f"warm{i}" for i in range(6) for _ in range(150)] + [f"t{rng.randrange(20000)}" for _ in range(6000)]
    values += [None] * 500
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "user_location string").repartition(7)
    got = {r["user_location"]: r["share_estimate"] for r in heavy_hitters(df, "user_location", 0.01, 0.001).collect()}
    counts = Counter(v for v in values if v is not None)
    total = sum(counts.values())
    for value, n in counts.items():
        share = n / total
        if share >= 0.01:
            assert value in got
        if value in got:
            assert share >= 0.009 and abs(got[value] - share) <= 0.001
    assert None not in got


def test_top_k_per_group_matches_sorting(spark):
    rng = random.Random(3)
    rows = [(f"c{rng.randrange(3)}", f"city{i}", rng.randrange(5)) for i in range(400)]
    df = spark.createDataFrame(rows, "user_country string, user_city string, messages long")
    order = [F.col("messages").desc(), F.col("user_city").asc()]
    got = sorted(tuple(r) for r in top_k_per_group(df, ["user_country"], order, 10, ["user_city"], buckets=8).collect())
    expected = []
    by_country = defaultdict(list)
    for c, city, n in rows:
        by_country[c].append((-n, city))
    for c, items in by_country.items():
        for rank, (neg, city) in enumerate(sorted(items)[:10], start=1):
            expected.append((c, city, -neg, rank))
    assert got == sorted(expected)


def _current_rows(spark, rows):
    return spark.createDataFrame(
        rows, "user_id long, message_id long, created_at timestamp, user_country string, state_abbreviation string"
    )


def test_country_changes_across_blocks_and_nulls(spark):
    base = dt.datetime(2021, 1, 1, tzinfo=UTC)
    rng = random.Random(11)
    rows = []
    for user in range(5):
        for m in range(60):
            when = base + dt.timedelta(minutes=rng.randrange(60 * 72))
            country = rng.choice(["A", "B", None, ""])
            rows.append((user, user * 1000 + m, when, country, None))
    got = {r["user_id"]: r["changes"] for r in country_changes(_current_rows(spark, rows)).collect()}
    expected = {}
    for user in range(5):
        seq = sorted((r[2], r[1], r[3]) for r in rows if r[0] == user)
        changes = sum(1 for a, b in zip(seq, seq[1:]) if a[2] != b[2])
        if changes:
            expected[user] = changes
    assert got == expected


def test_home_location_ties(spark):
    def t(day):
        return dt.datetime(2021, 1, day, tzinfo=UTC)

    rows = [
        (1, 1, t(1), "X", "b"), (1, 2, t(2), "X", "b"), (1, 3, t(3), "X", "a"), (1, 4, t(1), "X", "a"),
        (2, 5, t(1), "X", "b"), (2, 6, t(1), "X", "a"),
        (3, 7, t(5), "X", "z"), (3, 8, t(1), "X", "a"),
    ]
    got = {r["user_id"]: (r["home"], r["home_messages"], r["messages"]) for r in home_locations(_current_rows(spark, rows)).collect()}
    assert got == {1: ("a", 2, 4), 2: ("a", 1, 2), 3: ("z", 1, 2)}


def test_approx_distinct_users_exact_when_small(spark):
    import pandas as pd

    rng = random.Random(5)
    rows = []
    for g in range(150):
        n = g + 1 if g < 120 else rng.randrange(2000, 30000)
        rows += [(f"c{g}", rng.randrange(10**15) * 2 + i) for i in range(n)]
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["user_country", "user_id"])).repartition(5)
    got = {r["user_country"]: r["users_estimate"] for r in approx_distinct_users(df, "user_country").collect()}
    exact = Counter()
    for key, users in pd.DataFrame(rows, columns=["k", "u"]).groupby("k")["u"].nunique().items():
        exact[key] = users
    for key, n in exact.items():
        if n < 100:
            assert got[key] == n
        assert abs(got[key] - n) <= 0.05 * n


def test_approx_top_locations_bounds_on_the_tables(spark, data_root):
    from compare import duckdb_rows
    from geoweave.plans.reports import approx_top_locations

    folder = f"{data_root}/sf0.01"
    _, exact = duckdb_rows(
        folder,
        "SELECT user_location, count(*) / sum(count(*)) OVER () AS share FROM msgs WHERE user_location IS NOT NULL GROUP BY 1",
    )
    shares = dict(exact)
    got = {r["user_location"]: r["share_estimate"] for r in approx_top_locations(spark, folder).collect()}
    for value, share in shares.items():
        if share >= 0.01:
            assert value in got
    for value, estimate in got.items():
        assert shares[value] >= 0.009 and abs(estimate - shares[value]) <= 0.001


def test_country_changes_on_the_tables(spark, data_root):
    from compare import duckdb_rows
    from geoweave.plans.reports import users_changing_country
    from geoweave.plans.reference_sql import CURRENT

    folder = f"{data_root}/sf0.01"
    _, expected = duckdb_rows(
        folder,
        CURRENT
        + """, ordered AS (
  SELECT user_id, user_country, lag(user_country) OVER (PARTITION BY user_id ORDER BY created_at, message_id) AS prev,
         row_number() OVER (PARTITION BY user_id ORDER BY created_at, message_id) AS rn FROM current)
SELECT user_id, sum(CASE WHEN rn > 1 AND prev IS DISTINCT FROM user_country THEN 1 ELSE 0 END) AS changes,
       count(DISTINCT user_country) AS countries
FROM ordered GROUP BY user_id HAVING changes > 0""",
    )
    got = sorted(tuple(r) for r in users_changing_country(spark, folder).collect())
    assert got == sorted(tuple(int(v) for v in r) for r in expected)


def test_heavy_hitters_bounds_with_reductions(spark):
    rng = random.Random(9)
    # Made-up values: a long tail of distinct values forces the per-task counter reduction.
    values = ["hot"] * 12000 + [f"warm{i}" for i in range(5) for _ in range(3600)] + [f"t{i}" for i in range(30000)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "user_location string").coalesce(1)
    got = {r["user_location"]: r["share_estimate"] for r in heavy_hitters(df, "user_location", 0.05, 0.01).collect()}
    total = len(values)
    counts = Counter(values)
    for value, n in counts.items():
        share = n / total
        if share >= 0.05:
            assert value in got
        if value in got:
            assert share >= 0.04 and abs(got[value] - share) <= 0.01


def test_approx_distinct_users_on_the_tables(spark, data_root):
    from geoweave.plans.reports import approx_distinct_users_by_country, distinct_users_by_country

    folder = f"{data_root}/sf0.01"
    exact = {r["user_country"]: (r["users"], r["messages"]) for r in distinct_users_by_country(spark, folder).collect()}
    got = {r["user_country"]: (r["users_estimate"], r["messages"]) for r in approx_distinct_users_by_country(spark, folder).collect()}
    assert set(got) == set(exact)
    for country, (users, messages) in exact.items():
        estimate, got_messages = got[country]
        assert got_messages == messages
        assert estimate == users if users < 100 else abs(estimate - users) <= 0.05 * users
