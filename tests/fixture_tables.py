"""Small literal tables for unit tests; place names and rows are made up for the tests."""

from __future__ import annotations

GAZETTEER_ROWS = [
    ("country_mapping", 1, "india", ",,,India"),
    ("country_mapping", 2, "united states", ",,,United States"),
    ("country_mapping", 3, "united kingdom", ",,,United Kingdom"),
    ("country_mapping", 4, "georgia", ",,,Georgia"),
    ("country_mapping", 5, "kenya", ",,,Kenya"),
    ("country_mapping", 6, "réunion", ",,,Réunion"),
    ("state_mapping", 7, "texas", ",,Texas,United States"),
    ("state_mapping", 8, "georgia", ",,Georgia,United States"),
    ("state_mapping", 9, "goa", ",,Goa,India"),
    ("state_mapping", 10, "wales", ",,Wales,United Kingdom"),
    ("state_mapping", 11, "new south wales", ",,New South Wales,Australia"),
    ("state_mapping", 12, "kwazulu-natal", ",,KwaZulu-Natal,South Africa"),
    ("state_mapping", 13, "washington, d.c.", ",,Washington, D.C.,United States"),
    ("state_country_mapping", 14, "texas united states", ",,Texas,United States"),
    ("state_country_mapping", 15, "goa in", ",,Goa,India"),
    ("city_mapping_overall", 16, "mumbai", "Mumbai,Mumbai City,Maharashtra,India"),
    ("city_mapping_overall", 17, "paris", "Paris,Paris,Ile-de-France,France"),
    ("city_mapping_overall", 18, "seoul", "Seoul,,Seoul,Korea, Republic of"),
    ("city_state_mapping", 19, "paris texas", "Paris,Lamar County,Texas,United States"),
    ("city_state_country_mapping", 20, "austin texas united states", "Austin,Travis County,Texas,United States"),
    ("city_mapping_overall", 21, "Mumbai", "Mumbai,Mumbai City,Maharashtra,India"),
]

PAYLOAD_BY_ROW = {r[1]: r[3] for r in GAZETTEER_ROWS}

ALIAS_ROWS = [
    (1, "Bombay", "bombay", "Mumbai", "IN"),
    (2, "Madras", "madras", "Chennai", "IN"),
]

GAZ_SCHEMA = "dictionary string, ord long, name string, mapped_data string"
ALIAS_SCHEMA = "ord long, city_alias string, city_alias_clean string, city string, country_code string"


def gazetteer(spark):
    return spark.createDataFrame(GAZETTEER_ROWS, GAZ_SCHEMA)


def aliases(spark):
    return spark.createDataFrame(ALIAS_ROWS, ALIAS_SCHEMA)


def locations(spark, values):
    return spark.createDataFrame([(v,) for v in values], "user_location string")
