"""The run over raw export files against the parsed rows resolved one by one."""

import os

import pytest

from geoweave.operators.attach import geotag
from geoweave.plans import inputs, monthly
from geoweave.plans.exports import parse_message_exports


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_one_mapped_file_per_month(spark, data_root, scratch, tables):
    folder = f"{data_root}/{tables}"
    parsed = parse_message_exports(spark, folder, f"{scratch}/quarantine")
    expected = geotag(parsed, inputs.prepared(spark, folder)).select(*[f.name for f in monthly.EXPORT_SCHEMA])
    expected = sorted(map(tuple, expected.collect()), key=repr)
    months = sorted({row[6] for row in expected})
    found = monthly.map_export_files(spark, folder, output=f"{scratch}/mapped")
    assert found.columns == [f.name for f in monthly.EXPORT_SCHEMA]
    assert sorted(map(tuple, found.collect()), key=repr) == expected
    assert sorted(f for f in os.listdir(f"{scratch}/mapped") if f[0] != ".") == [f"mapped_msgs_{month}.csv" for month in months]
    # A later run over some months replaces these and leaves the others.
    again = monthly.map_export_files(spark, folder, months[0], months[1], output=f"{scratch}/mapped")
    assert sorted(map(tuple, again.collect()), key=repr) == expected


def test_months_outside_the_range_stay_out(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    found = monthly.map_export_files(spark, folder, "2021_02", "2021_03", output=f"{scratch}/mapped")
    assert {r["period"] for r in found.select("period").distinct().collect()} <= {"2021_02", "2021_03"}
