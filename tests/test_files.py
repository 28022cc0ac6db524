"""Tests for reading and ingesting CSV files. The malformed lines are synthetic."""

from pathlib import Path

import pytest

from meterhouse.errors import RefusedFileError
from meterhouse.plans.setup import load_zones
from meterhouse.schemas import ZONES
from meterhouse.sources.zone_file import read_zones_csv
from tests.builders import column, write_lines


def test_parses_quoted_zone_labels(spark, tmp_path):
    lines = [
        "header",
        '1,"North","Row, ""The Stacks""",""',
        ' 2 , Île ,"a\\",',
        "3,too,few",
        "x,a,b,c",
        "-- end --",
    ]
    zones_df = read_zones_csv(spark, write_lines(tmp_path / "zones.csv", lines, "\r\n"))
    assert sorted(map(tuple, zones_df.collect())) == [
        (1, "North", 'Row, "The Stacks"', None),
        (2, " Île ", "a\\", None),
    ]


@pytest.mark.parametrize(
    "lines",
    [["7,a,b,c", "07,d,e,f"], ["7,a,b,c", *["bad"] * 9, " ", f"8,{'x' * 101},b,c"]],
    ids=["repeat", "damage"],
)
def test_rejected_zone_file_leaves_dimension_unchanged(warehouse, tmp_path, lines):
    with pytest.raises(RefusedFileError):
        load_zones(warehouse, write_lines(tmp_path / "zones.csv", ["header", *lines]))
    assert column(warehouse.read(ZONES), "location_id") == [1, 2, 3]
