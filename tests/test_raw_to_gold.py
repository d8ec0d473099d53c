from __future__ import annotations

from pathlib import Path

import pytest

from aftercare import Lake
from aftercare.operators.gold import pack_feature_columns
from aftercare.plans.raw_to_gold import HOSPITAL_EXPORTS, run_raw_to_gold
from aftercare.sources import catalog
from tests.builders import make_dirty_tables, write_export
from tests.comparison import collect_sorted_rows

# Drop empty strings because CSV exports can't distinguish them from nulls.
TABLES = {
    name: [
        {column: value for column, value in row.items() if value != ""} for row in rows
    ]
    for name, rows in make_dirty_tables().items()
}


@pytest.fixture
def lake(tmp_path):
    lake = Lake(str(tmp_path / "from_csv"))
    for export in HOSPITAL_EXPORTS:
        write_export(lake, export.name, TABLES[export.name])
    return lake


def list_parquet_files(lake, location):
    return set(Path(lake.path(location)).rglob("*.parquet"))


def test_bronze_validation_failure_blocks_silver_tables(spark, lake):
    run_raw_to_gold(spark, lake, stop_after="bronze_patients")
    write_export(lake, "patients", TABLES["patients"][1:])
    with pytest.raises(ValueError, match="patients"):
        run_raw_to_gold(spark, lake)
    assert not Path(lake.path("silver")).exists()
    rerun_summary_df = run_raw_to_gold(spark, lake, stop_after="bronze_validation")
    assert (
        dict(collect_sorted_rows(rerun_summary_df, "stage", "row_count"))[
            "bronze_patients"
        ]
        == len(TABLES["patients"]) - 1
    )
