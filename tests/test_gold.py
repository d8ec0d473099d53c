from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from aftercare.operators.gold import check_one_row_per_stay
from aftercare.session import create_local_df
from aftercare.sources import catalog, parquet
from tests.builders import HR, make_admission, patient, make_reading
from tests.comparison import collect_sorted_rows

NEW_YEAR = datetime(2159, 1, 1)

INITIAL_TABLES = {
    "patients": [patient(1), patient(2), patient(3), patient(4)],
    "admissions": [
        make_admission(1, 1, "2158-12-20", "2158-12-28"),
        make_admission(2, 2, "2158-06-01", "2158-06-05"),
        make_admission(3, 3, "2156-03-01", "2156-03-05"),
        make_admission(4, 4, "2150-03-01", "2150-03-05"),
    ],
    "chartevents": [
        make_reading(1, HR, "2158-12-20", "70"),
        make_reading(3, HR, "2156-03-01", "60"),
    ],
}
UPDATED_TABLES = {
    "patients": [patient(1), patient(2, dod="2159-02-01"), patient(3), patient(4)],
    "admissions": [
        *INITIAL_TABLES["admissions"],
        make_admission(5, 1, "2159-01-03", "2159-01-08"),
    ],
    "chartevents": [
        *INITIAL_TABLES["chartevents"],
        make_reading(3, HR, "2156-03-01", "100", storetime="2159-01-01"),
    ],
}


def test_interrupted_upsert_can_be_resumed(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    schema = "id int, part string, value int"
    parquet.write_table(
        create_local_df(spark, [(1, "a", 0), (2, "a", 0), (3, "b", 0)], schema),
        path,
        ["part"],
    )
    original_write_table = parquet.write_table

    def write_with_partition_failure(df, target_path, partition_by=()):
        output_df = (
            df.withColumn("value", df.id / 0) if target_path.endswith("part=a") else df
        )
        return original_write_table(output_df, target_path, partition_by)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="DIVIDE_BY_ZERO"
    ):
        patch.setattr(parquet, "write_table", write_with_partition_failure)
        parquet.upsert_rows(
            create_local_df(spark, [(3, "a", 1), (4, "c", 1)], schema),
            path,
            "id",
            ["part"],
        )
    with pytest.raises(RuntimeError, match="stopped midway"):
        parquet.read_table(spark, path)
    parquet.finish_pending_merge(spark, path)
    assert collect_sorted_rows(parquet.read_table(spark, path)) == [
        (1, "a", 0),
        (2, "a", 0),
        (3, "a", 1),
        (4, "c", 1),
    ]


@pytest.mark.parametrize("ids", [[1, 1, 2], [1, 2]])
def test_detects_duplicate_or_missing_stays(spark, ids):
    with pytest.raises(ValueError, match="should have 3"):
        check_one_row_per_stay(
            create_local_df(spark, zip(ids), "hadm_id int"), expected_rows=3
        )
