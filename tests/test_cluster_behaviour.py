"""Test cluster-specific behaviour: query plans, scratch data location and recovery from cache loss."""

from __future__ import annotations

import re
from unittest.mock import Mock

import numpy as np
import pytest

from aftercare.models.blocks import CachedBlocks
from aftercare.operators.frames import repartition_small_scan
from aftercare.plans.evaluation.reports import horizon_metrics
from aftercare.plans.silver.jobs import (
    diagnosis_features,
    labs_whole_stay,
    vitals_whole_stay,
)
from aftercare.session import (
    CHECKPOINT_SETTING,
    broadcast_if_small,
    configure,
    new_scratch_path,
    get_shared_dir,
)


@pytest.fixture
def plan_of(capsys, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 1_000)

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_training_blocks_survive_cache_loss(spark):
    with CachedBlocks(
        spark.range(100, numPartitions=3), lambda batch: [batch["id"].to_numpy()]
    ) as blocks:
        blocks.update(lambda block: [2 * block[0]])
        spark.catalog.clearCache()
        assert blocks.total(lambda block: [np.sum(block)]) == [9_900]


def mock_cluster_session(conf):
    sc = Mock(master="yarn", getCheckpointDir=lambda: None)
    return Mock(sparkContext=sc, conf=conf)


def test_scratch_path_uses_configured_checkpoint_dir():
    session = mock_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert new_scratch_path(session, "table").startswith(
        "hdfs:///shared/aftercare-table-"
    )


def test_rejects_cluster_without_shared_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(mock_cluster_session({}))


def test_configure_forces_utc_and_preserves_session_tuning(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    session.conf.set("spark.sql.codegen.hugeMethodLimit", "12345")
    configure(session)
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"
    assert session.conf.get("spark.sql.codegen.hugeMethodLimit") == "12345"


@pytest.mark.parametrize(("max_rows", "broadcast"), [(10, True), (9, False)])
def test_aggregate_is_broadcast_only_within_row_limit(
    spark, many_tasks, plan_of, max_rows, broadcast
):
    df = spark.range(100).selectExpr("id % 10 AS key")
    joined_df = df.join(broadcast_if_small(df.groupBy("key").count(), max_rows), "key")
    assert ("Broadcast" in plan_of(joined_df)) == broadcast
    assert joined_df.filter("count = 10").count() == 100


def test_repartitions_only_scans_with_fewer_partitions_than_cores(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    spark.range(1_000, numPartitions=1).write.parquet(str(tmp_path / "one"))
    spark.range(1_000, numPartitions=num_cores).write.parquet(str(tmp_path / "many"))
    single_file_df, multi_file_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("one", "many")
    )
    assert (
        repartition_small_scan(single_file_df, "id").rdd.getNumPartitions() == num_cores
    )
    assert repartition_small_scan(multi_file_df, "id") is multi_file_df
