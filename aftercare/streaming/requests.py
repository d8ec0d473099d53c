"""Streaming jobs for scoring requests. The IDs of scored requests are retained to deduplicate retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aftercare.operators import dashboard, requests
from aftercare.operators.frames import union_all
from aftercare.plans.scoring.scorer import Scorer
from aftercare.plans.tables import TableResolver
from aftercare.sources.lake import Lake
from aftercare.streaming.feeds import Feed
from aftercare.streaming.live_table import LiveTable

# One row per request: either its response, or its body and rejection reason.
_OUTCOMES_LOCATION = "live/request_outcomes"


def live_responses(spark: SparkSession, lake: Lake) -> DataFrame:
    return (
        spark.read.parquet(lake.path(_OUTCOMES_LOCATION))
        .filter("reason IS NULL")
        .drop("requested_at", "body", "reason")
    )


def live_quarantine(spark: SparkSession, lake: Lake) -> DataFrame:
    rejected_df = spark.read.parquet(lake.path(_OUTCOMES_LOCATION)).filter(
        "reason IS NOT NULL"
    )
    return rejected_df.select("request_id", "requested_at", "task", "body", "reason")


def live_daily_counts(spark: SparkSession, lake: Lake) -> LiveTable:
    return LiveTable(
        spark, lake.path("live/daily_risk_counts"), ["request_date", "task"]
    )


def start_scoring(spark: SparkSession, lake: Lake, source: Feed) -> StreamingQuery:
    """Score each incoming request once, and quarantine requests that can't be scored."""
    scorer = Scorer(TableResolver(spark, lake))
    parsed_df = requests.parse_requests(source.read(spark, requests.REQUEST_SCHEMA))
    writer = union_all(
        [scorer.responses(parsed_df), requests.get_rejected_requests(parsed_df)]
    ).writeStream.format("parquet")
    return source.start(
        lake,
        "score_requests",
        writer.options(path=lake.path(_OUTCOMES_LOCATION), compression="snappy"),
    )


def start_daily_counts(spark: SparkSession, lake: Lake, source: Feed) -> StreamingQuery:
    """Maintain daily counts of scored requests by risk level. Late requests count towards their request date."""
    scorer = Scorer(TableResolver(spark, lake))
    scored_df = scorer.score_requests(
        requests.parse_requests(source.read(spark, requests.REQUEST_SCHEMA))
    )
    writer = dashboard.daily_risk_counts(scored_df, scorer.cuts).writeStream.outputMode(
        "update"
    )
    return source.start(
        lake,
        "daily_risk_counts",
        writer.foreachBatch(live_daily_counts(spark, lake).write),
    )
