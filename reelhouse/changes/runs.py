"""Analysis of the run history of the two scheduled jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    lead,
    least,
    sequence,
    struct,
    unix_date,
    when,
)

from reelhouse.functions.amounts import exact_mean, zero_if_null
from reelhouse.functions.times import epoch_seconds, seconds_between
from reelhouse.operators.asof import asof_join

HOURLY_JOB = "hourly_refresh"
MINUTELY_JOB = "minutely_incremental"
SUCCESS = "success"
FAILED = "failed"

# Schedule interval and runtime limit for each job, in seconds.
INTERVAL_SECONDS = {HOURLY_JOB: 3600, MINUTELY_JOB: 60}
TIME_LIMIT_SECONDS = {HOURLY_JOB: 3600, MINUTELY_JOB: 600}


def match_next_sync(runs: DataFrame) -> DataFrame:
    """Match each hourly refresh to the first minutely sync after it.

    The quality gate compares snapshots with logs, so it is `ready` only if that sync succeeded.
    """
    is_hourly, is_minutely = (
        col("job_id") == job for job in (HOURLY_JOB, MINUTELY_JOB)
    )
    next_cols = (
        col(name).alias(f"next_{name}") for name in ("run_id", "run_time", "state")
    )
    refreshes = runs.where(is_hourly).select("run_id", "deployment_id", "run_time")
    syncs = runs.where(is_minutely).select("deployment_id", *next_cols)
    matched = asof_join(
        refreshes,
        syncs,
        ["deployment_id"],
        "run_time",
        "next_run_time",
        forward=True,
        strict=True,
    )
    return matched.withColumn("ready", col("next_state").eqNullSafe(SUCCESS))


def find_outages(runs: DataFrame) -> DataFrame:
    """Find sequences of unsuccessful runs that include a failure, with their recovery times.

    Unsuccessful runs are grouped by the next successful run of the same job and deployment.
    """
    job_key = ["deployment_id", "job_id"]
    succeeded = col("state").eqNullSafe(SUCCESS)
    unsuccessful = runs.where(~succeeded).select(*job_key, "run_time", "state")
    recoveries = runs.where(succeeded).select(
        *job_key, col("run_time").alias("recovered_at")
    )
    return (
        asof_join(
            unsuccessful,
            recoveries,
            job_key,
            "run_time",
            "recovered_at",
            forward=True,
            strict=True,
        )
        .groupBy(*job_key, "recovered_at")
        .agg(
            F.min("run_time").alias("started_at"),
            count("*").alias("runs"),
            count_if(col("state") == FAILED).alias("failed_runs"),
        )
        .where(col("failed_runs") > 0)
        .select(*job_key, "started_at", "runs", "failed_runs", "recovered_at")
    )


def job_health(runs: DataFrame) -> DataFrame:
    """Summarize outcomes, durations, overruns and missed intervals per deployment, job and day.

    A gap between consecutive runs is split across the days it covers, so days with no runs also
    get a row.
    """

    def lookup_by_job(values_by_job: dict[str, int]) -> Column:
        cases = (
            when(col("job_id") == job, value) for job, value in values_by_job.items()
        )
        return coalesce(*cases)

    job_key = ["deployment_id", "job_id"]
    state = col("state")
    duration = seconds_between(col("run_time"), col("ended_at"))
    interval = floor(
        epoch_seconds(col("run_time")) / lookup_by_job(INTERVAL_SECONDS)
    ).cast("bigint")
    daily_metrics = struct(
        count("*").alias("runs"),
        count_if(state == SUCCESS).alias("succeeded"),
        count_if(state == FAILED).alias("failed"),
        count_if(duration > lookup_by_job(TIME_LIMIT_SECONDS)).alias("overran"),
        count_distinct(interval).alias("served"),
        exact_mean(duration).alias("mean_seconds"),
        F.max(duration).cast("double").alias("max_seconds"),
    )
    active_days = (
        runs.where(col("job_id").isin(*INTERVAL_SECONDS))
        .groupBy(*job_key, col("run_time").cast("date").alias("active"))
        .agg(
            daily_metrics.alias("did"),
            F.min(interval).alias("first"),
            F.max(interval).alias("last"),
        )
    )

    window = Window.partitionBy(job_key)
    active_date = col("active")
    run_date = col("run_date")
    bounds = {
        "first": F.min("first").over(window),
        "last": F.max("last").over(window),
        "idle_until": coalesce(
            lead(active_date).over(window.orderBy(active_date)) - 1, active_date
        ),
    }
    intervals_per_day = (86_400 / lookup_by_job(INTERVAL_SECONDS)).cast("bigint")
    day_start = unix_date(run_date) * intervals_per_day
    expected_runs = (
        least("last", day_start + intervals_per_day - 1)
        - greatest("first", day_start)
        + 1
    )
    count_cols = ("runs", "succeeded", "failed", "overran")
    return (
        active_days.withColumns(bounds)
        .withColumn(
            "run_date",
            explode(sequence(unix_date(active_date), unix_date("idle_until"))),
        )
        .withColumn("run_date", date_from_unix_date(run_date))
        .withColumn("did", when(run_date == active_date, col("did")))
        .select(
            *job_key,
            run_date,
            *(zero_if_null(f"did.{name}").alias(name) for name in count_cols),
            (expected_runs - zero_if_null("did.served")).alias("missed"),
            "did.mean_seconds",
            "did.max_seconds",
        )
    )
