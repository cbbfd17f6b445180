"""Anomaly detection for drops (silences) and spikes (bursts) in change feed volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_sort,
    avg,
    coalesce,
    col,
    count_if,
    dayofweek,
    explode,
    get,
    greatest,
    hour,
    lag,
    lead,
    least,
    lit,
    log,
    median,
    sequence,
    shiftright,
    signum,
    size,
    sqrt,
    when,
)

from reelhouse.functions.times import interval, seconds_between, tumbling_window_start
from reelhouse.operators.dedupe import count_occurrences
from reelhouse.storage.scratch import spill

SILENCE = "silence"
BURST = "burst"

_HISTORY_DAYS = 14
_MAX_GAP_FILL_HOURS = 3 * 24
_MIN_HOURLY_RATE = 0.05
_SEASONALITY_PRIOR_ROWS = 20

# Median of a squared standard normal variable, used for robust variance estimation.
_MEDIAN_SQUARED_SCORE = 0.455


def _deviance_residual(observed: Column, expected: Column) -> Column:
    """Return the Poisson deviance residual, approximately standard normal for typical counts."""
    half_deviance = when(observed > 0, observed * log(observed / expected)).otherwise(
        0.0
    ) - (observed - expected)
    return signum(observed - expected) * sqrt(2 * greatest(half_deviance, lit(0.0)))


def count_hourly_volume(feed: DataFrame) -> DataFrame:
    """Count the rows `delivered` per table and hour, zero-filling gaps up to the end of the feed.

    Each bucket starts at `hour` and lasts `hours`. Buckets are one hour long, except that the part
    of a gap beyond three days is a single bucket, so a long outage does not lower the baseline.
    """
    one_hour = interval("1 hour")
    active_hours = feed.select(
        "table_name", tumbling_window_start("extracted_at", "1 hour").alias("busy")
    )
    counts = spill(count_occurrences(active_hours, "table_name", "busy"))
    feed_end = counts.agg(F.max("busy")).scalar() + one_hour
    next_active_hour = lead("busy").over(
        Window.partitionBy("table_name").orderBy("busy")
    )
    hours_until_next = (
        seconds_between(col("busy"), coalesce("next_busy", feed_end)) / 3600
    )
    span, offset = col("span"), col("offset")
    return (
        counts.withColumn("next_busy", next_active_hour)
        .withColumn("span", hours_until_next.cast("bigint"))
        .withColumn(
            "offset",
            explode(sequence(lit(0), least(span - 1, lit(_MAX_GAP_FILL_HOURS)))),
        )
        .select(
            "table_name",
            (col("busy") + one_hour * offset).alias("hour"),
            when(offset < _MAX_GAP_FILL_HOURS, 1)
            .otherwise(span - offset)
            .alias("hours"),
            when(offset == 0, col("copies")).otherwise(0).alias("delivered"),
        )
    )


def _with_baseline_level(hourly: DataFrame) -> DataFrame:
    """Add the baseline `level`: the median of each day's mean hourly rate over the last two weeks.

    The median tracks growth and is robust to incidents. Where a table has less than two weeks of
    history, subsequent days are used to fill the window.
    """
    time_window = Window.partitionBy("table_name").orderBy("hour")
    lags = (lag("day_mean", 24 * day + 1) for day in range(_HISTORY_DAYS))
    leads = (lead("day_mean", 24 * day + 24) for day in range(_HISTORY_DAYS))
    daily_means = array_compact(
        array(*(expr.over(time_window) for expr in (*lags, *leads)))
    )
    median_rate = get("days", shiftright(size("days"), 1))
    overall_mean = avg("delivered").over(Window.partitionBy("table_name"))
    level = greatest(coalesce(median_rate, overall_mean), lit(_MIN_HOURLY_RATE))
    return (
        hourly.withColumn(
            "day_mean", avg("delivered").over(time_window.rowsBetween(-23, 0))
        )
        .withColumn("days", array_sort(F.slice(daily_means, 1, _HISTORY_DAYS)))
        .select(*hourly.columns, level.alias("level"))
    )


def _dispersion() -> Column:
    """Estimate each table's overdispersion relative to a Poisson model, robust to incidents.

    The median squared residual works for high-volume tables. Low-volume tables are empty in most
    hours and receive rows in batches (e.g. a film's credits), so the median batch size is used to
    count each batch as one event.
    """
    table_window = Window.partitionBy("table_name")
    delivered = col("delivered")
    median_sq_residual = median(
        _deviance_residual(delivered, col("expected")) ** 2
    ).over(table_window)
    median_batch_size = median(
        when((col("expected") < 1) & (delivered > 0), delivered)
    ).over(table_window)
    return greatest(
        median_sq_residual / _MEDIAN_SQUARED_SCORE, median_batch_size, lit(1.0)
    )


def estimate_expected_volume(hourly: DataFrame) -> DataFrame:
    """Add each hour's baseline `level` and `expected` count, and its table's `dispersion`.

    The expected count is the baseline times an hour-of-week seasonality factor. Seasonality is
    estimated from clipped counts so that bursts do not distort it. Each window holds at most one
    row per hour, regardless of data volume.
    """
    weekday = dayofweek(col("hour").cast("date"))
    hour_of_week_window = Window.partitionBy("table_name", weekday, hour("hour"))

    def smoothed_sum(counts: Column) -> Column:
        return F.sum(counts).over(hour_of_week_window) + _SEASONALITY_PRIOR_ROWS

    level = col("level")
    delivered = col("delivered")
    clipped_count = least(delivered, 3 * level + 3 * sqrt(level) + 1)
    seasonality = smoothed_sum(clipped_count) / smoothed_sum(level)
    effective_hours = when(col("hours") == 1, seasonality).otherwise(col("hours"))
    with_expected = _with_baseline_level(hourly).withColumn(
        "expected", level * effective_hours
    )
    return with_expected.withColumn("dispersion", _dispersion())


def volume_anomalies(feed: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Return one alert per run of hours in which a table's volume is abnormally low or high.

    Consecutive hours below a quarter of or above twice the expected count form a run, which a
    single normal hour does not break. Runs are scored as a whole, since for a low-volume table one
    empty hour is not significant but thirty in a row are. `score` is in standard deviations, and
    its absolute value must reach `threshold`.
    """
    delivered = col("delivered")
    expected = col("expected")
    # Do not flag silences for tables that are normally idle.
    is_silent = (delivered < expected / 4) & (col("level") > _MIN_HOURLY_RATE)
    kind = when(is_silent, SILENCE).when(delivered > expected * 2, BURST)
    time_window = Window.partitionBy("table_name").orderBy("hour")
    prev_kind = lag("kind").over(time_window)
    next_kind = lead("kind").over(time_window)
    is_run_start = ~col("kind").eqNullSafe(prev_kind)
    return (
        estimate_expected_volume(count_hourly_volume(feed))
        .withColumn("kind", kind)
        .withColumn("kind", coalesce("kind", when(prev_kind == next_kind, prev_kind)))
        .withColumn("stretch", count_if(is_run_start).over(time_window))
        .dropna(subset="kind")
        .groupBy("table_name", "kind", "stretch", "dispersion")
        .agg(
            F.min("hour").alias("started_at"),
            F.max(col("hour") + interval("1 hour") * col("hours")).alias("ended_at"),
            F.sum("hours").alias("hours"),
            F.sum(delivered).alias("delivered"),
            F.sum(expected).alias("expected"),
        )
        .withColumn(
            "score", _deviance_residual(delivered, expected) / sqrt("dispersion")
        )
        .where(F.abs("score") >= threshold)
        .drop("stretch", "dispersion")
    )
