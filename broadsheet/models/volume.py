"""Hourly article volume forecast per category, evaluated on the archive's last week."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    median,
    pmod,
    sequence,
    try_divide,
    when,
)

from broadsheet.functions.categories import TITLE_RULES, CategoryRules, categorise
from broadsheet.functions.times import epoch_hour, hour_start
from broadsheet.sources.articles import with_fetch_day, read_articles
from broadsheet.storage.scratch import materialize

log = logging.getLogger(__name__)

TEST_DAYS = 7


def hourly_series(articles: DataFrame, rules: CategoryRules = TITLE_RULES) -> DataFrame:
    """Return a zero-filled hourly ``actual_count`` per category, covering the archive's UTC days and the test week."""
    group_cols = categorise("title", rules).alias("category"), epoch_hour(
        "fetched_ts"
    ).alias("hour")
    counts = materialize(
        with_fetch_day(articles)
        .groupBy(*group_cols)
        .agg(count("*").alias("actual_count"))
    )
    day = floor(col("hour") / 24)
    first_day, last_day = (
        bound or 0 for bound in counts.agg(F.min(day), F.max(day)).first()
    )
    test_start = last_day - TEST_DAYS + 1
    grid = (
        counts.select("category")
        .distinct()
        .withColumn(
            "day", explode(sequence(lit(min(first_day, test_start)), lit(last_day)))
        )
        .withColumn("hour", explode(sequence(col("day") * 24, col("day") * 24 + 23)))
    )
    series = grid.join(counts, ["category", "hour"], "left").fillna(0, "actual_count")
    return series.withColumns(
        {"hour": col("hour").cast("long"), "is_test": col("day") >= test_start}
    )


def forecast_series(series: DataFrame) -> DataFrame:
    """Return the test hours with a ``forecast`` and a ``constant`` baseline, both fitted on training hours only.

    The expected count is category level x weekday factor x hour factor. Seasonal factors are pooled across
    categories because small ones have too little data to fit their own. The level is the median over days,
    which is robust to spikes, and days with no articles are treated as outages. The forecast is the median
    of a Poisson distribution with that expected count, which minimises absolute error.
    """
    category_window = Window.partitionBy("category")
    train_count = when(~col("is_test"), col("actual_count"))
    observed = col("observed")

    def seasonal_factor(season: Column) -> Column:
        """Return the season's ratio of observed to expected counts, with add-one smoothing for sparse data."""
        season_window = Window.partitionBy(season)
        expected = F.sum(when(observed.isNotNull(), col("mean"))).over(season_window)
        return coalesce(
            (F.sum(observed).over(season_window) + 1) / (expected + 1), lit(1.0)
        )

    rate = coalesce("level", lit(0.0)) * col("weekday_factor") * col("hour_factor")
    poisson_median = floor(rate + 1 / 3 - try_divide(lit(0.02), rate))
    return (
        series.withColumn(
            "observed",
            when(F.sum(train_count).over(Window.partitionBy("day")) > 0, train_count),
        )
        .withColumn(
            "day_mean", avg(observed).over(Window.partitionBy("day", "category"))
        )
        .withColumns(
            {
                "constant": avg(train_count).over(category_window),
                "mean": avg(observed).over(category_window),
            }
        )
        .withColumn("hour_factor", seasonal_factor(pmod("hour", lit(24))))
        .withColumn("weekday_factor", seasonal_factor(pmod("day", lit(7))))
        .withColumn(
            "level",
            median(col("day_mean") / col("weekday_factor")).over(category_window),
        )
        .filter("is_test")
        .select(
            "category",
            hour_start(col("hour")).alias("hour_start"),
            "actual_count",
            greatest(poisson_median.cast("double"), lit(0.0)).alias("forecast"),
            coalesce("constant", lit(0.0)).alias("constant"),
        )
    )


def mean_absolute_errors(forecasts: DataFrame) -> Row:
    """Compute the mean absolute error of the ``forecast`` and of the ``constant`` baseline."""
    errors = (
        avg(F.abs(col(name) - col("actual_count"))).alias(name)
        for name in ("forecast", "constant")
    )
    return forecasts.agg(*errors).first()


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's hourly volume for the archive's last week from the weeks before it."""
    forecasts = materialize(
        forecast_series(hourly_series(read_articles(spark, data_dir)))
    )
    log.info("mean absolute error: %s", mean_absolute_errors(forecasts).asDict())
    return forecasts.drop("constant")
