"""Hourly page view forecasts: site-wide daily and weekly seasonality multiplied by each category's share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.functions.clock import HOUR_S, floor_div
from footfall.models.evaluation import DEFAULT_CUTOFF_S, report_metrics
from footfall.operators.joins import lookup_join, explode_values
from footfall.plans.events import read_events, views
from footfall.storage.scratch import materialize, create_scratch_folder

DAY_HOURS = 24
WEEK_HOURS = 7 * DAY_HOURS
HORIZON_HOURS = 3 * DAY_HOURS
HALF_LIFE_HOURS = 4 * WEEK_HOURS


def forecast_views(
    events: DataFrame,
    model_path: str,
    cut_s: int,
    horizon_hours: int = HORIZON_HOURS,
    half_weight_hours: int = HALF_LIFE_HOURS,
) -> DataFrame:
    """Return the ``forecast`` and actual views for each known category and each hour of the horizon.

    Trains on all views before the cutoff. Category shares use hyperbolic time decay: a view has weight 1/2 when it is
    ``half_weight_hours`` old and 1/3 at twice that age. Squared error is reported for both the forecast and a
    constant baseline equal to the last week's mean.
    """
    if cut_s % HOUR_S:
        raise ValueError("the cut must fall on the hour")
    hour, pv = F.col("hour"), F.col("pv")
    page_views = views(events, "category_id", "ts_s").withColumn(
        "hour", floor_div(F.col("ts_s") - cut_s, HOUR_S)
    )
    hourly_views = materialize(
        page_views.groupBy("category_id", "hour").agg(F.count("*").alias("pv"))
    )
    site_history = materialize(_site_history(hourly_views.where(hour < 0)))

    # Cap traffic spikes at about twice the median for that hour of day, so one spike cannot dominate the shares.
    weight = F.least(F.lit(1.0), 2 * (F.col("usual") + 1) / pv) / (
        1 - hour / half_weight_hours
    )
    weights = site_history.where(pv > 0).withColumn("weight", weight)
    site_total = weights.agg(F.sum(pv * F.col("weight"))).first()[0]
    category_stats = (
        lookup_join(hourly_views, weights.select("hour", "weight"), ["hour"])
        .groupBy("category_id")
        .agg(
            (F.sum(pv * F.col("weight")) / (site_total or 1)).alias("share"),
            (F.sum(F.when(hour >= -WEEK_HOURS, pv).otherwise(0)) / WEEK_HOURS).alias(
                "flat"
            ),
        )
    )
    predictions = (
        explode_values(category_stats, "hour", range(horizon_hours))
        .withColumn(
            "forecast",
            F.col("share")
            * F.get(F.lit(_site_forecast(site_history, horizon_hours)), hour),
        )
        .join(hourly_views, ["category_id", "hour"], "left")
        .fillna({"pv": 0})
    )
    errors = predictions.agg(
        F.sum((F.col("pv") - F.col("forecast")) ** 2).alias("squared_error"),
        F.sum((F.col("pv") - F.col("flat")) ** 2).alias("baseline_squared_error"),
    )
    report_metrics(events.sparkSession, model_path, **errors.first().asDict())
    end_ms = ((hour.cast("bigint") + 1) * HOUR_S + cut_s) * 1000
    return predictions.select(
        "category_id", end_ms.alias("window_end_ms"), "pv", "forecast"
    )


def _site_history(hourly_views: DataFrame) -> DataFrame:
    """Return zero-filled, site-wide hourly ``pv`` for days with views, plus the hour-of-day median (``usual``).

    Hours before the cutoff are negative. The median is used because it is robust to outages and spikes.
    """
    totals = hourly_views.groupBy("hour").agg(F.sum("pv").alias("pv"))
    days = hourly_views.select(floor_div("hour", DAY_HOURS).alias("day")).distinct()
    return (
        explode_values(days, "of_day", range(DAY_HOURS))
        .withColumn("hour", F.col("day") * DAY_HOURS + F.col("of_day"))
        .where(F.col("hour") >= hourly_views.agg(F.min("hour")).scalar())
        .join(totals, "hour", "left")
        .fillna({"pv": 0})
        .withColumn("usual", F.median("pv").over(Window.partitionBy("of_day")))
    )


def _site_forecast(site_history: DataFrame, horizon_hours: int) -> list[float]:
    """Forecast site-wide hourly views as the hour-of-day median times a day-of-week factor."""
    medians = dict(site_history.groupBy("of_day").max("usual").collect())
    by_weekday = site_history.where(F.col("usual") > 0).groupBy(F.pmod("day", F.lit(7)))
    factors = dict(by_weekday.agg(F.median(F.col("pv") / F.col("usual"))).collect())
    return [
        medians.get(hour % DAY_HOURS, 0.0) * factors.get(hour // DAY_HOURS % 7, 1.0)
        for hour in range(horizon_hours)
    ]


@command
def traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    model_path: str | None = None,
    cut_s: int = DEFAULT_CUTOFF_S,
    half_weight_hours: int = HALF_LIFE_HOURS,
) -> DataFrame:
    """Forecast each category's hourly views three days ahead."""
    model_path = model_path or create_scratch_folder(spark, "model")
    return forecast_views(
        read_events(spark, data_dir),
        model_path,
        cut_s,
        half_weight_hours=half_weight_hours,
    )
