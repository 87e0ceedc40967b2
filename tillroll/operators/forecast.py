"""Forecasting and anomaly flags learned from the daily and hourly revenue history.

Both models are small per-group statistics computed with aggregations: they run on
totals (one row per day and category, or per day and hour), never on raw sales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def iso_weekday(date_col) -> F.Column:
    """ISO day of week of a date: 1 = Monday ... 7 = Sunday."""
    return (F.pmod(F.dayofweek(date_col) + 5, F.lit(7)) + 1).cast("int")


def forecast_category_revenue(category_totals: DataFrame, first_day: dt.date, last_day: dt.date,
                              horizon: int = 7) -> DataFrame:
    """Forecast each category's daily revenue for the ``horizon`` days after ``last_day``.

    Model per category: revenue = weekday level + trend x day index, fitted by
    least squares jointly.  The trend is the slope of revenue on the day index
    after both are centred within each weekday (so the weekly pattern cannot leak
    into it); each weekday's level is then its mean revenue less the trend at its
    mean day.  Days from ``first_day`` to ``last_day`` without a sale count as 0;
    forecasts below 0 are clipped to 0.  Output: ``category``, ``forecast_date``,
    ``forecast_amount``, ``trend_per_day``, ``weekday_effect`` (the weekday's level
    against the category's average level), ``history_days``.
    """
    categories = category_totals.select("category").distinct()
    # Every category gets every day of the history (a generator, not a join).
    grid = categories.select(
        "category", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("sale_date")
    )
    history = (
        grid.join(category_totals.select("category", "sale_date", "total_amount"),
                  on=["category", "sale_date"], how="left")
        .select(
            "category",
            iso_weekday(F.col("sale_date")).alias("weekday"),
            F.coalesce("total_amount", F.lit(0)).cast("double").alias("y"),
            F.datediff(F.col("sale_date"), F.lit(first_day)).cast("double").alias("t"),
        )
    )
    by_weekday = history.groupBy("category", "weekday").agg(
        F.avg("y").alias("y_w"), F.avg("t").alias("t_w"), F.count(F.lit(1)).alias("n_w")
    )
    centred = history.join(by_weekday, on=["category", "weekday"]).select(
        "category", (F.col("y") - F.col("y_w")).alias("dy"), (F.col("t") - F.col("t_w")).alias("dt")
    )
    trend = centred.groupBy("category").agg(
        F.coalesce(F.regr_slope("dy", "dt"), F.lit(0.0)).alias("slope"),
        F.count(F.lit(1)).alias("history_days"),
    )
    levels = by_weekday.join(trend, on="category").select(
        "category", "weekday", "slope", "history_days", "n_w",
        (F.col("y_w") - F.col("slope") * F.col("t_w")).alias("level"),
    )
    overall = levels.groupBy("category").agg(
        (F.sum(F.col("level") * F.col("n_w")) / F.sum("n_w")).alias("mean_level")
    )
    future = categories.select(
        "category",
        F.explode(F.sequence(F.lit(last_day + dt.timedelta(days=1)),
                             F.lit(last_day + dt.timedelta(days=horizon)))).alias("forecast_date"),
    ).withColumn("weekday", iso_weekday(F.col("forecast_date")))
    t = F.datediff(F.col("forecast_date"), F.lit(first_day)).cast("double")
    return (
        future.join(levels, on=["category", "weekday"], how="left")
        .join(overall, on="category", how="left")
        .select(
            "category",
            "forecast_date",
            F.greatest(F.lit(0.0), F.col("level") + F.col("slope") * t).alias("forecast_amount"),
            F.col("slope").alias("trend_per_day"),
            (F.col("level") - F.col("mean_level")).alias("weekday_effect"),
            "history_days",
        )
    )


# Robust z-score above which an hour is flagged, the MAD-to-sigma factor, and the
# smallest departure from the expected level (as a fraction of it) worth flagging.
ANOMALY_THRESHOLD = 3.5
MAD_TO_SIGMA = 1.4826
MIN_RELATIVE_DEPARTURE = 0.25


def hourly_revenue_anomalies(hourly: DataFrame, threshold: float = ANOMALY_THRESHOLD,
                             min_departure: float = MIN_RELATIVE_DEPARTURE) -> DataFrame:
    """Flag hours whose revenue departs from the normal level of their weekday and hour.

    ``hourly`` has ``sale_date``, ``hour`` and ``total_amount``.  The normal level of
    a (weekday, hour) cell is the median over its days, and its spread the median
    absolute deviation (scaled to a standard deviation); an hour is flagged when its
    robust z-score exceeds ``threshold`` in either direction and it is at least
    ``min_departure`` (a fraction) away from the expected level, so that cells with
    few, very similar days do not flag small wobbles.  Cells with a zero spread
    flag nothing.  Output: ``sale_date``, ``hour``, ``weekday``,
    ``total_amount``, ``expected_amount``, ``robust_z``, ``is_anomaly``, ``days_in_cell``.
    """
    cells = hourly.withColumn("weekday", iso_weekday(F.col("sale_date")))
    centre = cells.groupBy("weekday", "hour").agg(
        F.percentile_approx("total_amount", 0.5, 10_000).alias("expected_amount"),
        F.count(F.lit(1)).alias("days_in_cell"),
    )
    with_centre = cells.join(centre, on=["weekday", "hour"])
    spread = with_centre.groupBy("weekday", "hour").agg(
        F.percentile_approx(F.abs(F.col("total_amount") - F.col("expected_amount")), 0.5, 10_000)
        .alias("_mad")
    )
    z = F.try_divide(
        (F.col("total_amount") - F.col("expected_amount")).cast("double"),
        F.col("_mad").cast("double") * MAD_TO_SIGMA,
    )
    return (
        with_centre.join(spread, on=["weekday", "hour"])
        .select(
            "sale_date", "hour", "weekday", "total_amount",
            F.col("expected_amount").cast("double").alias("expected_amount"),
            z.alias("robust_z"),
            F.coalesce(
                (F.abs(z) > threshold)
                & (F.abs(F.col("total_amount") - F.col("expected_amount"))
                   >= F.lit(min_departure) * F.col("expected_amount")),
                F.lit(False),
            ).alias("is_anomaly"),
            "days_in_cell",
        )
    )
