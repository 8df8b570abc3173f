"""Forecast each country's daily new cases for the coming days.

The history is the current report per (location, day) — late revisions
replace earlier figures — for country rows only.  For every location the
model is a local level plus a damped linear trend:

* level: mean of all daily values, whose weights halve every ``level_days``,
* trend: least-squares slope, with weights that halve every ``trend_days``,
* forecast for day h ahead: level + slope * (lag + sum of damping^i, i=1..h),
  clipped at zero, where ``lag`` moves the level from the mean age of its
  days to the forecast origin.

Everything is a grouped aggregation over (location, day) rows, so every
location is fitted in parallel without collecting any series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatework.plans.epidemic import countries, latest_report_per_day
from slatework.sources.tables import Tables


def daily_series(reports: DataFrame) -> DataFrame:
    """(location, date, new_cases) from the current country reports."""
    current = latest_report_per_day(countries(reports))
    return current.select("location", "date", F.col("new_cases").cast("double"))


def case_forecast(reports: DataFrame, horizon: int = 14, level_days: int = 2,
                  trend_days: int = 4, damping: float = 0.9,
                  as_of: str | None = None) -> DataFrame:
    """``horizon`` daily forecasts per location from its history up to ``as_of``
    (default: each location's last reported day)."""
    series = daily_series(reports).where(F.col("new_cases").isNotNull())
    if as_of is not None:
        series = series.where(F.col("date") <= F.lit(as_of).cast("date"))
    origin = series.groupBy("location").agg(F.max("date").alias("origin"))
    recent = (series.join(origin, on="location")
              .withColumn("t", F.datediff("date", "origin").cast("double")))
    t, y = F.col("t"), F.col("new_cases")
    w, near = F.pow(F.lit(0.5), -t / trend_days), F.pow(F.lit(0.5), -t / level_days)
    stats = recent.groupBy("location", "origin").agg(
        F.sum(w).alias("n"), F.sum(w * t).alias("st"), F.sum(w * y).alias("sy"),
        F.sum(w * t * t).alias("stt"), F.sum(w * t * y).alias("sty"),
        (F.sum(near * y) / F.sum(near)).alias("level"),
        (F.sum(near * t) / F.sum(near)).alias("level_t"))
    slope = F.try_divide(F.col("n") * F.col("sty") - F.col("st") * F.col("sy"),
                         F.col("n") * F.col("stt") - F.col("st") * F.col("st"))
    fitted = stats.select("location", "origin", "level", "level_t",
                          F.coalesce(slope, F.lit(0.0)).alias("slope"))
    ahead = fitted.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    # Sum of damping^i for i = 1..h, in closed form.
    if damping == 1.0:
        damped_steps = F.col("horizon").cast("double")
    else:
        damped_steps = (F.lit(damping) * (1 - F.pow(F.lit(damping), F.col("horizon")))
                        / F.lit(1 - damping))
    prediction = F.col("level") + F.col("slope") * (-F.col("level_t") + damped_steps)
    return ahead.select(
        "location",
        F.col("origin").alias("as_of_date"),
        F.date_add("origin", F.col("horizon")).alias("forecast_date"),
        "horizon",
        F.greatest(prediction, F.lit(0.0)).alias("predicted_new_cases"))


def run_case_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return case_forecast(Tables(spark, data_dir).case_reports())
