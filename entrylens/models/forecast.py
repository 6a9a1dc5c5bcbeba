"""Week-ahead forecast of daily sessions per entry page."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HALF_LIFE_DAYS = 7

# Cap daily sessions at this multiple of the page's median, so that a sale does not inflate the next week's forecast.
PEAK_LIMIT = 2


def forecast_sessions(
    page_days: DataFrame, start_date: date, horizon: int = 7, min_history_days: int = 14
) -> DataFrame:
    """Forecast `total_sessions` per entry page from `start_date`, alongside actuals where available.

    The forecast is the page's exponentially smoothed level times a site-wide weekday seasonality factor. Only days
    before `start_date` are used for training, and days without a row are treated as missing, not zero.
    """
    history = _get_weighted_history(
        page_days.filter(F.col("event_date") < start_date), min_history_days
    )
    factor = F.try_divide(F.sum("sessions"), F.sum("median")).alias("factor")
    weekday_factors = F.broadcast(history.groupBy("weekday").agg(factor))
    weight = F.col("weight")
    level = F.try_divide(
        F.sum(weight * F.col("sessions")), F.sum(weight * F.col("factor"))
    ).alias("level")
    return (
        history.join(weekday_factors, "weekday")
        .groupBy("entry_page")
        .agg(level)
        .withColumn(
            "event_date",
            F.explode(F.lit([start_date + timedelta(days) for days in range(horizon)])),
        )
        .withColumn("weekday", F.weekday("event_date"))
        .join(weekday_factors, "weekday", "left")
        .fillna({"factor": 1.0})
        .join(page_days, ["entry_page", "event_date"], "left")
        .select(
            "entry_page",
            "event_date",
            F.col("total_sessions").alias("actual_sessions"),
            F.greatest(F.col("level") * F.col("factor"), F.lit(0.0)).alias(
                "forecast_sessions"
            ),
        )
    )


def _get_weighted_history(page_days: DataFrame, min_history_days: int) -> DataFrame:
    """Return capped daily sessions and decay weights for pages with enough history. Expects one row per page and day."""
    page_window = Window.partitionBy("entry_page")
    median = F.median("total_sessions").over(page_window)
    age_days = F.datediff(F.max("event_date").over(page_window), "event_date")
    return page_days.select(
        "entry_page",
        F.weekday("event_date").alias("weekday"),
        F.least("total_sessions", median * PEAK_LIMIT).alias("sessions"),
        median.alias("median"),
        F.pow(0.5, age_days / HALF_LIFE_DAYS).alias("weight"),
        F.count("*").over(page_window).alias("known_days"),
    ).filter(F.col("known_days") >= min_history_days)
