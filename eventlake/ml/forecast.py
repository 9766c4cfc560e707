"""Forecast next year's event counts by state and month.

Counts at this granularity are bursty, since one episode can produce a hundred events. The forecast is
therefore the product of three factors, each estimated from far more data than one state's previous year:
the recent annual total, the state's share of that total, and the month's share of the state's events.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, sequence, when

from eventlake.models.events import read_events
from eventlake.operators.totals import sum_or_zero
from eventlake.storage.scratch import checkpoint_and_measure

RECENT_YEARS = 5

# Half-life of the exponential decay applied to events when estimating the shares.
HALF_LIFE_YEARS = 25

# Pseudo-count that shrinks each state's seasonality towards the seasonality across all states.
SEASON_PRIOR_EVENTS = 500


def forecast_year(events: DataFrame, year: int) -> DataFrame:
    """Forecast ``year`` from earlier events, alongside its ``actual`` counts and the previous year's."""
    age = year - F.year("begin_at")
    monthly_counts = (
        events.dropna(subset=["state", "begin_at"])
        .groupBy("state", F.month("begin_at").alias("month"))
        .agg(
            count_if(age == 0).alias("actual"),
            count_if(age == 1).alias("year_before"),
            count_if(age.between(1, RECENT_YEARS)).alias("recent"),
            sum_or_zero(when(age > 0, F.pow(0.5, age / HALF_LIFE_YEARS))).alias(
                "history"
            ),
        )
    )
    weight = col("history")
    monthly_counts, totals = checkpoint_and_measure(
        monthly_counts,
        recent=sum_or_zero("recent"),
        **{
            f"month_{month}": sum_or_zero(when(col("month") == month, weight))
            for month in range(1, 13)
        },
    )
    month_weights = [totals[f"month_{month}"] for month in range(1, 13)]
    total_weight = sum(month_weights) or 1.0
    prior_share = lit([month_weight / total_weight for month_weight in month_weights])[
        col("month") - 1
    ]

    state_weight = col("state_history")
    state_month_grid = (
        monthly_counts.groupBy("state")
        .agg(F.sum(weight).alias("state_history"))
        .filter(state_weight > 0)
        .withColumn("month", explode(sequence(lit(1), lit(12))))
    )
    month_share = (weight + SEASON_PRIOR_EVENTS * prior_share) / (
        state_weight + SEASON_PRIOR_EVENTS
    )
    forecast = (
        totals["recent"] / RECENT_YEARS * (state_weight / total_weight) * month_share
    )
    return (
        state_month_grid.join(monthly_counts, ["state", "month"], "left")
        .fillna(0)
        .select("state", "month", "actual", "year_before", forecast.alias("forecast"))
    )


def monthly_forecast(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Forecast each state's monthly event counts one year ahead, backtested on the archive's last year."""
    return forecast_year(read_events(spark, data_dir, "state", "begin_at"), year)
