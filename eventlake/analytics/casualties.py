"""Fatality demographics by event type."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from eventlake.models.events import read_events
from eventlake.models.fatalities import read_fatalities
from eventlake.operators.lookup import lookup
from eventlake.operators.ranking import most_frequent
from eventlake.operators.totals import sum_columns

MAX_PLAUSIBLE_AGE = 120


def demographics(fatalities: DataFrame, events: DataFrame) -> DataFrame:
    """Count deaths by event type, ten-year age band and sex, with each group's most frequent location."""
    age = col("fatality_age")
    age_band = when(age.between(0, MAX_PLAUSIBLE_AGE), (age / 10).cast("int") * 10)
    group_keys = ["event_type", "age_band", "fatality_sex"]
    totals = (
        lookup(fatalities, events.select("event_id", "event_type"), ["event_id"])
        .withColumn("age_band", age_band)
        .groupBy(*group_keys, "fatality_location")
        .agg(
            count("*").alias("deaths"),
            count_if(col("fatality_type") == "D").alias("direct_deaths"),
        )
        .groupBy(*group_keys)
        .agg(
            *sum_columns("deaths", "direct_deaths"),
            most_frequent("fatality_location", "deaths").alias("top_location")
        )
    )
    share = col("deaths") / F.sum("deaths").over(Window.partitionBy("event_type"))
    return totals.select(
        *group_keys,
        "deaths",
        "direct_deaths",
        share.alias("share_of_type"),
        "top_location"
    )


def fatality_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current fatality records by event type, age band and sex."""
    columns = (
        "event_id",
        "fatality_type",
        "fatality_age",
        "fatality_sex",
        "fatality_location",
    )
    fatalities = read_fatalities(spark, data_dir, *columns)
    return demographics(fatalities, read_events(spark, data_dir, "event_type"))
