"""Explicit schemas of the raw field tables and their expected columns."""

from __future__ import annotations

from pyspark.sql import types as T

LANDINGS_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType(), False),
        T.StructField("start_time", T.StringType()),
        T.StructField("bat_landing_to_food", T.DoubleType()),
        T.StructField("habit", T.StringType()),
        T.StructField("rat_period_start", T.StringType()),
        T.StructField("rat_period_end", T.StringType()),
        T.StructField("seconds_after_rat_arrival", T.DoubleType()),
        T.StructField("risk", T.DoubleType()),
        T.StructField("reward", T.DoubleType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("sunset_time", T.StringType()),
        T.StructField("hours_after_sunset", T.DoubleType()),
        T.StructField("season", T.StringType()),
    ]
)

RAT_WATCH_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType(), False),
        T.StructField("time", T.StringType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("hours_after_sunset", T.DoubleType()),
        T.StructField("bat_landing_number", T.LongType()),
        T.StructField("food_availability", T.DoubleType()),
        T.StructField("rat_minutes", T.DoubleType()),
        T.StructField("rat_arrival_number", T.LongType()),
    ]
)

NIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("night_date", T.DateType(), False),
        T.StructField("sunset_time", T.StringType(), False),
        T.StructField("sunrise_time", T.StringType(), False),
    ]
)

# Columns the study expects in each raw table (the key column excluded).
LANDINGS_EXPECTED = [
    "start_time", "bat_landing_to_food", "habit", "rat_period_start", "rat_period_end",
    "seconds_after_rat_arrival", "risk", "reward", "month", "sunset_time",
    "hours_after_sunset", "season",
]
RAT_WATCH_EXPECTED = [
    "time", "month", "hours_after_sunset", "bat_landing_number", "food_availability",
    "rat_minutes", "rat_arrival_number",
]

SCHEMAS = {"landings": LANDINGS_SCHEMA, "rat_watch": RAT_WATCH_SCHEMA, "nights": NIGHTS_SCHEMA}
