"""Models of counts and choices: do rodents change what bats dare, get and come for?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.timeparse import shift_minutes, time_floor
from cohortlab.operators.glm import LOGISTIC, POISSON, fit, standard_design
from cohortlab.operators.rollup import typed_watch
from cohortlab.plans.study import load_capped
from cohortlab.session import broadcast_if_small, reuse
from cohortlab.sources.readers import read_named

CONTEXT = ["rat_present", "hours_after_sunset", "ctx_food", "ctx_rat_minutes", "ctx_arrivals", "ctx_intensity", "time_since_rat_left"]
OUTCOMES = ["risk_bin", "reward_bin"]
WATCHED = ["rat_arrival_number", "rat_minutes", "food_availability", "hours_after_sunset", "arrivals_before"]
# Observers write 999 rodent minutes when they don't know them.
UNKNOWN_MINUTES = 999
# Half hours up to this count are sent to every task.
MOST_HALF_HOURS = 2_000_000


def outcome_odds(study: DataFrame) -> DataFrame:
    """Logistic models of risk and reward over all rows of a capped study table.

    ``coefficient`` and ``odds_ratio`` are per standard deviation of a feature.
    Constant outcomes have no model.
    """
    design = standard_design(study, CONTEXT, "season_label", OUTCOMES)
    fits = fit(design, OUTCOMES, LOGISTIC)
    rows = [(outcome, feature, design.n, *numbers) for outcome, model in fits.items() for feature, *numbers in model.rows()]
    schema = "outcome string, feature string, n long, coefficient double, std_error double, odds_ratio double, p_value double"
    return study.sparkSession.createDataFrame(rows, schema)


def landing_rates(lines: DataFrame) -> DataFrame:
    """Poisson model of bat landings per watch line, from lines parsed and without replays.

    ``arrivals_before`` is the mean number of rodent arrivals in the half hour
    before the line's own. Errors are widened by the dispersion of the counts.
    Lines without time or count are left out; counts that are all equal to 0
    give no rows.
    """
    lines = reuse(lines.where("time_dt is not null").withColumn("half_hour", time_floor(F.col("time_dt"), 30)))
    before = lines.groupBy("half_hour").agg(F.avg("rat_arrival_number").alias("arrivals_before"))
    before = broadcast_if_small(reuse(before.withColumn("half_hour", shift_minutes(F.col("half_hour"), 30))), MOST_HALF_HOURS)
    minutes = F.when(F.col("rat_minutes") != UNKNOWN_MINUTES, F.col("rat_minutes"))
    counted = lines.where("bat_landing_number >= 0").withColumn("rat_minutes", minutes).join(before, "half_hour", "left")
    design = standard_design(counted, WATCHED, "month_season", ["bat_landing_number"])
    fits = fit(design, ["bat_landing_number"], POISSON)
    rows = [(feature, design.n, *numbers) for model in fits.values() for feature, *numbers in model.rows(scaled=True)]
    found = lines.sparkSession.createDataFrame(rows, "feature string, n long, coefficient double, std_error double, rate_ratio double, p_value double")
    return found


def risk_reward_model(spark: SparkSession, folder: str) -> DataFrame:
    """How rodents and context change the odds that a bat takes a risk or gets food."""
    return outcome_odds(load_capped(spark, folder))


def landing_count_model(spark: SparkSession, folder: str) -> DataFrame:
    """Do fewer bats land while rodents are about?"""
    return landing_rates(typed_watch(read_named(spark, folder, "rat_watch")))
