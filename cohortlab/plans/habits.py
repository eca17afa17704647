"""Which behaviours become more or less frequent while a rodent is present?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.clean import interval_flag
from cohortlab.functions.distributions import chi2_sf_col
from cohortlab.functions.timeparse import parse_local_time
from cohortlab.operators.inference import yates
from cohortlab.operators.ordered import running_min
from cohortlab.operators.ranking import ordered_prefix
from cohortlab.session import reuse
from cohortlab.sources.readers import read_named

# A test needs this many landings expected in each of its four cells.
LEAST_EXPECTED = 5


def false_discovery_rates(tested: DataFrame, key: str, p: str = "p_value", out: str = "q_value") -> DataFrame:
    """``key, out``: the share of false findings among all with a p-value up to the row's own.

    ``tested`` has one row per test, with ``p`` not null.
    """
    values = reuse(tested.groupBy(p).agg(F.count("*").alias("n")))
    tests = values.agg(F.sum("n")).first()[0] or 0
    upto = ordered_prefix(values, [p], "n").withColumn("_share", F.lit(float(tests)) * F.col(p) / (F.col("_before") + F.col("n")))
    least = running_min(upto.select(p, "_share", (-F.col(p)).alias("_down")), ["_down"], "_share", out)
    return tested.select(key, p).join(least.select(p, out), p).select(key, out)


def behaviour_tests(landings: DataFrame) -> DataFrame:
    """Per behaviour code, its landings and shares by exposure, and its test against all other codes.

    Codes are compared in lower case with single blanks. Landings without one
    drop out. A code that is too rare to test has null statistics.
    """
    blank = r"[\s\p{Z}]+"
    code = F.trim(F.regexp_replace(F.lower("habit"), blank, " "))
    times = [parse_local_time(F.col(c)) for c in ("start_time", "rat_period_start", "rat_period_end")]
    coded = landings.select(code.alias("code"), interval_flag(*times).alias("rat_present")).where("code != ''")
    counts = reuse(coded.groupBy("code").agg(F.count_if(F.col("rat_present") == 1).alias("n1"), F.count_if(F.col("rat_present") == 0).alias("n0")))
    all1, all0 = counts.agg(F.sum("n1"), F.sum("n0")).first()
    all1, all0 = F.lit(all1 or 0), F.lit(all0 or 0)
    chi2, expected = yates({"11": F.col("n1"), "10": all1 - F.col("n1"), "01": F.col("n0"), "00": all0 - F.col("n0")})
    shares = [F.try_divide("n1", all1).alias("share1"), F.try_divide("n0", all0).alias("share0")]
    found = reuse(counts.select("*", *shares, F.when(expected >= LEAST_EXPECTED, chi2).alias("chi2")))
    tested = reuse(found.where("chi2 is not null").select("code", chi2_sf_col(F.col("chi2"), F.lit(1)).alias("p_value")))
    return found.join(tested, "code", "left").join(false_discovery_rates(tested, "code"), "code", "left")


def habit_exposure_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Behaviours that bats show more or less often while a rodent is present."""
    return behaviour_tests(read_named(spark, folder, "landings"))
