"""How far the exposure effects depend on choices that the study could have made otherwise.

Landings are tallied once by value. Every combination of choices is a sum of
such tallies, so the cost of 16 combinations is one pass over the landings.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.clean import as_double, binarize, guarded_ratio, interval_flag
from cohortlab.functions.timeparse import parse_local_time
from cohortlab.operators.quantiles import tallied_quantiles
from cohortlab.operators.ranking import join_on_keys, ordered_prefix
from cohortlab.plans.nights import METRICS
from cohortlab.plans.quality import MAX_REPEATED_HASHES, repeated_rows
from cohortlab.session import broadcast_if_small, reuse
from cohortlab.sources.readers import read_named

# Each choice: the study's own way first, then the other one.
CHOICES = {
    "copies": ("kept", "dropped"),
    "exposure": ("absent", "excluded"),
    "outcomes": ("zero", "unknown"),
    "outliers": ("capped", "raw"),
}
TIMES = ["start_time", "rat_period_start", "rat_period_end"]
CAPPED = ["bat_landing_to_food", "efficiency"]


def _tallies(raw: DataFrame) -> DataFrame:
    """``metric, value, n1, n0`` and, per choice, whether only the study's own way uses those rows."""
    copies = reuse(repeated_rows(raw).select("row_id", F.lit(True).alias("copy")))
    typed = raw.select(
        "row_id",
        *[parse_local_time(F.col(c)).alias(c) for c in TIMES],
        as_double("bat_landing_to_food").alias("bat_landing_to_food"),
        binarize("risk").alias("risk_bin"), binarize("reward").alias("reward_bin"),
        as_double("risk").isNull().alias("no_risk"), as_double("reward").isNull().alias("no_reward"),
    )
    rows = typed.join(broadcast_if_small(copies, MAX_REPEATED_HASHES), "row_id", "left")
    times = [F.col(c) for c in TIMES]
    efficiency = guarded_ratio(F.col("reward_bin"), F.col("bat_landing_to_food"))
    values = [
        (F.col("bat_landing_to_food"), F.lit(False)), (efficiency, F.col("no_reward")),
        (F.col("risk_bin"), F.col("no_risk")), (F.col("reward_bin"), F.col("no_reward")),
    ]
    entries = [
        F.struct(F.lit(m).alias("metric"), v.cast("double").alias("value"), unknown.alias("only_outcomes"))
        for m, (v, unknown) in zip(METRICS, values)
    ]
    long = rows.select(
        F.coalesce("copy", F.lit(False)).alias("only_copies"),
        (times[0].isNull() | times[1].isNull() | times[2].isNull()).alias("only_exposure"),
        interval_flag(*times).alias("exposed"),
        F.inline(F.array(*entries)),
    )
    flags = ["only_copies", "only_exposure", "only_outcomes"]
    return long.where("value is not null").groupBy(*flags, "metric", "value").agg(
        F.count_if(F.col("exposed") == 1).alias("n1"), F.count_if(F.col("exposed") == 0).alias("n0"))


def _added(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys, "metric", "value").agg(F.sum("n1").alias("n1"), F.sum("n0").alias("n0")).withColumn("n", F.col("n1") + F.col("n0"))


def effects_by_choice(raw: DataFrame) -> DataFrame:
    """Exposed and unexposed means and Cliff's delta per metric, for all 16 combinations of ``CHOICES``.

    Combinations without values have counts of 0 and null statistics, also when
    the table is empty.
    """
    rows = _tallies(raw)
    sets = list(CHOICES)[:3]
    for name in sets:
        own, other = (F.lit(way) for way in CHOICES[name])
        rows = rows.withColumn(name, F.explode(F.when(F.col(f"only_{name}"), F.array(own)).otherwise(F.array(own, other))))
    uncapped = reuse(_added(rows, sets))

    groups = [*sets, "metric"]
    quartiles = tallied_quantiles(uncapped.where(F.col("metric").isin(CAPPED)), "value", "n", [0.25, 0.75], groups)
    at = lambda p: F.max(F.when(F.col("prob") == p, F.col("value")))
    fences = quartiles.groupBy(*groups).agg(at(0.25).alias("q1"), at(0.75).alias("q3"))
    reach = (F.col("q3") - F.col("q1")) * 1.5
    # At most one row per combination and capped metric. Metrics without fences keep their values.
    fenced = join_on_keys(uncapped, F.broadcast(fences), groups, "left")
    clipped = fenced.withColumn("value", F.least(F.greatest("value", F.col("q1") - reach), F.col("q3") + reach))
    clipped = fenced.where("q1 is null").unionByName(clipped.where("q1 is not null")).drop("q1", "q3")
    own, other = CHOICES["outliers"]
    both = clipped.withColumn("outliers", F.lit(own)).unionByName(uncapped.withColumn("outliers", F.lit(other)))

    keys = [*CHOICES, "metric"]
    ranked = ordered_prefix(_added(both, list(CHOICES)), ["value"], "n", keys)
    n1, n0 = F.col("n1").cast("double"), F.col("n0").cast("double")
    # Twice the exposed rows' midranks, which count from 1.
    ranks = F.sum(n1 * (2 * F.col("_before") + F.col("n") + 1))
    sums = ranked.groupBy(*keys).agg(
        F.sum("n1").alias("n1"), F.sum("n0").alias("n0"), F.sum(n1 * F.col("value")).alias("s1"), F.sum(n0 * F.col("value")).alias("s0"), ranks.alias("ranks"))
    every = raw.sparkSession.createDataFrame(list(product(*CHOICES.values(), METRICS)), ", ".join(f"{k} string" for k in keys))
    count = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    return every.join(F.broadcast(sums), keys, "left").select(
        *keys, count("n1"), count("n0"),
        F.try_divide("s1", n1).alias("mean1"), F.try_divide("s0", n0).alias("mean0"),
        F.try_divide(F.col("ranks") - n1 * (n1 + 1) - n1 * n0, n1 * n0).alias("cliffs_delta"),
    )


def sensitivity_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Do the study's exposure effects hold under other choices of rows, outcomes and capping?"""
    return effects_by_choice(read_named(spark, folder, "landings"))
