"""Cohort summaries: sizes, frequencies, medians, intervals, box plots,
binned counts, correlations, samples, ranks and trends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.functions.clean import NIGHT_BINS, as_double, binarize, interval_flag, log1p_target, month_to_season, night_bin
from cohortlab.functions.timeparse import parse_local_time
from cohortlab.operators.describe import binned_counts, box_stats, correlation_matrix, mean_ci, value_counts
from cohortlab.operators.quantiles import approx_quantiles, exact_quantiles, unpivot_columns
from cohortlab.operators.ordered import midranks
from cohortlab.operators.ranking import bounded_sample
from cohortlab.plans.sqltext import sql_bin, sql_num, sql_season, sql_time, study_ctes
from cohortlab.plans.study import load_capped
from cohortlab.sources.readers import read_named

CORRELATED = [
    "bat_landing_to_food", "efficiency", "seconds_after_rat_arrival", "hours_after_sunset",
    "ctx_food", "ctx_rat_minutes", "ctx_intensity",
]


def exposed_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw landings with ``rat_present``, 0/1 outcomes and the month's season."""
    raw = read_named(spark, folder, "landings")
    return raw.select(
        "*",
        interval_flag(
            parse_local_time(F.col("start_time")),
            parse_local_time(F.col("rat_period_start")),
            parse_local_time(F.col("rat_period_end")),
        ).alias("rat_present"),
        binarize("risk").alias("risk_bin"),
        binarize("reward").alias("reward_bin"),
        month_to_season(F.col("month")).alias("season_label"),
    )


_PRESENT = (
    f"(CASE WHEN {sql_time('start_time')} BETWEEN {sql_time('rat_period_start')} "
    f"AND {sql_time('rat_period_end')} THEN 1 ELSE 0 END)"
)
_EXPOSED = f"""x AS (SELECT *, {_PRESENT} AS rat_present, {sql_bin('risk')} AS risk_bin,
       {sql_bin('reward')} AS reward_bin, {sql_season('month')} AS season_label FROM landings)"""


def cohort_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Landings per exposure cohort and their share of all rows."""
    return value_counts(exposed_landings(spark, folder), "rat_present")


COHORT_SIZES_SQL = f"""WITH {_EXPOSED}
SELECT rat_present, count(*) AS n, count(*) / (SELECT count(*) FROM landings) AS share
FROM x GROUP BY rat_present"""


def habit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each exact behaviour code, nulls included."""
    return value_counts(read_named(spark, folder, "landings"), "habit")


HABIT_COUNTS_SQL = """
SELECT habit, count(*) AS n, count(*) / (SELECT count(*) FROM landings) AS share
FROM landings GROUP BY habit"""


def season_level_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null season labels and rows without a label."""
    s = month_to_season(F.col("month"))
    return read_named(spark, folder, "landings").agg(
        F.count_distinct(s).alias("n_levels"), F.count_if(s.isNull()).alias("n_null_label")
    )


SEASON_LEVEL_COUNT_SQL = f"""
SELECT count(DISTINCT {sql_season('month')}) AS n_levels,
       count(*) FILTER (WHERE {sql_season('month')} IS NULL) AS n_null_label
FROM landings"""


def median_delay_by_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolated median of capped delay per exposure cohort."""
    return median_delay_frame(load_capped(spark, folder))


def median_delay_frame(capped: DataFrame) -> DataFrame:
    """``median_delay_by_exposure`` of a capped study table."""
    q = exact_quantiles(capped, "bat_landing_to_food", [0.5], by=["rat_present"])
    return q.select("rat_present", "n", F.col("value").alias("median_delay"))


MEDIAN_DELAY_BY_EXPOSURE_SQL = f"""WITH {study_ctes()}
SELECT rat_present, count(bat_landing_to_food) AS n, median(bat_landing_to_food) AS median_delay
FROM study WHERE bat_landing_to_food IS NOT NULL GROUP BY rat_present"""


def exposure_outcome_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Exposure by risk and by reward counts over observed levels, zero-filled."""
    x = exposed_landings(spark, folder)
    cells = []
    for outcome, col in (("risk", "risk_bin"), ("reward", "reward_bin")):
        for v in (0, 1):
            cells.append((outcome, v, F.count_if(F.col(col) == v).alias(f"{outcome}_{v}")))
    per_group = x.groupBy("rat_present").agg(*[c for _, _, c in cells])
    long = per_group.select(
        "rat_present",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(o).alias("outcome"), F.lit(v).alias("outcome_value"), F.col(f"{o}_{v}").alias("n"))
                    for o, v, _ in cells
                ]
            )
        ).alias("c"),
    ).select("c.outcome", "rat_present", "c.outcome_value", "c.n")
    seen = Window.partitionBy("outcome", "outcome_value")
    return long.withColumn("_seen", F.sum("n").over(seen)).where(F.col("_seen") > 0).drop("_seen")


EXPOSURE_OUTCOME_CROSSTAB_SQL = f"""WITH {_EXPOSED},
c AS (SELECT 'risk' AS outcome, rat_present, risk_bin AS outcome_value FROM x
      UNION ALL SELECT 'reward', rat_present, reward_bin FROM x),
lv AS (SELECT DISTINCT outcome, outcome_value FROM c),
rp AS (SELECT DISTINCT rat_present FROM x)
SELECT lv.outcome, rp.rat_present, lv.outcome_value,
       (SELECT count(*) FROM c WHERE c.outcome = lv.outcome AND c.rat_present = rp.rat_present
          AND c.outcome_value = lv.outcome_value) AS n
FROM lv, rp"""


def mean_ci_by_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Mean risk and reward with 95% normal intervals per exposure cohort."""
    return mean_ci(exposed_landings(spark, folder), ["rat_present"], {"risk": "risk_bin", "reward": "reward_bin"})


def _mean_ci_sql(by: str, where: str = "") -> str:
    parts = []
    for metric, col in (("risk", "risk_bin"), ("reward", "reward_bin")):
        parts.append(
            f"SELECT '{metric}' AS metric, {by}, count(*) AS n, avg({col}) AS mean, "
            f"stddev_samp({col}) / sqrt(count(*)) AS se, 1.96 * stddev_samp({col}) / sqrt(count(*)) AS half_width "
            f"FROM x {where} GROUP BY {by}"
        )
    return f"WITH {_EXPOSED} " + " UNION ALL ".join(parts)


MEAN_CI_BY_EXPOSURE_SQL = _mean_ci_sql("rat_present")


def mean_ci_by_season_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Mean risk and reward with 95% intervals by season and exposure."""
    x = exposed_landings(spark, folder).where(F.col("season_label").isNotNull())
    return mean_ci(x, ["season_label", "rat_present"], {"risk": "risk_bin", "reward": "reward_bin"})


MEAN_CI_BY_SEASON_EXPOSURE_SQL = _mean_ci_sql("season_label, rat_present", "WHERE season_label IS NOT NULL")


def box_stats_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers of capped delay by exposure, and by season and exposure."""
    return box_stats_frame(load_capped(spark, folder))


def box_stats_frame(capped: DataFrame) -> DataFrame:
    """``box_stats_delay`` of a capped study table."""
    both = capped.select(
        "bat_landing_to_food",
        F.explode(
            F.array(
                F.struct(F.lit(None).cast("string").alias("season_label"), F.col("rat_present").alias("rat_present")),
                F.when(
                    F.col("season_label").isNotNull(),
                    F.struct(F.col("season_label").alias("season_label"), F.col("rat_present").alias("rat_present")),
                ),
            )
        ).alias("g"),
    ).where(F.col("g").isNotNull()).select("g.season_label", "g.rat_present", "bat_landing_to_food")
    return box_stats(both, "bat_landing_to_food", ["season_label", "rat_present"])


BOX_STATS_DELAY_SQL = f"""WITH {study_ctes()},
g AS (SELECT CAST(NULL AS VARCHAR) AS season_label, rat_present, bat_landing_to_food AS v FROM study
      UNION ALL SELECT season_label, rat_present, bat_landing_to_food FROM study WHERE season_label IS NOT NULL),
q AS (SELECT season_label, rat_present, count(v) AS n, quantile_cont(v, 0.25) AS q1, median(v) AS median,
             quantile_cont(v, 0.75) AS q3
      FROM g WHERE v IS NOT NULL GROUP BY season_label, rat_present)
SELECT q.season_label, q.rat_present, q.n, q.q1, q.median, q.q3,
       least(min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)), q1) AS whisker_low,
       greatest(max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)), q3) AS whisker_high,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN g ON g.season_label IS NOT DISTINCT FROM q.season_label AND g.rat_present = q.rat_present
WHERE v IS NOT NULL
GROUP BY q.season_label, q.rat_present, q.n, q.q1, q.median, q.q3"""


def night_bin_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Landings per season and time-of-night bin, zero-filled, with stacked offsets."""
    raw = read_named(spark, folder, "landings")
    return night_bin_frame(raw.select(month_to_season(F.col("month")).alias("season_label"), "hours_after_sunset"))


def night_bin_frame(landings: DataFrame) -> DataFrame:
    """``night_bin_counts`` of landings with ``season_label`` and ``hours_after_sunset``."""
    label, _ = night_bin(F.col("hours_after_sunset"))
    x = landings.select("season_label", label.alias("night_bin"))
    return binned_counts(x, "season_label", "night_bin", [(n, o) for n, o, _, _ in NIGHT_BINS])


NIGHT_BIN_COUNTS_SQL = f"""
WITH x AS (SELECT {sql_season('month')} AS season_label, {sql_num('hours_after_sunset')} AS h FROM landings),
y AS (SELECT season_label, CASE WHEN h >= 0 AND h <= 2 THEN 1 WHEN h > 2 AND h <= 4 THEN 2
                                 WHEN h > 4 AND h <= 6 THEN 3 WHEN h > 6 AND h <= 24 THEN 4 END AS o FROM x),
bins AS (SELECT * FROM (VALUES ('Early', 1), ('Mid-Early', 2), ('Mid-Late', 3), ('Late', 4)) t(night_bin, bin_ordinal)),
s AS (SELECT DISTINCT season_label FROM y WHERE season_label IS NOT NULL AND o IS NOT NULL),
c AS (SELECT s.season_label, bins.night_bin, bins.bin_ordinal,
             (SELECT count(*) FROM y WHERE y.season_label = s.season_label AND y.o = bins.bin_ordinal) AS n
      FROM s, bins)
SELECT season_label, night_bin, bin_ordinal, n,
       coalesce(sum(n) OVER (PARTITION BY season_label ORDER BY bin_ordinal
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS offset
FROM c"""


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise-complete Pearson correlations of capped measures and context."""
    return correlation_matrix(load_capped(spark, folder), CORRELATED)


def _corr_sql() -> str:
    parts = []
    for a in CORRELATED:
        for b in CORRELATED:
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
                f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
                f"AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 THEN "
                + ("1.0" if a == b else f"regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a}))")
                + " END AS r FROM study"
            )
    return f"WITH {study_ctes()} " + " UNION ALL ".join(parts)


FEATURE_CORRELATIONS_SQL = _corr_sql()


def monthly_delay_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per month 1-12: landings, exposed share, mean and median capped delay."""
    capped = load_capped(spark, folder).where(F.col("month").between(1, 12))
    agg = capped.groupBy("month").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("rat_present").alias("exposed_share"),
        F.avg("bat_landing_to_food").alias("mean_delay"),
    )
    med = exact_quantiles(capped, "bat_landing_to_food", [0.5], by=["month"]).select(
        "month", F.col("value").alias("median_delay")
    )
    return agg.join(med, on="month", how="left").select("month", "n", "exposed_share", "mean_delay", "median_delay")


MONTHLY_DELAY_SUMMARY_SQL = f"""WITH {study_ctes()}
SELECT month, count(*) AS n, avg(rat_present) AS exposed_share, avg(bat_landing_to_food) AS mean_delay,
       median(bat_landing_to_food) AS median_delay
FROM study WHERE month BETWEEN 1 AND 12 GROUP BY month"""


def approx_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch quartiles and median of delay per exposure cohort (exact n)."""
    x = exposed_landings(spark, folder)
    q = approx_quantiles(x, "bat_landing_to_food", [0.25, 0.5, 0.75], by=["rat_present"])
    return q.select("rat_present", "prob", "n", "value")


def approx_iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Tukey fences from sketch quartiles; values outside are counted exactly."""
    raw = read_named(spark, folder, "landings")
    cols = ["bat_landing_to_food", "seconds_after_rat_arrival"]
    long = unpivot_columns(raw, cols)
    q = approx_quantiles(long, "_v", [0.25, 0.75], by=["column_name"])
    fences = (
        q.groupBy("column_name")
        .agg(
            F.first("n").alias("n"),
            F.max(F.when(F.col("prob") == 0.25, F.col("value"))).alias("q1"),
            F.max(F.when(F.col("prob") == 0.75, F.col("value"))).alias("q3"),
        )
        .withColumn("lower", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")))
        .withColumn("upper", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    )
    counts = long.join(F.broadcast(fences.select("column_name", "lower", "upper")), "column_name").groupBy("column_name").agg(
        F.count_if((F.col("_v") < F.col("lower")) | (F.col("_v") > F.col("upper"))).alias("n_capped")
    )
    return fences.join(counts, "column_name", "left").select(
        "column_name", "n", "q1", "q3", "lower", "upper", F.coalesce("n_capped", F.lit(0).cast("bigint")).alias("n_capped")
    )


def landing_sample(spark: SparkSession, folder: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """A reproducible uniform sample of min(n, rows) landings."""
    raw = read_named(spark, folder, "landings")
    return bounded_sample(raw, n, seed).select("row_id", "bat_landing_to_food", "hours_after_sunset", "risk", "reward", "month")


def delay_midranks(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled midrank of each known delay."""
    x = read_named(spark, folder, "landings").select("row_id", as_double("bat_landing_to_food").alias("bat_landing_to_food"))
    return midranks(x, "bat_landing_to_food").select("row_id", "bat_landing_to_food", F.col("midrank").alias("rank"))


DELAY_MIDRANKS_SQL = f"""
SELECT row_id, bat_landing_to_food,
       rank() OVER (ORDER BY bat_landing_to_food) + (count(*) OVER (PARTITION BY bat_landing_to_food) - 1) / 2.0 AS rank
FROM landings WHERE {sql_num('bat_landing_to_food')} IS NOT NULL"""


def rolling_trend_frame(sample: DataFrame, x: str, y: str, key: str = "row_id", frac: float = 0.05) -> DataFrame:
    """Centred moving mean of ``y`` ordered by ``x`` (nulls last, ties by key).

    Runs on a bounded sample: the single ordered window holds at most the
    sample size. Width w = max(5, floor(frac m)); a frame needs at least
    max(3, floor(w / 3)) known values.
    """
    m = sample.count()
    w = max(5, int(frac * m))
    need = max(3, w // 3)
    win = Window.orderBy(F.asc_nulls_last(x), F.col(key)).rowsBetween(-(w // 2), (w - 1) // 2)
    return sample.select(
        key, x, y,
        F.when(F.count(y).over(win) >= need, F.avg(y).over(win)).alias("trend"),
    )


def rolling_delay_trend(spark: SparkSession, folder: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """Smoothed log-delay trend over hours after sunset on a 5,000-landing sample."""
    raw = read_named(spark, folder, "landings")
    s = bounded_sample(raw, n, seed).select(
        "row_id", as_double("hours_after_sunset").alias("hours_after_sunset"),
        log1p_target(F.col("bat_landing_to_food")).alias("log_delay"),
    )
    from cohortlab.session import materialize

    return rolling_trend_frame(materialize(s), "hours_after_sunset", "log_delay")
