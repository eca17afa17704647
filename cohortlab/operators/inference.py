"""Hypothesis tests as distributed aggregations.

Rank tests (Mann-Whitney, Kruskal-Wallis) never sort event rows: values
collapse to a distinct-value table with per-cohort tallies, the table is
ranked with the distributed prefix sum, and rank sums follow from one more
aggregation. Moment tests (ANOVA) and 2x2 tables are single aggregations.
Only the final statistic-to-p-value step runs in Python, on the result
rows. Every test accepts ``by`` columns, so one job runs the same test for
many metrics or segments at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.clean import as_double
from cohortlab.functions.distributions import chi2_sf_col, f_sf_col, mann_whitney_p_col
from cohortlab.operators.ranking import join_on_keys, ordered_prefix, rank_table
from cohortlab.session import reuse


def mann_whitney(df: DataFrame, flag: str, value: str, by: Sequence[str] = (), min_n: int = 2) -> DataFrame:
    """Two-sided Mann-Whitney U of the ``flag = 1`` cohort against ``flag = 0``.

    Columns: by..., n1, n0, u, p_value, method ('exact' or 'normal') and
    delta (Cliff's delta, 2u / (n1 n0) - 1). Groups with fewer than
    ``min_n`` values on either side have no row.
    """
    by = list(by)
    x = df.select(*by, F.col(flag).alias("_f"), as_double(value).alias("_x")).where(
        F.col("_x").isNotNull() & F.col("_f").isin(0, 1)
    )
    ranks = rank_table(x, "_x", by, tallies={"t1": F.col("_f") == 1})
    t = F.col("t").cast("double")
    sums = ranks.groupBy(*by).agg(
        F.sum("t").alias("_n"),
        F.sum("t1").alias("n1"),
        F.sum(F.col("t1") * F.col("midrank")).alias("_r1"),
        F.sum(t * t * t - t).alias("_ties"),
        F.max("t").alias("_max_t"),
    )
    sums = sums.withColumn("n0", F.col("_n") - F.col("n1")).where((F.col("n1") >= min_n) & (F.col("n0") >= min_n))
    n1 = F.col("n1").cast("double")
    sums = sums.withColumn("u", F.col("_r1") - n1 * (n1 + 1) / 2)
    sums = reuse(sums)
    tested = sums.withColumn("_p", mann_whitney_p_col(F.col("u"), F.col("n1"), F.col("n0"), F.col("_ties"), F.col("_max_t")))
    return tested.select(
        *by, "n1", "n0", "u",
        F.col("_p.p_value").alias("p_value"),
        F.col("_p.method").alias("method"),
        (F.lit(2.0) * F.col("u") / (n1 * F.col("n0").cast("double")) - F.lit(1.0)).alias("delta"),
    )


def yates(n: dict[str, Column]) -> tuple[Column, Column]:
    """Yates-corrected chi-square and least expected count of a 2x2 table.

    ``n`` holds the four counts under the keys 00, 01, 10 and 11. With an empty
    row or column both are null.
    """
    n = {cell: count.cast("double") for cell, count in n.items()}
    total, terms, expected = sum(n.values(), F.lit(0.0)), [], []
    for a in "01":
        for b in "01":
            e = F.try_divide((n[a + "0"] + n[a + "1"]) * (n["0" + b] + n["1" + b]), total)
            expected.append(e)
            terms.append(F.try_divide(F.pow(F.greatest(F.abs(n[a + b] - e) - 0.5, F.lit(0.0)), 2), e))
    return reduce(Column.__add__, terms), F.least(*expected)


def chi_square_2x2(df: DataFrame, flag: str, outcome: str, by: Sequence[str] = (), min_n: int = 2) -> DataFrame:
    """Yates-corrected chi-square of two 0/1 columns.

    A row exists only if both levels of each column occur and each flag
    cohort has at least ``min_n`` rows. ``nAB`` counts flag = A, outcome = B.
    """
    by = list(by)
    f, o = F.col(flag), F.col(outcome)
    counts = df.groupBy(*by).agg(
        *[F.count_if((f == a) & (o == b)).alias(f"n{a}{b}") for a in (0, 1) for b in (0, 1)]
    )
    n = {f"{a}{b}": F.col(f"n{a}{b}") for a in (0, 1) for b in (0, 1)}
    rows = {a: n[f"{a}0"] + n[f"{a}1"] for a in ("0", "1")}
    cols = {b: n[f"0{b}"] + n[f"1{b}"] for b in ("0", "1")}
    chi2, _ = yates(n)
    eligible = (rows["0"] >= min_n) & (rows["1"] >= min_n) & (cols["0"] > 0) & (cols["1"] > 0)
    out = counts.where(eligible).withColumn("chi2", chi2).withColumn("dof", F.lit(1))
    out = reuse(out)
    return out.withColumn("p_value", chi2_sf_col(F.col("chi2"), F.col("dof")))


def anova_oneway(df: DataFrame, group: str, value: str, by: Sequence[str] = (), min_n: int = 2) -> DataFrame:
    """Equal-variance one-way ANOVA over groups with at least ``min_n`` values.

    Columns: by..., k, n, f_stat, p_value; a row needs two groups. F and p
    are null when the within-group sum of squares is 0.
    """
    by = list(by)
    x = df.select(*by, F.col(group).alias("_g"), as_double(value).alias("_x")).where(
        F.col("_x").isNotNull() & F.col("_g").isNotNull()
    )
    groups = x.groupBy(*by, "_g").agg(
        F.count(F.lit(1)).alias("_ni"), F.avg("_x").alias("_mi"), F.var_pop("_x").alias("_vi")
    ).where(F.col("_ni") >= min_n)
    ni = F.col("_ni").cast("double")
    whole = Window.partitionBy(*by)
    groups = groups.withColumn("_m", F.sum(ni * F.col("_mi")).over(whole) / F.sum(ni).over(whole))
    totals = groups.groupBy(*by).agg(
        F.count(F.lit(1)).cast("int").alias("k"),
        F.sum("_ni").alias("n"),
        F.sum(ni * F.pow(F.col("_mi") - F.col("_m"), 2)).alias("_ssb"),
        F.sum(ni * F.col("_vi")).alias("_ssw"),
    ).where(F.col("k") >= 2)
    n = F.col("n").cast("double")
    k = F.col("k").cast("double")
    fstat = F.when(F.col("_ssw") > 0, (F.col("_ssb") / (k - 1)) / (F.col("_ssw") / (n - k)))
    out = reuse(totals.withColumn("f_stat", fstat))
    return out.select(
        *by, "k", "n", "f_stat",
        f_sf_col(F.col("f_stat"), F.col("k") - 1, F.col("n") - F.col("k")).alias("p_value"),
    )


def kruskal_wallis(df: DataFrame, group: str, value: str, by: Sequence[str] = (), min_n: int = 2) -> DataFrame:
    """Tie-corrected Kruskal-Wallis H over groups with at least ``min_n`` values.

    Small groups are removed before ranking. Columns: by..., k, n, h_stat,
    p_value; H and p are null when every value is equal.
    """
    by = list(by)
    x = df.select(*by, F.col(group).alias("_g"), as_double(value).alias("_x")).where(
        F.col("_x").isNotNull() & F.col("_g").isNotNull()
    )
    # The input is read once: every later step works on (group, value) counts.
    counts = reuse(x.groupBy(*by, "_g", "_x").agg(F.count(F.lit(1)).alias("_c")))
    sizes = counts.groupBy(*by, "_g").agg(F.sum("_c").alias("_ni")).where(F.col("_ni") >= min_n)
    per_value = join_on_keys(counts, sizes.select(*by, "_g"), [*by, "_g"])
    distinct = per_value.groupBy(*by, "_x").agg(F.sum("_c").alias("t"))
    ranks = ordered_prefix(distinct, ["_x"], "t", by).select(
        *by, "_x", "t", (F.col("_before") + (F.col("t") + F.lit(1)) / F.lit(2.0)).alias("midrank")
    )
    t = F.col("t").cast("double")
    ties = ranks.groupBy(*by).agg(F.sum(t * t * t - t).alias("_ties"), F.sum("t").alias("n"))
    rank_sums = join_on_keys(per_value, ranks.select(*by, "_x", "midrank"), [*by, "_x"]).groupBy(*by, "_g").agg(
        F.sum(F.col("_c") * F.col("midrank")).alias("_ri"), F.sum("_c").alias("_ni")
    )
    stat = rank_sums.groupBy(*by).agg(
        F.count(F.lit(1)).cast("int").alias("k"),
        F.sum(F.col("_ri") * F.col("_ri") / F.col("_ni")).alias("_srr"),
    ).where(F.col("k") >= 2)
    joined = join_on_keys(stat, ties, by) if by else stat.withColumn("_one", F.lit(1)).join(
        ties.withColumn("_one", F.lit(1)), "_one"
    ).drop("_one")
    n = F.col("n").cast("double")
    raw_h = F.lit(12.0) / (n * (n + 1)) * F.col("_srr") - F.lit(3.0) * (n + 1)
    denom = F.lit(1.0) - F.col("_ties") / (n * n * n - n)
    h = F.when(denom > 0, raw_h / denom)
    out = reuse(joined.withColumn("h_stat", h))
    return out.select(*by, "k", "n", "h_stat", chi2_sf_col(F.col("h_stat"), F.col("k") - 1).alias("p_value"))


def unpivot_metrics(df: DataFrame, metrics: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Long form (keep..., metric, value) of several numeric columns."""
    return df.select(
        *keep,
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), as_double(m).alias("value")) for m in metrics])).alias("_m"),
    ).select(*keep, "_m.metric", "_m.value")
