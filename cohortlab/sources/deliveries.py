"""Taking a further delivery of a table into the stored one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_delivery(stored: DataFrame, delivery: DataFrame, out_dir: str, key: str = "row_id") -> DataFrame:
    """Write ``stored`` with ``delivery`` merged in, and a log of every changed value.

    New keys are added and known ones take every value delivered, nulls
    included; rows that weren't sent stay. ``change`` tells which it was:
    ``added``, ``corrected``, ``same`` or ``not_sent``. Null equals null, NaN
    equals NaN and text compares exactly. Keys are unique in either table, and
    ``delivery`` has the columns of ``stored``.

    ``out_dir/table`` holds the merged rows, which are returned, and
    ``out_dir/log`` one row per changed value: key, column, old and new value as
    text. Merging the same delivery again changes nothing.
    """
    values = [c for c in stored.columns if c != key]
    old = stored.select(key, F.struct(*values).alias("_old"))
    new = delivery.select(key, F.struct(*values).alias("_new"))
    both = old.join(new, key, "full_outer")
    sent, known = F.col("_new").isNotNull(), F.col("_old").isNotNull()
    text = lambda side, c: F.col(f"{side}.{c}").cast("string")
    changed = [
        F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.struct(F.lit(c).alias("column_name"), text("_old", c).alias("old_value"), text("_new", c).alias("new_value")))
        for c in values
    ]
    changes = F.when(sent & known, F.array_compact(F.array(*changed)))
    change = F.when(~known, "added").when(~sent, "not_sent").when(F.size("_changes") > 0, "corrected").otherwise("same")
    merged = both.withColumn("_changes", changes).select(
        key, *[F.when(sent, F.col(f"_new.{c}")).otherwise(F.col(f"_old.{c}")).alias(c) for c in values], change.alias("change"), "_changes"
    )
    merged.write.mode("errorifexists").parquet(f"{out_dir}/table")
    written = stored.sparkSession.read.parquet(f"{out_dir}/table")
    written.select(key, F.inline("_changes")).write.mode("errorifexists").parquet(f"{out_dir}/log")
    return written.drop("_changes")
