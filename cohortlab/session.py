"""Session helpers: the shared checkpoint folder and fresh work folders.

Jobs that cut lineage or write intermediate tables use the folder the
cluster names in ``spark.checkpoint.dir``. Only a local-mode session that
names none gets a private temporary folder; on a cluster an unset setting
is an error, because a machine-local folder would not survive the loss of
an executor.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering it if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if not configured:
        if not re.match(r"local($|\[)", sc.master):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="cohortlab-checkpoint-")
        spark.conf.set(_CHECKPOINT_KEY, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` eagerly into the shared folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def reuse(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet for several downstream reads.

    Later jobs read only the columns they need, a lost executor loses
    nothing, and no cached blocks stay in the session. The table lies in a
    fresh folder under the checkpoint root.
    """
    folder = work_dir(df.sparkSession, "reused")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after counting that it has at most ``max_rows``.

    The caller passes a table that is already materialised (or cheap to
    recount); above the limit the join falls back to a shuffle join.
    """
    from pyspark.sql import functions as F

    if df.count() <= max_rows:
        return F.broadcast(df)
    return df
