"""Tables that a stream replaces as a whole while others read them.

Every batch writes a folder of its own and then adds one row to a list of
finished folders. Readers take the folder named last, so they never meet an
empty or half-written table. Older folders can be removed once nobody reads
them; the library leaves that to the owner.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FINISHED = "batch long, written long, folder string"


def publish(out: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that makes each batch the newest version of the table at ``out``.

    A repeated batch gets a new folder, as readers may be using the first one.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"batch-{batch_id}-{uuid.uuid4().hex[:12]}"
        batch.write.parquet(f"{out}/{folder}")
        row = batch.sparkSession.createDataFrame([(batch_id, time.time_ns(), folder)], FINISHED)
        row.coalesce(1).write.mode("append").parquet(f"{out}/finished")

    return write


def latest(spark: SparkSession, out: str) -> DataFrame:
    """The newest complete version of the table at ``out``."""
    finished = spark.read.schema(FINISHED).parquet(f"{out}/finished")
    return spark.read.parquet(f"{out}/{finished.orderBy(F.desc('batch'), F.desc('written')).first()['folder']}")
