"""Where jobs put their intermediate and output folders.

On a cluster every executor must reach the folder, so the library never
invents a machine-local path: it uses the shared folder named by
``spark.checkpoint.dir`` (or the one set with ``SparkContext.setCheckpointDir``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; fails when none is configured."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir to a folder every executor can reach"
    )


def fresh_path(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder path under the shared folder."""
    return f"{shared_dir(spark)}/flightdeck/{purpose}-{uuid.uuid4().hex}"


def written(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` under the shared folder as Parquet and read them back.

    The result is computed once, from the input as it is now, and survives the loss of any executor.
    """
    path = fresh_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
