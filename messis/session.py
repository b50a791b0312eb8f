"""Session helpers shared by jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Deletes a query's shuffle files when it ends.
_RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    A session that names none gets a folder inside its warehouse, which executors share as well.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return value or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Truncate a long lineage with a reliable checkpoint.

    Iterative jobs (k-means refinement, recursive forecasting) would otherwise
    grow their plan every step. The checkpoint is written to the shared
    checkpoint folder, so it survives the loss of an executor.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def cut_lineage_and_shuffles(df: DataFrame) -> DataFrame:
    """Truncate the lineage as ``cut_lineage`` does and delete the shuffle files that led to the result.

    Spark otherwise keeps them until the driver happens to collect its garbage, so the steps of a job add up on disk.
    """
    conf = df.sparkSession.conf
    before = conf.get(_RELEASE, "false")
    conf.set(_RELEASE, "true")
    try:
        # a query takes over this setting when it is defined
        df = df.select("*")
    finally:
        conf.set(_RELEASE, before)
    return cut_lineage(df)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the checkpoint folder for a job's state and intermediate tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
