"""Session helpers shared by all jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """All stored times are UTC; text rendering of times must be too."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, or one
    in the warehouse where that isn't set.

    Jobs that cut lineage, keep streaming checkpoints or write intermediate
    tables put them here, so they survive the loss of any executor.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:  # the warehouse is shared as well
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that the running job made with :func:`new_work_dir`."""
    if not path.startswith(f"{checkpoint_root(spark)}/"):
        raise ValueError(f"{path} is no work folder")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it back.

    Used where one intermediate (bars, bucket summaries) feeds several
    branches of a plan, which would otherwise each recompute it from the raw
    input, or whose rows have to stay in the partitions they are in.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
