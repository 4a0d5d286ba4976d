"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from themetide.errors import ThemetideError


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ThemetideError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="themetide-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark).rstrip('/')}/themetide-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame so that downstream steps can reuse it."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_iteration(df: DataFrame) -> DataFrame:
    """Write iteration state to Parquet under the checkpoint directory and read it back.

    A checkpoint would inherit its plan's size estimate. Each self-join squares that estimate, and after about twenty
    iterations the multiplication dominates planning time. Reading from Parquet resets it to the actual size.
    """
    path = scratch_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
