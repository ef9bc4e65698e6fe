"""Reliable intermediate results of multi-step jobs."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's own folder below ``spark.checkpoint.dir``, which all executors share.

    A local session without that setting gets a temporary folder; a cluster session must name one.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="spark-insights-checkpoints-"))
    return context.getCheckpointDir()


def checkpointed(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and kept in :func:`checkpoint_folder`."""
    checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()
