"""Where pipelines put their outputs and checkpoints.

Everything a job writes lives under the shared folder the cluster names in
``spark.checkpoint.dir``, so that every executor can read it and a lost
executor loses nothing. Each run takes a fresh, uniquely named folder; no
code here deletes anything.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; an error when none is set."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder (HDFS, S3, NFS) "
            "that every executor can reach"
        )
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/roadlens/{job}/{uuid.uuid4().hex}"


def settled(df: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the shared checkpoint folder, so
    later steps neither repeat the work nor depend on a single executor."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
