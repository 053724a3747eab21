"""Session settings and the shared work folder of write-side jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

ROOT_CONF = "spark.telcolens.root"


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables written by jobs.

    Taken from `spark.telcolens.root`, else a `telcolens` folder under the cluster's checkpoint
    directory (`spark.checkpoint.dir`). Both name storage every executor can reach.
    """
    root = spark.conf.get(ROOT_CONF, None)
    if not root:
        ckpt = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
        if not ckpt:
            ckpt = _local_checkpoint_dir(spark)
        root = ckpt.rstrip("/") + "/telcolens"
    return root.rstrip("/")


def _local_checkpoint_dir(spark: SparkSession) -> str:
    """In local mode only, give an unset session a scratch checkpoint folder; clusters must name a shared one."""
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {ROOT_CONF} or spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="telcolens-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the work root."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"
