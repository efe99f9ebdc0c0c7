"""Session helpers: building a session and finding shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "firmkit", conf: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are written for.

    On a cluster pass no master and let spark-submit decide; locally pass
    ``local[N]``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent on a local master (tests, a laptop) a fresh
    folder is made and set; on a cluster an absent setting is an error,
    because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    root = tempfile.mkdtemp(prefix="firmkit-ckpt-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/firmkit-runs/{job}/{uuid.uuid4().hex}"


def local_path(path: str) -> str | None:
    """Local file-system path of a ``file:`` or plain path, else None."""
    if path.startswith("file:"):
        return path[5:]
    if "://" in path:
        return None
    return os.path.abspath(path)


def materialize(df, job: str):
    """Write ``df`` once as Parquet in a new run folder and read it back.

    Cuts lineage like a reliable checkpoint, computes the plan exactly once
    (an RDD checkpoint would compute it a second time to write it), and the
    copy lives in the shared checkpoint root, so it survives lost executors.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
