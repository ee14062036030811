"""Where jobs keep what they write.

Jobs that store tables (the clean feed, the census dimension, JSON exports,
streaming state) write below one shared folder.  On a cluster that folder is
the one the cluster names in ``spark.checkpoint.dir``; it must be visible to
every executor.  Only a local session with no such setting gets a fresh
temporary folder, which is then also registered as its checkpoint folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables written by jobs, read from the session."""
    root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; name a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="epicurve-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable output folder for one job over one input folder.

    Reruns over the same input land in the same folder, so a rerun replaces
    its earlier output instead of piling up copies.
    """
    where = source if "://" in source else os.path.abspath(source)
    tag = hashlib.sha1(where.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{work_root(spark)}/epicurve/{job}/{tag}"


def table_path(base_dir: str, name: str) -> str:
    """Path of a named table inside a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"
