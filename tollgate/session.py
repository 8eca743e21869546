"""Session settings the engine relies on, and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# JSON objects with a repeated key keep the last value, as most JSON readers
# do; without this setting Spark's parser rejects the whole document.
_REQUIRED_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings that the parsing operators need to ``spark``."""
    for key, value in _REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned tables.

    Taken from ``spark.checkpoint.dir``. A local session without that setting
    gets a fresh temporary folder, which is then recorded in the setting; a
    cluster session without it is an error, because a machine-local folder
    would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for checkpoints"
            )
        root = tempfile.mkdtemp(prefix="tollgate-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under ``checkpoint_root`` for one run."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")
