"""Session settings the library relies on, and where it may write its own files."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job needs: instants are rendered and bucketed in UTC, and a JSON
# object with a repeated key keeps its last value (as most JSON readers do).
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings the library depends on and return the session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide shared folder named by ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder every executor can reach"
        )
    return path.rstrip("/")


def scratch_root(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job.

    Tables, checkpoints and quarantines that a job creates for itself go here, so
    two runs never share state by accident.
    """
    return f"{shared_dir(spark)}/tickstream/{label}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any storage that Spark reaches."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
