"""Where jobs put the files they write and the lineage they cut.

Jobs that write (state folders, window stores, datasets, stream
checkpoints) place their output below the shared folder the cluster names
in ``spark.checkpoint.dir``.  That folder must be visible to every
executor, so nothing here falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; an error if none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write need a shared folder "
            "visible to all executors"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/contrail/{name}-{uuid.uuid4().hex[:12]}"
