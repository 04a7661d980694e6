"""Session-level helpers: where jobs may write, and how lineage is cut.

Jobs that persist intermediate or published tables write below the shared
folder the cluster names in ``spark.checkpoint.dir``.  On a cluster that
setting must point at shared storage (HDFS, object store, NFS); a
machine-local folder would lose data whenever an executor is lost.  Only a
local-mode session without the setting gets a fresh private folder, which is
what unit tests use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a private one only in local mode."""
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) name the folder in their conf.
        configured = spark.conf.get(_CHECKPOINT_KEY, None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage") from None
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage before running "
                "jobs that write tables"
            )
        configured = tempfile.mkdtemp(prefix="dayfold-checkpoint-")
    sc.setCheckpointDir(configured)
    # setCheckpointDir appends a per-application sub-folder; use what Spark reports.
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    return f"{root}/dayfold/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(label: str) -> str:
    """A catalog-safe unique identifier, so repeated runs in one session never collide."""
    return f"{label}_{uuid.uuid4().hex[:10]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and return the truncated plan."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


