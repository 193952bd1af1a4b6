"""Session helpers: where jobs keep their intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write checkpoints, staged tables and fitted models below it, so every
    executor (and a restarted driver) can read them.  On a local master with no
    setting, a fresh temporary folder is created and registered; on a cluster the
    setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder before running this job")
        configured = tempfile.mkdtemp(prefix="riskframe-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below :func:`shared_dir` for one job's output."""
    return f"{shared_dir(spark)}/riskframe/{name}-{uuid.uuid4().hex[:12]}"


def ship_to_workers(module) -> None:
    """Send a module's functions to Python workers by value.

    Grouped-map and batch functions defined in this library then run on
    executors that do not have the package installed.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
