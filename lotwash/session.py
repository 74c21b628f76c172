"""Where jobs keep files they write and read back.

Jobs write their outputs and streaming checkpoints under the shared folder the cluster
names in spark.checkpoint.dir, so that every executor and a restarted driver see them.
The setting is read from the session and never changed, except when the session runs
in local mode without one, where a fresh private folder is made and registered.
"""

from __future__ import annotations

import hashlib
import logging
import tempfile

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

_LOCAL_FALLBACK: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        key = id(sc)
        if key not in _LOCAL_FALLBACK:
            _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="lotwash-")
            sc.setCheckpointDir(_LOCAL_FALLBACK[key])
            log.warning("spark.checkpoint.dir is unset; using %s in local mode", _LOCAL_FALLBACK[key])
        return _LOCAL_FALLBACK[key]
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def work_path(spark: SparkSession, job: str, source: str | None = None) -> str:
    """A stable folder for one job's output over one input location.

    Reruns of the same job on the same input land in the same folder and replace it.
    """
    tail = job
    if source is not None:
        tail += "-" + hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/lotwash/{tail}"
