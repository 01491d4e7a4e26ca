"""Session settings and the shared work folder.

Jobs that write (staging, published catalog versions, stream checkpoints,
purge stand-ins) put their files under the cluster's checkpoint folder
(``spark.checkpoint.dir``), which every executor can see.  A local session
without one gets a fresh temporary folder; a cluster session without one is an
error, because a machine-local folder is invisible to the other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every tidemark job relies on: UTC wall-clock arithmetic and runtime re-planning.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app: str = "tidemark", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, set if missing on a local master."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="tidemark-ckpt-")
        sc.setCheckpointDir(local)
        return sc.getCheckpointDir() or local
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder path under the shared checkpoint folder (not created)."""
    base = checkpoint_root(spark).rstrip("/")
    return "/".join([base, "tidemark", *parts, uuid.uuid4().hex])


def report_dir(spark: SparkSession, name: str, given: str | None = None) -> str:
    """A new folder for one run's report: below ``given``, or below the shared folder."""
    return f"{given.rstrip('/')}/{uuid.uuid4().hex}" if given else work_dir(spark, "reports", name)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so the path can be used with ``os`` functions."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
