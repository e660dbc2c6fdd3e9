"""Session settings and the shared work folder.

Jobs write their marts, audit log and lineage checkpoints under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system such as HDFS or an
object store).  When the setting is absent and Spark runs in local mode, a fresh
local folder is created and registered as the checkpoint folder; on a cluster an
absent setting is an error, since executors cannot share a machine-local folder.
"""

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings the jobs rely on: exact decimal arithmetic that raises on overflow, UTC
# dates, runtime re-planning with skew handling.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.legacy.javaCharsets": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set locally if needed."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="ledgerline-")
    sc.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_KEY, root)
    return root


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/ledgerline/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Give one setting of the session another value for a while."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def apply_recommended_conf(spark: SparkSession) -> None:
    for k, v in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(k, v)
        except Exception:
            # Static settings cannot change in a running session; keep its value.
            pass
