"""Where jobs keep their durable state: checkpoints, resumable tables, saved models.

The shared folder is the one the session names in ``spark.checkpoint.dir``.
Only in a local run without that setting does the library make a fresh folder
of its own and register it as the session's checkpoint folder; on a cluster,
whose machines don't share such a folder, the setting is required.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

CONF_KEY = "spark.checkpoint.dir"

_local_root: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up locally when the session has none."""
    root = spark.conf.get(CONF_KEY, None) or spark.sparkContext.getConf().get(CONF_KEY, None)
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError(f"set {CONF_KEY} to a folder that all executors share")
    app = spark.sparkContext.applicationId
    if app not in _local_root:
        _local_root[app] = tempfile.mkdtemp(prefix="kartta-")
        spark.sparkContext.setCheckpointDir(_local_root[app])
    return _local_root[app]


# Version of the on-disk layout of job state (tables, commit logs, manifests). State
# written under another layout version lives in another folder and is never read.
STATE_LAYOUT = 3


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder for one job over one input: a restart finds its earlier state there."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{work_root(spark)}/kartta/layout{STATE_LAYOUT}/{job}/{tag}"
