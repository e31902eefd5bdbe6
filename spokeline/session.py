"""Session defaults and the shared work folder.

Everything the jobs write (warehouse tables, models, checkpoints) lives below the
folder the cluster names in ``spark.checkpoint.dir``. On a local master with no
such setting a fresh temporary folder is used instead, which suits tests; on a
cluster the setting is required, because a machine-local folder would not be
visible to other executors.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job relies on: adaptive execution with skew-join splitting and
# partition coalescing, UTC session time, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Python gets long texts, such as web pages, in small batches.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}

_local_roots: dict[str, str] = {}
_shipped: set[str] = set()


def build_session(master: str = "local[*]", app_name: str = "spokeline",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or return) a session with the recommended settings."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs rely on and make the package
    importable by the Python workers."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static setting fixed at start-up; keep the cluster's value
            pass
    ship_package(spark)


def ship_package(spark: SparkSession) -> None:
    """Add this package to the session's Python files once, so executor-side
    helpers (HTML tiles, workbook decoding) import it on any cluster. The zip
    is built on the driver and distributed by Spark like any ``--py-files``."""
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="spokeline-code-"),
                                               "spokeline"), "zip",
                                  os.path.dirname(package_dir), "spokeline")
    spark.sparkContext.addPyFile(archive)
    _shipped.add(app)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output: ``spark.checkpoint.dir``.

    Only a local master may fall back to a fresh temporary folder.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    app = spark.sparkContext.applicationId
    if app not in _local_roots:
        _local_roots[app] = tempfile.mkdtemp(prefix="spokeline-")
        spark.sparkContext.setCheckpointDir(os.path.join(_local_roots[app], "checkpoints"))
    return _local_roots[app]


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/spokeline/{label}-{uuid.uuid4().hex[:12]}"
