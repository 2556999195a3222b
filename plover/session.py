"""Spark session defaults and the shared working folder.

Jobs that cut lineage or persist intermediate tables write below the folder
named by ``spark.checkpoint.dir``. On a cluster that setting names shared
storage; the library never invents a machine-local folder there. Only a
local-mode session without the setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def get_session(app_name: str = "plover", master: str | None = None,
                shuffle_partitions: int | None = None,
                extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the operators expect.

    UTC session time, adaptive execution with skew-join splitting, Arrow
    transfer for pandas functions, ANSI mode left on (operators use the
    ``try_`` functions), the web UI off, and checkpoint files removed once
    nothing refers to them (global row numbers checkpoint their input).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only if unset.

    A cluster names shared storage in ``spark.checkpoint.dir``; that value is
    always used. A local-mode session without it gets a new temporary folder.
    A non-local session without it is an error: a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(_CHECKPOINT_KEY, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running plover jobs")
    folder = tempfile.mkdtemp(prefix="plover-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint folder for one job run."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, "plover", name, uuid.uuid4().hex)


_SHIPPED: set[tuple[str, str]] = set()


def ship_code(spark: SparkSession, package) -> None:
    """Make ``package`` importable in Python workers (once per Spark context).

    Functions run by ``mapInPandas``/``applyInPandas`` refer to module-level
    helpers by name, so the workers must import the package. It is zipped on
    the driver and added with ``addPyFile``, which Spark copies to every
    executor, whatever the workers' own path.
    """
    import zipfile

    sc = spark.sparkContext
    root = os.path.dirname(os.path.abspath(package.__file__))
    key = (sc.applicationId, root)
    if key in _SHIPPED:
        return
    parent = os.path.dirname(root)
    target = os.path.join(tempfile.mkdtemp(prefix="plover-code-"), os.path.basename(root) + ".zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, parent))
    sc.addPyFile(target)
    _SHIPPED.add(key)
