"""Session helpers: building a session and finding shared scratch space."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings the jobs rely on. ANSI mode stays on; every cast that may fail
# uses a try_ function instead.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "rentlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stores and stream state.

    The cluster names it in ``spark.checkpoint.dir``. A local session that
    has none gets a fresh folder of its own, recorded back into the session
    so every job of the run shares it. A cluster session without the setting
    is an error: executors cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that all executors share")
    root = tempfile.mkdtemp(prefix="rentlens-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root for one run of one job."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


_SHIPPED: set[int] = set()


def ensure_on_workers(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Steps that run Python on executors (page tidying, link resolution, the
    price-log walk, streaming state) are sent to workers by reference to
    their module. The package is zipped once per SparkContext and added
    with ``addPyFile``, as ``--py-files`` would do; the driver serves the
    archive to every executor."""
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(pkg_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="rentlens-pyfiles-"), "rentlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    z.write(full, os.path.relpath(full, base))
    sc.addPyFile(archive)
    # Spark starts one more Python process for streaming state, beside the driver.
    # That one gets no added files, but it follows this path.
    paths = [sc.environment.get("PYTHONPATH"), archive]
    sc.environment["PYTHONPATH"] = os.pathsep.join(filter(None, paths))
    _SHIPPED.add(key)
