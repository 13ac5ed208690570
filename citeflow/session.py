"""Session helpers: building a local session and finding a shared work folder.

Jobs that write (archives, index tables, stream checkpoints, quarantine
tables) need a folder every executor can reach. On a cluster that folder is
the one named by ``spark.checkpoint.dir``; it is read from the session and
never replaced. Only when it is unset and Spark runs in local mode (tests,
laptops) is a fresh local folder created and registered.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "citeflow") -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE on, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder) when the
    cluster names one. In local mode with nothing set, a new folder is created
    and registered as the checkpoint folder. On a cluster with nothing set this
    raises, because a machine-local folder would not be seen by executors.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not path:
        path = sc.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors before running jobs that write"
        )
    path = tempfile.mkdtemp(prefix="citeflow-")
    spark.conf.set(CHECKPOINT_CONF, path)
    sc.setCheckpointDir(path)
    return path


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique sub-folder of the shared folder for one job run."""
    base = shared_dir(spark)
    name = f"{label}-{uuid.uuid4().hex[:12]}"
    if "://" in base and not base.startswith("file:"):
        return f"{base}/{name}"
    local = base[len("file:"):] if base.startswith("file:") else base
    path = os.path.join(local, name)
    os.makedirs(path, exist_ok=True)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a folder, then return it."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder on any file system that Spark reads; none if there is no such folder."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in files.listStatus(where)] if files.exists(where) else []


_SHIPPED_CONF = "citeflow.package.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for ``mapInPandas`` and friends).

    Once per session, the package's modules are zipped into the shared folder,
    on whatever file system it is, and added with ``addPyFile``.
    """
    if spark.conf.get(_SHIPPED_CONF, "false") == "true":
        return
    package = os.path.dirname(os.path.abspath(__file__))
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, names in os.walk(package):
            for name in sorted(n for n in names if n.endswith(".py")):
                path = os.path.join(folder, name)
                archive.write(path, os.path.relpath(path, os.path.dirname(package)))
    target = f"{new_run_dir(spark, 'pyfiles')}/citeflow.zip"
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    out = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(where)
    out.write(packed.getvalue())
    out.close()
    spark.sparkContext.addPyFile(target)
    spark.conf.set(_SHIPPED_CONF, "true")
