"""Session settings and the shared workspace where jobs write their tables."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

WORKSPACE_CONF = "cardlens.workspace"


def build_session(master: str = "local[*]", app: str = "cardlens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, UI off."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Recording the calling line of every column expression would double the time that building a plan takes.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Table timestamps are naive UTC; jobs read and window them in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` must name shared storage.  Only in
    local mode, when it is unset, a folder under the machine's temporary
    directory is used, the same for every local session so that saved models
    are found again.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        current = os.path.join(tempfile.gettempdir(), "cardlens-local")
        os.makedirs(current, exist_ok=True)
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def workspace(spark: SparkSession, *parts: str) -> str:
    """Folder for the tables, models and logs that jobs write.

    ``cardlens.workspace`` wins when set; otherwise a ``cardlens`` folder
    inside the shared checkpoint folder is used.
    """
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        root = os.path.join(checkpoint_dir(spark), "cardlens")
        spark.conf.set(WORKSPACE_CONF, root)
    return os.path.join(root, *parts)


def tables_workspace(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """The part of the workspace that belongs to one folder of input tables, so that jobs over others never mix with it."""
    source = tables_dir.rstrip("/")
    key = f"{source.rsplit('/', 1)[-1]}-{hashlib.sha1(source.encode()).hexdigest()[:12]}"
    return workspace(spark, "tables", key, *parts)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``cardlens`` importable in Python workers (executors) for Arrow-batch tasks.

    The package is zipped once per Spark application and added with
    ``addPyFile``, which Spark distributes to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import zipfile
    pkg = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="cardlens-pyfiles-"), "cardlens.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(target)
    _SHIPPED.add(app)


def materialize(df):
    """Write a small, reused intermediate to the shared checkpoint folder and continue from it.

    The returned DataFrame starts from the written data, so plans built on it
    stay short (cheap to analyse) and a lost executor does not recompute the
    lineage behind it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
