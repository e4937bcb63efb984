"""Spark session defaults and the shared scratch folder used for written intermediate tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(app: str = "parley", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Build or reuse a session with the defaults the jobs assume (AQE on, UTC, no UI)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``).

    On a cluster this must point at storage every executor can reach. Only a local-mode session
    without the setting gets a fresh folder of its own under the system temporary directory.
    """
    sc = spark.sparkContext
    jdir = sc._jsc.sc().getCheckpointDir()
    root = jdir.get() if jdir.isDefined() else sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        root = tempfile.mkdtemp(prefix="parley-ckpt-")
    if not jdir.isDefined():
        sc.setCheckpointDir(root)
        jdir = sc._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else root
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/parley/{name}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Location of a stored table ``name`` under a folder of tables."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


#: Setting and size of the batches in which rows go to Python workers. Executors and workers hold several at once.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Also sets the session's ``BATCH_SETTING`` to BATCH_BYTES, unless it has a value of its own.

    Operators that run Python on executors (pandas UDFs, mapInPandas) call this. When the package
    already reaches the executors through ``--py-files`` or an installed wheel, shipping it again is
    harmless. The archive is built on the driver and distributed by Spark's own file server.
    """
    import zipfile

    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    fd, archive = tempfile.mkstemp(prefix="parley-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.join("parley", os.path.relpath(full, pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
