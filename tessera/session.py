"""Session construction and the shared work folder.

Jobs that write (snapshots, text exports, streaming progress) place their output under
the cluster's shared checkpoint folder, ``spark.checkpoint.dir``.  On a cluster that
setting must name shared storage; in local mode, when it is unset, a fresh local folder
is created and registered once per session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "tessera",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution, UTC time and Arrow transfer switched on."""
    b = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions is not None:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only a local
    session may fall back to a new local folder; a cluster session without the
    setting is an error, because executors cannot see a driver-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage visible "
                "to every executor")
        conf = tempfile.mkdtemp(prefix="tessera-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of ``job`` under the shared folder."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "tessera-out", job, uuid.uuid4().hex)


_SHIPPED_CONF = "spark.tessera.pythonPackageShipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Operators that run Python on executors (grouped Pandas folds, Pandas UDFs) call this
    first.  The package is zipped once per session into the shared folder and added
    with ``addPyFile``, the same mechanism as ``--py-files``.
    """
    if spark.conf.get(_SHIPPED_CONF, "false") == "true":
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    ckpt = checkpoint_dir(spark)
    if "://" in ckpt and not ckpt.startswith("file:"):
        # a remote shared folder: build the archive on the driver; Spark copies it out
        target = tempfile.mkdtemp(prefix="tessera-lib-")
    else:
        target = os.path.join(_local_path(ckpt), "tessera-lib")
        os.makedirs(target, exist_ok=True)
    archive = os.path.join(target, f"tessera-{uuid.uuid4().hex}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, names in os.walk(pkg_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_CONF, "true")


def _local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path
