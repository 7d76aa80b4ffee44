"""Spark session settings and shared work folders.

The jobs only need a ``SparkSession``; this module holds the settings they
rely on (UTC time zone, adaptive execution) and the one place where a job
asks for a folder of its own for intermediate tables and stream checkpoints.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every session that runs these jobs should carry. Adaptive query
# execution re-plans joins and coalesces small shuffle partitions at run
# time, and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "pagelex", extra: dict | None = None) -> SparkSession:
    """Create (or return) a session with the settings the jobs expect. Without
    ``shuffle_partitions``, Spark's own default or the cluster's setting holds."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    every executor can reach. A local run may leave the setting out; it then
    gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors can reach")
        root = tempfile.mkdtemp(prefix="pagelex-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


#: Work folders named so far in each open ``released_work`` block.
_open_blocks: list[list[str]] = []


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/pagelex-work/{name}-{uuid.uuid4().hex[:12]}"
    for block in _open_blocks:
        block.append(path)
    return path


@contextmanager
def released_work(spark: SparkSession) -> Iterator[None]:
    """Delete the work folders named inside this block when it ends. Results
    that are to last must be written elsewhere before."""
    made: list[str] = []
    _open_blocks.append(made)
    try:
        yield
    finally:
        _open_blocks.pop()
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a path can be handed to Python file APIs."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers.

    Jobs that run pandas code on executors (``mapInPandas``,
    ``applyInPandasWithState``) need the package there. When it is not
    installed on the cluster, a zip of it is added once per session with
    ``addPyFile``, which Spark distributes to every executor.
    """
    import pagelex
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_pagelex_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(pagelex.__file__))
    if "site-packages" in pkg_dir:
        sc._pagelex_shipped = True
        return
    out_dir = tempfile.mkdtemp(prefix="pagelex-pyfiles-")
    archive = os.path.join(out_dir, "pagelex.zip")
    base = os.path.dirname(pkg_dir)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, base))
    sc.addPyFile(archive)
    sc._pagelex_shipped = True
