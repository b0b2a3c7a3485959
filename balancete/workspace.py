"""Where jobs write their stored tables and hand-off files.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``. When it is unset on a local session (tests, a
laptop), a fresh temporary folder is set as the checkpoint folder; on a
cluster an unset folder is an error, because a machine-local folder is not
visible to the executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of ``spark.checkpoint.dir``, set locally if needed."""
    value = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if value:
        return value.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder shared by all executors"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="balancete-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/balancete/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Cuts the lineage with one computation of ``df``; a lost executor cannot
    take the rows with it, and later joins know the table's size.
    """
    path = f"{run_dir(df.sparkSession, name)}/rows"
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: File contents that a Python worker is handed at once.
HANDED_BYTES = 16_000_000


@contextmanager
def few_files_at_once(spark: SparkSession):
    """Jobs run inside hand Python workers whole files in batches of bounded size.

    By default a batch has a number of rows, and with a file in each row would hold all that a task reads.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(HANDED_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def arrow_filesystem(path: str):
    """Arrow file system and inner path for a local path or a URI."""
    from pyarrow import fs

    if "://" in path and not path.startswith("file:"):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), local_path(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for Python-side file access."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of ``spark``.

    Functions that run on executors (Pandas UDFs, ``mapInPandas``) are
    pickled by reference to their module. When the package is not installed
    on the executors, a zip of it is added to the session's Python path
    once per Spark application.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="balancete-pkg-"), "balancete.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, parent))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
