"""Session plumbing: shipping this package to executors and choosing shared folders."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED_KEY = "hexfire.package.shipped"


def ensure_package(spark: SparkSession) -> None:
    """Make ``hexfire`` importable in Python workers (once per session).

    The package is zipped on the driver and handed to ``addPyFile``, which serves it
    to every executor, so jobs do not depend on the workers' working directory.
    """
    if spark.conf.get(_SHIPPED_KEY, "false") == "true":
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="hexfire-pkg-")
    path = os.path.join(out_dir, "hexfire.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        root = os.path.dirname(pkg_dir)
        for dirpath, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, root))
    try:
        spark.sparkContext.addPyFile(path)
    except Exception:
        # sessions without a local SparkContext (Spark Connect) ship files as artifacts
        spark.addArtifacts(path, pyfile=True)
    spark.conf.set(_SHIPPED_KEY, "true")


def shared_dir(spark: SparkSession) -> str:
    """Shared folder for intermediate tables and stream checkpoints.

    Uses the cluster's ``spark.checkpoint.dir``; without one, the session's checkpoint
    folder, then the warehouse folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/hexfire-{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that it is computed once and outlives executors."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give ``DataFrame.checkpoint`` a folder: the cluster's setting, else the shared folder."""
    if spark.sparkContext.getCheckpointDir():
        return
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    spark.sparkContext.setCheckpointDir(base)
