"""Copying listed remote files to shared storage, one Spark task per batch of URLs.

Each listing row gets the stored file name (the URL's last path segment), its size
and an error text when the copy failed.  A URL listed several times is fetched once.
The copy runs inside tasks (``mapInArrow``) and writes through ``pyarrow.fs``, so the
target can be any shared filesystem Arrow supports; nothing passes through the driver.
"""

from __future__ import annotations

import urllib.request
import uuid
from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hexfire.session import run_dir
from hexfire.sources.paths import open_store
from hexfire.sources.tables import read_table

RESULT_SCHEMA = "url string, file_name string, size bigint, error string"
CHUNK = 1 << 20


def _copy(url: str, target: str, timeout: float) -> tuple[int | None, str | None]:
    try:
        fs, path = open_store(target)
        part = f"{path}.{uuid.uuid4().hex[:8]}.part"
        fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
        with urllib.request.urlopen(url, timeout=timeout) as src, fs.open_output_stream(part) as dst:
            size = 0
            while True:
                chunk = src.read(CHUNK)
                if not chunk:
                    break
                dst.write(chunk)
                size += len(chunk)
        fs.move(part, path)
        return size, None
    except Exception as exc:  # every failure is reported on its listing row
        return None, f"{type(exc).__name__}: {exc}"


def fetch(listing: DataFrame, target_dir: str, timeout: float = 10.0) -> DataFrame:
    """Copy every distinct listed URL into ``target_dir``; one result row per listing row.

    The folder is made if needed, and a file appears under its name once it is complete.  Of
    several URLs with one last segment, all but the first get a number before the name.
    """
    target_dir = target_dir.rstrip("/")
    last = F.regexp_extract("url", "([^/]*)/*$", 1)
    nth = F.row_number().over(Window.partitionBy("name").orderBy("url"))
    urls = (
        listing.where(F.col("url").isNotNull()).select("url", last.alias("name")).distinct()
        .withColumn("nth", nth)
        .select("url", F.when(F.col("nth") == 1, F.col("name")).otherwise(F.concat_ws("-", "nth", "name")).alias("name"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out_url, out_name, out_size, out_err = [], [], [], []
            for url, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                size, err = _copy(url, f"{target_dir}/{name}", timeout)
                out_url.append(url)
                out_name.append(name)
                out_size.append(size)
                out_err.append(err)
            yield pa.RecordBatch.from_arrays(
                [pa.array(out_url), pa.array(out_name), pa.array(out_size, type=pa.int64()), pa.array(out_err)],
                names=["url", "file_name", "size", "error"],
            )

    results = urls.repartition(listing.sparkSession.sparkContext.defaultParallelism).mapInArrow(run, RESULT_SCHEMA)
    return listing.select("url").join(results, on="url", how="left")


def fetch_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy the files of the fire file listing to a fresh shared folder and report."""
    listing = read_table(spark, base_dir, "fire_files")
    target = run_dir(spark, "fetch")
    out = f"{target}/_report"
    fetch(listing, f"{target}/files").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
