"""From the listing of published monthly files to bronze fires, with a report of every month.

Each file is fetched, read and loaded by itself: a month whose file is missing or broken is reported and
never stops the others.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hexfire import catalog
from hexfire.operators.bronze_load import BRONZE_FIRES, bronze_rows, replace_files
from hexfire.operators.fires import STUDY_BIOME, month_file_names, months
from hexfire.session import run_dir, stored
from hexfire.sources.fetch import fetch
from hexfire.sources.fire_csv import header_of, read_fire_files

LOADS = "bronze_fire_loads"
REPORT = "month date, file_name string, status string, rows_read long, rows_loaded long, error string"
NEEDED = {"id", "lat", "lon", "data_hora_gmt", "bioma"}


def load_published(spark: SparkSession, listing: DataFrame, namespace: str, first: str = "2024-01", end: str = "2024-12", folder: str | None = None) -> DataFrame:
    """Fetches the listed files of the months from ``first`` up to ``end`` and loads them into bronze.

    ``listing`` has ``url``, ``file_name`` and ``published_at``; of a file that is listed several times, the
    latest publication counts.  Files are copied to ``folder`` (else a new one in the shared folder).  Loading
    replaces what bronze has of a file, so a second call changes nothing.

    Returns one row for each month, also stored as ``bronze_fire_loads``: ``status`` is ``loaded``,
    ``unlisted``, or ``failed`` if the file cannot be fetched or read, with the ``error``.  ``rows_read``
    counts the rows of a loaded file and ``rows_loaded`` those of the study biome.
    """
    ns = catalog.ensure_namespace(spark, namespace)
    table = catalog.table_name(ns, BRONZE_FIRES)
    names = dict(zip(month_file_names(first, end), months(first, end)))
    latest = Window.partitionBy("file_name").orderBy(F.desc_nulls_last("published_at"), "url")
    listed = listing.where(F.col("file_name").isin(*names)).withColumn("nth", F.row_number().over(latest)).where("nth = 1")
    folder = folder or run_dir(spark, "published")
    # at most one row for each month of the range
    urls = {r.url: r.file_name for r in listed.select("url", "file_name").collect()}
    fetched = {urls[r.url]: r for r in fetch(listed.select("url"), folder).collect()}

    report = []
    for name, month in names.items():
        status, read, loaded, error = "unlisted", 0, 0, None
        if name in fetched:
            try:
                error = fetched[name].error
                if not error:
                    read, loaded = _load_file(spark, f"{folder}/{fetched[name].file_name}", name, table)
            except (PySparkException, ValueError) as e:
                error = str(e)
            status = "failed" if error else "loaded"
        report.append((month, name, status, read, loaded, error))
    catalog.overwrite(spark.createDataFrame(report, REPORT).coalesce(1), catalog.table_name(ns, LOADS))
    return spark.table(catalog.table_name(ns, LOADS))


def _load_file(spark: SparkSession, path: str, name: str, table: str) -> tuple[int, int]:
    """Loads one fetched file; returns how many rows it has and how many of them were loaded."""
    header = header_of(spark, path) or ""
    if missing := NEEDED - set(header.strip().split(",")):
        raise ValueError(f"no column {', '.join(sorted(missing))}")
    rows = stored(read_fire_files(spark, [path], {path: header}).withColumn("source_file", F.lit(name)), "published-file")
    replace_files(bronze_rows(rows), table, [name])
    return tuple(rows.agg(F.count(F.lit(1)), F.count_if(F.col("bioma") == STUDY_BIOME)).first())
