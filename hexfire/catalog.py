"""Tables in the catalog: namespaces and the four write modes of the pipeline."""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_NAMESPACE = "geo"


def namespace_for(base_dir: str, prefix: str = DEFAULT_NAMESPACE) -> str:
    """A namespace name tied to an input folder, so loads of different inputs never mix."""
    digest = hashlib.sha1(os.path.abspath(base_dir).encode()).hexdigest()[:10]
    return f"{prefix}_{digest}"


def ensure_namespace(spark: SparkSession, namespace: str) -> str:
    """Create the namespace if it does not exist (safe to repeat)."""
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", namespace):
        raise ValueError(f"bad namespace name: {namespace!r}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    return namespace


def table_name(namespace: str, table: str) -> str:
    return f"{namespace}.{table}"


def append(df: DataFrame, name: str) -> None:
    """Create the table or add rows; columns match by name and duplicates are kept."""
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        cols = spark.table(name).columns
        df.select(*cols).write.mode("append").saveAsTable(name)
    else:
        df.write.mode("append").saveAsTable(name)


def overwrite(df: DataFrame, name: str) -> None:
    """Replace the table's contents (create or replace)."""
    df.write.mode("overwrite").saveAsTable(name)


def create_if_absent(df: DataFrame, name: str) -> bool:
    """Store the rows only if the table does not exist; returns True if written."""
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        return False
    df.write.mode("ignore").saveAsTable(name)
    return True


def overwrite_partitions(df: DataFrame, name: str) -> None:
    """Replace only the partitions of a partitioned table that the rows fall in.

    The dynamic overwrite mode is set on the DataFrame's own session, which inside a
    streaming ``foreachBatch`` is not the session that started the query.  A table without
    partitions is refused, since all of it would be replaced.
    """
    spark = df.sparkSession
    if not any(c.isPartition for c in spark.catalog.listColumns(name)):
        raise ValueError(f"{name} has no partitions to replace")
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        df.select(*spark.table(name).columns).write.mode("overwrite").insertInto(name)
    finally:
        spark.conf.set(key, previous)


def gathered(df: DataFrame, partition: str) -> DataFrame:
    """Rows of each table partition in one task, so that a write leaves one file for it, not one from every task.

    Meant for partitions of bounded size, as hash buckets and regions are.  The number of tasks is given, or
    adaptive execution would let one task create the files of hundreds of small partitions one after another.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.col(partition))


def empty_partition(spark: SparkSession, name: str, column: str, value: str | int) -> None:
    """Replace one partition of a table by no rows."""
    others = [c for c in spark.table(name).columns if c != column]
    spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({column} = :value) SELECT {', '.join(['NULL'] * len(others))} WHERE false", {"value": value})


def replace_rows(name: str, gone: DataFrame, new: DataFrame, partition: str) -> int:
    """Take the rows whose keys ``gone`` lists out of a table and add ``new``; returns how many partitions changed.

    The table is partitioned by ``partition``, whose values are never null; the columns of ``gone`` are the
    keys.  Only partitions in which rows differ afterwards are written, so doing the same again writes nothing.
    """
    from hexfire.session import stored

    spark, keys = gone.sparkSession, gone.columns
    current = spark.table(name)
    before = stored(current.join(gone, keys, "left_semi"), "rows-before")
    after = stored(new.select(*current.columns), "rows-after")
    differ = before.exceptAll(after).union(after.exceptAll(before))
    changed = [r[0] for r in differ.select(partition).distinct().collect()]
    if not changed:
        return 0
    within = F.col(partition).isin(changed)
    merged = stored(current.where(within).join(gone, keys, "left_anti").union(after.where(within)), "merged")
    overwrite_partitions(gathered(merged, partition), name)
    for value in set(changed) - {r[0] for r in merged.select(partition).distinct().collect()}:
        empty_partition(spark, name, partition, value)
    return len(changed)


def publish(df: DataFrame, name: str) -> str:
    """Store ``df`` as a new version of ``name`` and let readers see it once it is complete.

    Readers use the view ``name``; each version is a table of its own, ``<name>_v<number>``.  If the write
    fails, the view still shows the version before.  Returns the version's table name.
    """
    number = len(versions(df.sparkSession, name)) + 1
    version = f"{name}_v{number:05d}_{uuid.uuid4().hex[:6]}"
    df.write.saveAsTable(version)
    make_current(df.sparkSession, name, version)
    return version


def versions(spark: SparkSession, name: str) -> list[str]:
    """The published versions of ``name``, oldest first."""
    namespace, table = name.split(".")
    found = [t.name for t in spark.catalog.listTables(namespace, f"{table}_v*")]
    return [f"{namespace}.{t}" for t in sorted(found) if re.fullmatch(rf"{table}_v\d+_\w+", t)]


def make_current(spark: SparkSession, name: str, version: str) -> None:
    """Let readers of ``name`` see a published version, for example an earlier one."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {version}")


UPSERT_BUCKETS = 64
BUCKET = "_bucket"


def _bucketed(df: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int"))


def create_keyed(df: DataFrame, name: str, keys: list[str], buckets: int = UPSERT_BUCKETS) -> None:
    """Create or replace a table laid out in hash buckets of its key, ready for upserts."""
    gathered(_bucketed(df.dropDuplicates(keys), keys, buckets), BUCKET).write.partitionBy(BUCKET).mode("overwrite").saveAsTable(name)


def upsert(batch: DataFrame, name: str, keys: list[str], buckets: int = UPSERT_BUCKETS) -> None:
    """Insert or replace rows by key, rewriting only the key buckets the rows fall in.

    The touched buckets are read (partition pruning), merged with the new rows,
    checkpointed to the shared folder and written back with a dynamic partition
    overwrite, and replaying a batch gives the same table.  The batch is computed once.
    """
    from hexfire.session import ensure_checkpoint_dir

    spark = batch.sparkSession
    rows = _bucketed(batch.dropDuplicates(keys), keys, buckets)
    if not spark.catalog.tableExists(name):
        gathered(rows, BUCKET).write.partitionBy(BUCKET).mode("overwrite").saveAsTable(name)
        return
    rows = rows.persist()
    touched = [r[0] for r in rows.select(BUCKET).distinct().collect()]
    if not touched:
        rows.unpersist()
        return
    current = spark.table(name).where(F.col(BUCKET).isin(touched))
    new = rows.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys])  # a null key is a key too
    kept = current.join(new, on=same, how="left_anti")
    ensure_checkpoint_dir(spark)
    merged = gathered(kept.unionByName(rows.select(*current.columns)), BUCKET).checkpoint()
    rows.unpersist()
    overwrite_partitions(merged, name)


def without_buckets(df: DataFrame) -> DataFrame:
    return df.drop(BUCKET)
