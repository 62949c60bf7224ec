"""Table writers: partition-replacing upserts, appends and overwrites.

Parquet has no ``MERGE``; an upsert here reads only the touched partitions
of the stored table, merges them with the new landings as a pure DataFrame
function, stages the result in the checkpoint folder and then replaces just
those partitions with dynamic partition overwrite. One writer per table.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import checkpoint_dir


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored table exists at ``path`` (on any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder of part files rather than a single file."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory())


def staging_path(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint folder for one staged write."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"staging-{label}-{uuid.uuid4().hex}")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder once, compressed and by column, and read it from there.

    For wide rows and long texts: readers take only the columns they use.
    """
    path = staging_path(df.sparkSession, "table")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_through_stage(spark: SparkSession, df: DataFrame, label: str, write) -> None:
    """Materialise ``df`` in a staging folder made here, ``write`` it on, then remove that folder.

    Staging cuts the lineage between reading a stored table and replacing
    it; only the staging folder this call created is removed.
    """
    stage = staging_path(spark, label)
    df.write.mode("overwrite").parquet(stage)
    write(spark.read.parquet(stage))
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(stage)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def replace_partitions(rows: DataFrame, path: str, partition_col: str) -> None:
    """Write ``rows`` over the partitions of ``path`` that they belong to.

    Rows of a partition are brought together first, large partitions in
    several parts. Otherwise every task would write a file into every partition.
    """
    together = rows.hint("rebalance", partition_col)
    together.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)


_made: set[str] = set()


def _versions(spark: SparkSession, path: str) -> list[tuple[int, bool]]:
    """(number, finished) of every version under ``path``. Spark marks a folder when its write has finished."""
    jvm, p = spark.sparkContext._jvm, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    marked = lambda name: bool(fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/{name}/_SUCCESS")))
    return sorted((int(n[8:]), marked(n)) for n in names if n.startswith("version-"))


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest finished version of a table that :func:`write_version` writes, or None."""
    finished = [n for n, done in _versions(spark, path) if done]
    return spark.read.parquet(f"{path}/version-{finished[-1]}") if finished else None


def write_version(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Write a small table anew beside its older versions. ``df`` may read them.

    A stop at any point leaves the version before it or the new one in force,
    never a part. Of the older versions, the one before stays for readers that
    have begun; those that this session wrote earlier are removed.
    """
    known = _versions(spark, path)
    number = known[-1][0] + 1 if known else 0
    df.write.parquet(f"{path}/version-{number}")
    _made.add(f"{path}/version-{number}")
    for old, _ in known[:-1]:
        if f"{path}/version-{old}" in _made:
            p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/version-{old}")
            p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
            _made.discard(f"{path}/version-{old}")


def upsert_partitions(
    spark: SparkSession,
    merged_fn,
    new_rows: DataFrame,
    path: str,
    partition_col: str,
) -> DataFrame:
    """Replace the partitions of ``path`` that ``new_rows`` touch.

    ``merged_fn(existing_or_None, new_rows)`` returns the merged rows of the
    touched partitions. The stored table is read with a semi join on the
    partition column, so only touched partitions are scanned.
    """
    touched = new_rows.select(partition_col).distinct()
    existing = None
    if _exists(spark, path):
        existing = spark.read.parquet(path).join(touched, partition_col, "left_semi")
    merged = merged_fn(existing, new_rows)
    write_through_stage(
        spark,
        merged,
        "upsert",
        lambda staged: replace_partitions(staged, path, partition_col),
    )
    return spark.read.parquet(path)


def append(df: DataFrame, path: str, partition_cols: Sequence[str] = ()) -> None:
    w = df.write.mode("append")
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    w.parquet(path)


def append_new_keys(spark: SparkSession, df: DataFrame, path: str, key: Sequence[str]) -> DataFrame:
    """Append rows whose key is absent from the stored table (insert-if-absent)."""
    new = df
    if _exists(spark, path):
        new = df.join(spark.read.parquet(path).select(*key), list(key), "left_anti")
    write_through_stage(spark, new, "append", lambda staged: staged.write.mode("append").parquet(path))
    return spark.read.parquet(path)


def overwrite(df: DataFrame, path: str, partition_cols: Sequence[str] = ()) -> None:
    w = df.write.mode("overwrite")
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    w.parquet(path)


def keyed_merge(key: Sequence[str], first: Sequence[str], last: Sequence[str]):
    """Merge function for :func:`upsert_partitions` over rows carrying order keys.

    Stored rows keep ``_first_order`` (the write that created the key) and
    ``_last_order`` (the latest write); a new write has both equal to its own
    order. Re-applying the same writes leaves the table unchanged.
    """

    def merge(existing: DataFrame | None, writes: DataFrame) -> DataFrame:
        rows = writes if existing is None else writes.unionByName(existing.select(*writes.columns))
        return rows.groupBy(*key).agg(
            *[F.min_by(c, "_first_order").alias(c) for c in first],
            *[F.max_by(c, "_last_order").alias(c) for c in last],
            F.min("_first_order").alias("_first_order"),
            F.max("_last_order").alias("_last_order"),
            *[F.first(c).alias(c) for c in writes.columns if c not in (*key, *first, *last, "_first_order", "_last_order")],
        )

    return merge


def upsert_keyed(
    spark: SparkSession,
    writes: DataFrame,
    path: str,
    key: Sequence[str],
    first: Sequence[str],
    last: Sequence[str],
    order: Sequence[str],
    partition_col: str,
) -> DataFrame:
    """Upsert ``writes`` on ``key``: the first write sets ``first`` columns, the latest ``last``.

    ``partition_col`` must be a function of the key (for ticks, the UTC day).
    """
    o = F.struct(*order)
    w = writes.select(*key, *first, *last, partition_col, o.alias("_first_order"), o.alias("_last_order"))
    return upsert_partitions(spark, keyed_merge(key, first, last), w, path, partition_col)


TICK_FIRST = ["venue", "open_price", "high", "low", "bid_price", "ask_price"]
TICK_LAST = ["price", "volume"]


def upsert_tick_table(spark: SparkSession, landings: DataFrame, path: str) -> DataFrame:
    """Upsert tick landings (with ``seq``) into the tick table partitioned by UTC day."""
    w = landings
    if "venue" not in w.columns:
        w = w.withColumn("venue", F.lit(None).cast("string"))
    w = w.withColumn("day", F.to_date("timestamp"))
    return upsert_keyed(spark, w, path, ["symbol", "timestamp"], TICK_FIRST, TICK_LAST, ["seq"], "day")
