"""Session helpers: reliable checkpoints, size checks and shared settings.

Lineage is cut with reliable ``checkpoint()`` into the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never with a local checkpoint:
a lost executor must not lose the data behind a cut.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest estimated size, in bytes, of a side we broadcast. A dimension is
# broadcast only after its size was measured below this bound.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# Bytes of a file that one task reads.
SPLIT_SIZE = 16 * 1024 * 1024


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names; required, never invented."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not root:
        root = current.get() if current.isDefined() else None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder to cut lineage")
    if not current.isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for this run."""
    root = checkpoint_root(spark)
    return os.path.join(root, "thali", f"{name}-{uuid.uuid4().hex[:12]}")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder from ``scratch_path`` that this run wrote and has finished with."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint in the shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_rows(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back, for tables as long as the feed.

    Parquet takes a small part of the space of a checkpoint, whose rows are
    not compressed. Unlike a checkpoint, it keeps no partitioning.
    """
    path = scratch_path(df.sparkSession, "rows")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_in_small_splits(spark: SparkSession) -> None:
    """Let a task read ``SPLIT_SIZE`` of a file at most, unless the session has a setting of its own.

    Order rows take about 12 bytes in Parquet and 200 in memory, so a task that
    groups what it reads would hold gigabytes with Spark's default of 128 MB.
    """
    key = "spark.sql.files.maxPartitionBytes"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, SPLIT_SIZE)


def size_of(df: DataFrame) -> DataFrame:
    """One row, ``bytes``: text bytes plus 8 bytes per other value, per row of ``df``.

    One aggregate pass; use it on dimensions and other sides whose size must
    be proven before they are broadcast.
    """
    parts = [F.lit(16)]
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            parts.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)))
        else:
            parts.append(F.lit(8))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return df.agg(F.coalesce(F.sum(total.cast("bigint")), F.lit(0)).alias("bytes"))


def estimated_bytes(df: DataFrame) -> int:
    """Measured size of ``df`` in bytes."""
    return int(size_of(df).first()["bytes"])


def fits_broadcast(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> bool:
    return estimated_bytes(df) <= limit


def default_buckets(spark: SparkSession) -> int:
    """Bucket count for key assignment: one per shuffle partition."""
    n = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(n))
    except ValueError:
        return 200
