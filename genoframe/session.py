"""Session settings and shared storage for genoframe jobs."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tables whose values take more than this are never broadcast.
BROADCAST_BYTES = 128 << 20

# Settings every genoframe job relies on. Adaptive execution re-plans joins
# from measured shuffle sizes, splits skewed join partitions and coalesces
# small ones; all three are on by default in Spark 4 and are pinned here so a
# cluster profile cannot silently turn them off.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings genoframe expects."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that persist tables or cut lineage write below it. It must be set by
    the deployment (or by a test); genoframe never invents a machine-local one.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
            d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; genoframe needs a shared folder for "
            "stored tables and lineage cuts"
        )
    return d


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/genoframe/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the reread.

    Reliable checkpoints survive executor loss, unlike cached or locally
    checkpointed data. The frame is persisted while the checkpoint is written,
    so its plan runs once rather than once for the job and again for the
    checkpoint files; the persisted blocks are released afterwards and later
    reads come from the checkpoint.
    """
    shared_dir(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist(blocking=False)


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Broadcast ``df`` only when its values take at most ``max_bytes``.

    The check adds up their sizes in one job. Beyond the bound the frame is returned
    as is, so the join shuffles both sides and adaptive execution handles skew.
    """
    def size(field: T.StructField) -> Column:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            return F.lit(8) + F.coalesce(F.octet_length(value), F.lit(0))
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            return F.octet_length(F.to_json(F.struct(value)))
        return F.lit(8)

    total = df.agg(F.sum(sum(map(size, df.schema.fields), F.lit(0)).cast("long"))).first()[0] or 0
    return F.broadcast(df) if total <= max_bytes else df
