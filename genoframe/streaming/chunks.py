"""Incremental loading of alignment chunks into a stored table, each chunk exactly once.

Alignment files arrive in a folder over time; a Structured Streaming file
source picks up each new file once (its progress lives in the query's
checkpoint), and every micro-batch goes through :func:`load_batch`:

1. rows of chunks already in the ledger are skipped;
2. the kept rows of the remaining chunks are written with dynamic partition
   overwrite, partitioned by chunk, so a chunk offered again replaces its own
   partition instead of adding rows, and Spark's commit protocol makes a
   chunk's files visible only when its write has finished;
3. the batch's chunk names are appended to the ledger.

A stop between steps 2 and 3 replays the batch on restart; step 2 is then an
idempotent overwrite. Readers see only chunks that the ledger names. A chunk may
be spread over any number of files: a run takes all files that are there in one
batch, so all of the chunk's files must be in place when the run starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genoframe.operators.alignments import filter_mapped

STORED_COLUMNS = ["chunk", "qname", "flag", "contig", "contig_idx", "start", "mapq", "cigar"]


def as_stream_path(path: str) -> str:
    """A file-source path for ``path``: a folder as it is, a single file as a one-file glob.

    The file source watches folders; a glob keeps a table stored as one file
    readable as a stream as well.
    """
    head, _, tail = path.rstrip("/").rpartition("/")
    if "." in tail and not any(ch in tail for ch in "*?["):
        return f"{head}/{tail[0]}[{tail[1]}]{tail[2:]}" if len(tail) > 1 else path
    return path


def _ledger(spark: SparkSession, ledger_dir: str) -> DataFrame | None:
    try:
        return spark.read.parquet(ledger_dir)
    except Exception as err:  # a ledger that does not exist yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def load_batch(batch: DataFrame, contigs: DataFrame, table_dir: str, ledger_dir: str) -> None:
    """Store the kept rows of the batch's new chunks, then record those chunks."""
    spark = batch.sparkSession
    ledger = _ledger(spark, ledger_dir)
    fresh = batch if ledger is None else batch.join(ledger.select("chunk"), "chunk", "left_anti")
    kept = filter_mapped(fresh, contigs).select(*STORED_COLUMNS)
    (
        kept.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("chunk")
        .parquet(table_dir)
    )
    fresh.select("chunk").distinct().write.mode("append").parquet(ledger_dir)


def append_chunks(
    spark: SparkSession,
    source_dir: str,
    schema,
    contigs: DataFrame,
    table_dir: str,
    ledger_dir: str,
    checkpoint_dir: str,
) -> None:
    """Run the stream over everything available in ``source_dir`` and stop.

    Safe to call again after a stop or with new files: finished files are not
    read twice (stream checkpoint) and finished chunks are not stored twice
    (ledger and partition overwrite).
    """
    stream = spark.readStream.schema(schema).parquet(source_dir)
    query = (
        stream.writeStream.foreachBatch(lambda df, _epoch: load_batch(df, contigs, table_dir, ledger_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stored_table(spark: SparkSession, table_dir: str, ledger_dir: str) -> DataFrame:
    """The stored rows of all recorded chunks; ``chunk`` is read back from the partition folders as text."""
    schema = "qname string, flag int, contig string, contig_idx int, start long, mapq int, cigar string, chunk string"
    df = spark.read.schema(schema).option("basePath", table_dir).parquet(table_dir)
    return df.join(spark.read.parquet(ledger_dir).distinct(), "chunk", "left_semi").select(*STORED_COLUMNS)
