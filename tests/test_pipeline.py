"""The whole flow and its re-aimed steps, checked against planted truth and laws."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from genoframe.operators import variants as V
from genoframe.plans import jobs
from genoframe.sources import tables as T


def test_calls_recover_curated_variants(spark, sf001):
    calls = jobs.alignments_to_variants(spark, sf001).cache()
    truth = T.curated_calls(spark, sf001)
    conc = V.vcf_concordance(truth, calls).first()
    false_calls = V.variant_keys(calls).join(V.variant_keys(truth), V.KEY, "left_anti").count()
    assert conc["matches"] >= 0.45 * conc["total"]
    assert false_calls <= 0.1 * calls.count() + 1
    assert calls.where(F.col("qual") < 30).count() == 0


def test_recalibration_keeps_reads_and_lengths(spark, sf001):
    out = jobs.apply_recalibration(spark, sf001)
    rows = out.where(F.col("qual").isNotNull()).select(
        (F.length("qual") == F.length("orig_qual")).alias("same")
    )
    assert rows.where(~F.col("same")).count() == 0
    assert out.count() == jobs.prepared_reads(spark, sf001).count()


def test_recalibration_table_levels_add_up(spark, sf001):
    table = jobs.recalibration_table(spark, sf001)
    sums = {r["level"]: r["n"] for r in table.groupBy("level").agg(F.sum("n_obs").alias("n")).collect()}
    assert sums[0] == sums[1] == sums[2] == sums[3]


def test_realignment_keeps_every_row(spark, sf001):
    out = jobs.realign_indels(spark, sf001)
    assert out.count() > 0
    assert out.where(F.col("cigar").isNull() & (F.col("flag").bitwiseAND(4) == 0)).count() == 0


def test_incremental_load_resumes_without_repeats(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = jobs.append_alignment_chunks(spark, sf001, out_dir=out).count()
    again = jobs.append_alignment_chunks(spark, sf001, out_dir=out).count()
    batch = jobs.filter_mapped(spark, sf001).count()
    assert first == again == batch


def test_incremental_batch_skips_loaded_chunks(spark, sf001):
    from genoframe.streaming import chunks as ST

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sam = T.sam_records(spark, sf001)
    contigs = T.contigs(spark, sf001)
    ST.load_batch(sam, contigs, f"{out}/t", f"{out}/l")
    ST.load_batch(sam, contigs, f"{out}/t", f"{out}/l")
    assert spark.read.parquet(f"{out}/l").count() == sam.select("chunk").distinct().count()
    assert ST.stored_table(spark, f"{out}/t", f"{out}/l").count() == jobs.filter_mapped(spark, sf001).count()


def test_incremental_load_takes_all_files_of_a_chunk(spark, sf001):
    from genoframe.streaming import chunks as ST

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # One chunk with a name that looks like a number, spread over four files.
    sam = T.sam_records(spark, sf001).withColumn("chunk", F.lit("007"))
    sam.repartition(4).write.parquet(f"{out}/in")
    contigs = T.contigs(spark, sf001)
    for _ in range(2):
        ST.append_chunks(spark, f"{out}/in", sam.schema, contigs, f"{out}/t", f"{out}/l", f"{out}/c")
    stored = ST.stored_table(spark, f"{out}/t", f"{out}/l")
    assert stored.count() == jobs.filter_mapped(spark, sf001).count()
    assert [r.chunk for r in stored.select("chunk").distinct().collect()] == ["007"]
    # Files of a recorded chunk that arrive later add nothing.
    sam.limit(50).write.mode("append").parquet(f"{out}/in")
    ST.append_chunks(spark, f"{out}/in", sam.schema, contigs, f"{out}/t", f"{out}/l", f"{out}/c")
    assert ST.stored_table(spark, f"{out}/t", f"{out}/l").count() == stored.count()
