"""Which target positions are surely without a variant, and which are undecided.

A missing call means two things: the sample equals the reference there, or too few
reads tell. Both are told apart by how much better the reference explains the
evidence than any other genotype does.

An observation of likelihood ``g`` under its own allele, ``b`` under others and ``m``,
their mean, under a heterozygote splits the ratio of 0/0 to 0/a: each reference
observation adds ``log(g/m)`` and each one of ``a`` takes ``log(m/b)`` away. As
``g * b <= m * m``, genotypes without the reference are never likelier than
the heterozygotes allow, so those decide alone.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genoframe.operators.intervals import merge_intervals

#: How many times as likely as every other genotype 0/0 must be.
MIN_RATIO = 100
#: Positions that are put in order together.
BIN = 1 << 12


def reference_support(pile: DataFrame) -> DataFrame:
    """``contig``, ``pos``, ``support`` and ``depth`` of each site of a pileup.

    ``support`` is the natural logarithm of how many times as likely 0/0 is as the
    best other genotype. One allele that no read shows always competes, so
    a site without reference reads has no support.
    """
    error = F.pow(F.lit(10.0), -F.col("base_qual") / 10.0)
    own, other = 1.0 - error, error / 3.0
    is_ref = (F.col("ref") == F.col("allele")) & (F.length("ref") == 1)
    gain = F.when(is_ref, F.log(2 * own / (own + other))).otherwise(F.log((own + other) / (2 * other)))
    alleles = pile.groupBy("contig", "pos", "ref", "allele").agg(F.sum(F.col("n") * gain).alias("gain"), F.sum("n").alias("n"))
    of_ref, best = F.sum(F.when(is_ref, F.col("gain")).otherwise(0.0)), F.max(F.when(~is_ref, F.col("gain")).otherwise(0.0))
    return alleles.groupBy("contig", "pos").agg((of_ref - F.greatest(best, F.lit(0.0))).alias("support"), F.sum("n").alias("depth"))


def _positions(intervals: DataFrame, *columns: str) -> DataFrame:
    """One row per position; long intervals are cut at the bins first, so that no row makes more than a bin's."""
    bins = intervals.withColumn("bin", F.explode(F.sequence(F.floor(F.col("start") / BIN), F.floor(F.col("end") / BIN))))
    inside = F.sequence(F.greatest("start", F.col("bin") * BIN), F.least("end", (F.col("bin") + 1) * BIN - 1))
    return bins.select("contig", F.explode(inside).alias("pos"), *columns)


def reference_confidence(pile: DataFrame, calls: DataFrame, targets: DataFrame, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Split the targets into stretches of one state: 'variant', 'reference' or 'undecided'.

    A position is 'variant' where a call starts or its ref reaches, 'reference'
    where 0/0 is at least ``min_ratio`` times as likely as any other genotype, and
    'undecided' otherwise, also without evidence. Returns ``contig``, ``start``, ``end``
    (closed), ``state`` and ``min_depth``, the fewest observations at any of the
    stretch's positions. Targets that overlap, touch or repeat are one area.
    """
    area = merge_intervals(targets.where("start <= end").select("contig", F.col("start").cast("long"), F.col("end").cast("long")), gap=1)
    spans = calls.select("contig", F.col("pos").alias("start"), (F.col("pos") + F.length("ref") - 1).alias("end"), F.lit(True).alias("called"))
    facts = (
        _positions(area).withColumn("inside", F.lit(True))
        .unionByName(_positions(spans, "called"), allowMissingColumns=True)
        .unionByName(reference_support(pile), allowMissingColumns=True)
        .withColumn("bin", F.floor(F.col("pos") / BIN))
    )
    state = F.when(F.max("called"), "variant").when(F.max("support") >= math.log(min_ratio), "reference").otherwise("undecided")
    # Dealt by bin, a bin's positions are gathered, ordered and joined into runs without another shuffle.
    sites = (
        facts.repartition("contig", "bin").groupBy("contig", "bin", "pos")
        .agg(state.alias("state"), F.coalesce(F.max("depth"), F.lit(0)).alias("depth"), F.max("inside").alias("inside"))
        .where("inside").select("contig", "bin", F.col("pos").alias("start"), F.col("pos").alias("end"), "state", "depth")
    )
    runs = _joined(sites, ["contig", "bin"])
    # Only runs at the border of a bin can go on in the next one: two a bin at most meet in a contig's group.
    border = (F.col("start") % BIN == 0) | (F.col("end") % BIN == BIN - 1)
    whole = _joined(runs.withColumn("bin", F.when(~border, F.col("bin"))), ["contig", "bin"])
    return whole.select("contig", "start", "end", "state", F.col("depth").alias("min_depth"))


def _joined(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Join neighbours of equal state that touch, within ``keys``."""
    order = Window.partitionBy(*keys).orderBy("start")
    goes_on = (F.lag("end").over(order) + 1 == F.col("start")) & (F.lag("state").over(order) == F.col("state"))
    marked = runs.withColumn("opens", F.when(goes_on, 0).otherwise(1))
    numbered = marked.withColumn("run", F.sum("opens").over(order))
    return numbered.groupBy(*keys, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.first("state").alias("state"), F.min("depth").alias("depth")
    )
