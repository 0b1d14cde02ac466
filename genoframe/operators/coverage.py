"""Sequencing depth of capture targets, from where aligned stretches begin and end.

The genome is cut into bins. Within each, the depth changes only where a stretch
begins or ends, so running sums over those changes give runs of equal depth.
Targets meet the runs of their bins. No row is made for a single base, and a
pile of reads at one place is one change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genoframe.functions.alignment import cigar_ops

BIN = 1 << 12
GOOD_DEPTH = 20


def aligned_stretches(start: str = "start", cigar: str = "cigar") -> Column:
    """Stretches of the reference that the read's bases are aligned to (CIGAR M, = and X), as (``start``, ``end``)."""
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    begin = F.struct(F.col(start).cast("long").alias("at"), none.alias("found"))

    def step(state: Column, op: Column) -> Column:
        at, found = state["at"], state["found"]
        behind = at + F.when(op["op"].isin(*"MDN=X"), op["len"]).otherwise(0)
        stretch = F.array(F.struct(at.alias("start"), (behind - 1).alias("end")))
        grown = F.when(op["op"].isin(*"M=X") & (op["len"] > 0), F.concat(found, stretch)).otherwise(found)
        return F.struct(behind.alias("at"), grown.alias("found"))

    return F.aggregate(cigar_ops(cigar), begin, step, lambda state: state["found"])


def _in_bins(rows: DataFrame) -> DataFrame:
    """Cut intervals (``start``, ``end``) at the bins' borders: the part in each bin is ``low`` to ``high``."""
    bins = F.sequence(F.floor(F.col("start") / BIN), F.floor(F.col("end") / BIN))
    cut = rows.withColumn("bin", F.explode(bins))
    return cut.withColumns({"low": F.greatest("start", F.col("bin") * BIN), "high": F.least("end", (F.col("bin") + 1) * BIN - 1)})


def depth_runs(reads: DataFrame) -> DataFrame:
    """Runs of equal depth above 0: ``contig``, ``bin``, ``low``, ``high`` and ``depth``. No run leaves its bin."""
    stretches = reads.select("contig", F.inline(aligned_stretches()))
    change = F.inline(F.array(F.struct(F.col("low").alias("at"), F.lit(1).alias("by")), F.struct((F.col("high") + 1).alias("at"), F.lit(-1).alias("by"))))
    changes = _in_bins(stretches).select("contig", "bin", change).groupBy("contig", "bin", "at").agg(F.sum("by").alias("by"))
    order = Window.partitionBy("contig", "bin").orderBy("at")
    runs = changes.select("contig", "bin", F.col("at").alias("low"), (F.lead("at").over(order) - 1).alias("high"), F.sum("by").over(order).alias("depth"))
    return runs.where("depth > 0")


def target_coverage(reads: DataFrame, targets: DataFrame, good_depth: int = GOOD_DEPTH) -> DataFrame:
    """How deeply and how completely each distinct target is sequenced.

    ``reads`` are the alignments to count, each for every base it aligns. Returns
    ``contig``, ``start``, ``end``, ``mean_depth``, ``min_depth`` and ``fraction_20x``, the share
    of positions with a depth of ``good_depth`` or more. Targets without reads stay, with
    zeros, and overlapping ones are reported apart.
    """
    key = ["contig", "start", "end"]
    distinct = targets.select(*key).distinct()
    runs = depth_runs(reads).select("contig", "bin", F.col("low").alias("run_low"), F.col("high").alias("run_high"), "depth")
    met = _in_bins(distinct).join(runs, ["contig", "bin"]).where("run_low <= high AND low <= run_high")
    size = F.least("high", "run_high") - F.greatest("low", "run_low") + 1
    found = met.groupBy(*key).agg(
        F.sum(size).alias("covered"), F.sum(size * F.col("depth")).alias("total"), F.min("depth").alias("least"),
        F.sum(F.when(F.col("depth") >= good_depth, size).otherwise(0)).alias("good"),
    )
    length = F.col("end") - F.col("start") + 1
    some = lambda c: F.coalesce(c, F.lit(0))
    return distinct.join(found, key, "left").select(
        *key, (some("total") / length).alias("mean_depth"),
        F.when(F.col("covered") == length, F.col("least")).otherwise(0).cast("long").alias("min_depth"),
        (some("good") / length).alias("fraction_20x"),
    )
