"""Which neighbouring heterozygous calls lie on the same chromosome copy.

A fragment, both mates of a pair, comes from one copy. Where it covers a call and the
next, it votes on whether their alternative alleles go together. Only observations
at the calls take part, and each fragment looks one call ahead, so nothing is paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_BASE_QUAL = 10
MIN_MAPQ = 20
MIN_VOTES = 2
MIN_SHARE = 0.9
_CALL = ["contig", "pos"]


def heterozygous_snvs(calls: DataFrame) -> DataFrame:
    """Distinct passing calls of one base with genotype 0/1. Positions with several are left out."""
    genotype = F.translate(F.substring_index("sample", ":", 1), "|", "/")
    chosen = calls.where((F.col("filter") == "PASS") & genotype.isin("0/1", "1/0") & (F.length("ref") == 1) & (F.length("alt") == 1))
    distinct = chosen.select(*_CALL, "ref", "alt").distinct()
    one = distinct.groupBy(*_CALL).agg(F.count("*").alias("n"), F.first("ref").alias("ref"), F.first("alt").alias("alt"))
    return one.where("n = 1").drop("n")


def phase_calls(calls: DataFrame, observations: DataFrame) -> DataFrame:
    """Phase the calls of :func:`heterozygous_snvs` by ``observations`` (chunk, qname, contig, pos, allele).

    Two neighbours are linked if ``MIN_VOTES`` fragments or more, and ``MIN_SHARE`` of all that
    cover both, agree. Chained links form a set, named by its lowest position in
    ``phase_set``. ``gt`` is ``0|1`` for its first call, and for each next one the same or
    the opposite. Calls without a link have no set and ``0/1``.
    """
    along = Window.partitionBy("contig").orderBy("pos")
    ordered = calls.withColumn("next_pos", F.lead("pos").over(along))
    fragment = ["chunk", "qname", *_CALL]
    met = observations.select(*fragment, "allele").join(ordered, _CALL).groupBy(*fragment, "ref", "alt", "next_pos").agg(F.min("allele").alias("low"), F.max("allele").alias("high"))
    shown = met.where("low = high AND (low = ref OR low = alt)").select(*fragment, "next_pos", (F.col("low") == F.col("alt")).alias("has_alt"))
    ahead = Window.partitionBy("chunk", "qname", "contig").orderBy("pos")
    then = shown.select(*_CALL, "next_pos", "has_alt", F.lead("pos").over(ahead).alias("then_pos"), F.lead("has_alt").over(ahead).alias("then_alt"))
    votes = then.where("then_pos = next_pos").groupBy("contig", F.col("next_pos").alias("pos")).agg(
        F.count_if(F.col("has_alt") == F.col("then_alt")).alias("same"), F.count("*").alias("all")
    )
    most = F.greatest("same", F.col("all") - F.col("same"))
    links = votes.where((most >= MIN_VOTES) & (most >= MIN_SHARE * F.col("all"))).select(*_CALL, (2 * F.col("same") < F.col("all")).alias("swaps"))

    # ``swaps`` is null where a call isn't linked to the one before.
    linked = calls.join(links, _CALL, "left")
    sets = linked.withColumns({"set": F.count_if(F.col("swaps").isNull()).over(along), "turns": F.count_if(F.coalesce("swaps", F.lit(False))).over(along)})
    within = Window.partitionBy("contig", "set")
    first = F.min(F.struct("pos", "turns")).over(within)
    placed = sets.withColumns({"first": first, "size": F.count("*").over(within)})
    swapped = (F.col("turns") - F.col("first.turns")) % 2 == 1
    return placed.select(
        *_CALL, "ref", "alt", F.when(F.col("size") > 1, F.col("first.pos")).alias("phase_set"),
        F.when(F.col("size") == 1, "0/1").when(swapped, "1|0").otherwise("0|1").alias("gt"),
    )
