"""Operators over variant calls: keys, concordance, ranking, filtering and
site masks.

A variant key is (contig, pos, ref, alt), compared verbatim: case and allele
order matter and alleles are not normalised. Keys come only from rows whose
contig contains ``chr`` (case-sensitive), as a call-set comparison counts
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoframe.functions.variants import contig_rank
from genoframe.operators.intervals import overlapping

KEY = ["contig", "pos", "ref", "alt"]


def variant_keys(calls: DataFrame) -> DataFrame:
    """Distinct keys of the rows whose contig contains ``chr``."""
    return calls.where(F.col("contig").contains("chr")).select(*KEY).distinct()


def shared_variants(truth: DataFrame, test: DataFrame) -> DataFrame:
    """Keys present in both call sets."""
    return variant_keys(truth).intersect(variant_keys(test))


def missed_variants(truth: DataFrame, test: DataFrame) -> DataFrame:
    """Truth keys the test set lacks; test-only keys do not appear."""
    return variant_keys(truth).subtract(variant_keys(test))


def _scored_truth(truth: DataFrame, test: DataFrame) -> DataFrame:
    hits = variant_keys(test).withColumn("_hit", F.lit(True))
    return variant_keys(truth).join(hits, KEY, "left")


def vcf_concordance(truth: DataFrame, test: DataFrame) -> DataFrame:
    """One row: distinct truth keys, those the test set shares, and the rest."""
    scored = _scored_truth(truth, test)
    out = scored.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("_hit").isNotNull()).alias("matches"),
    )
    return out.withColumn("diff", F.col("total") - F.col("matches"))


def concordance_by_contig(truth: DataFrame, test: DataFrame) -> DataFrame:
    """:func:`vcf_concordance` per contig holding truth keys."""
    scored = _scored_truth(truth, test)
    out = scored.groupBy("contig").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("_hit").isNotNull()).alias("matches"),
    )
    return out.withColumn("diff", F.col("total") - F.col("matches"))


def known_keys(known: DataFrame) -> DataFrame:
    """Keys of known sites: the row's own alt text and each comma-separated allele."""
    rows = known.where(F.col("contig").contains("chr"))
    alts = F.array_distinct(F.concat(F.array(F.col("alt")), F.split(F.col("alt"), ",")))
    return rows.select("contig", "pos", "ref", F.explode(alts).alias("alt")).distinct()


def known_site_rate(calls: DataFrame, known: DataFrame) -> DataFrame:
    """One row: distinct call keys, those equal to a known key, and the share."""
    keyed = variant_keys(calls).join(known_keys(known).withColumn("_known", F.lit(True)), KEY, "left")
    out = keyed.agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.count_if(F.col("_known").isNotNull()).alias("n_known"),
    )
    return out.withColumn(
        "fraction", F.when(F.col("n_keys") > 0, F.col("n_known") / F.col("n_keys"))
    )


def with_contig_rank(calls: DataFrame) -> DataFrame:
    """Add ``rank``, the genome-order sort key of the contig (X 25, Y 26, else null)."""
    return calls.withColumn("rank", contig_rank("contig"))


def filter_calls(calls: DataFrame, emit_conf: float = 30.0, call_conf: float = 30.0) -> DataFrame:
    """Drop calls below ``emit_conf`` (and null QUAL); label those below ``call_conf`` LowQual."""
    kept = calls.where(F.col("qual") >= emit_conf)
    return kept.withColumn(
        "filter", F.when(F.col("qual") < call_conf, F.lit("LowQual")).otherwise(F.col("filter"))
    )


def reference_span_rows(df: DataFrame) -> DataFrame:
    """Calls or sites as intervals: ``pos`` to ``pos + length(ref) - 1``."""
    return df.withColumn("start", F.col("pos")).withColumn(
        "end", F.col("pos") + F.greatest(F.length("ref"), F.lit(1)) - 1
    )


def mask_known_sites(calls: DataFrame, known: DataFrame) -> DataFrame:
    """Calls whose position lies in no position covered by a known site.

    A known site covers ``pos .. pos + length(ref) - 1``; alleles are not
    compared. Repeated calls stay; repeated sites change nothing.
    """
    points = calls.withColumn("start", F.col("pos")).withColumn("end", F.col("pos"))
    sites = reference_span_rows(known.select("contig", "pos", "ref")).select("contig", "start", "end")
    longest = sites.agg(F.max(F.col("end") - F.col("start") + 1)).first()[0] or 1
    kept = overlapping(points, sites, "left_anti", span=max(int(longest), 1))
    return kept.drop("start", "end")


def annotate_known_ids(calls: DataFrame, known: DataFrame) -> DataFrame:
    """Calls with ``known_ids``, the identifiers of the known variants that they match, and ``is_known``.

    A site matches when contig, pos and ref are equal and it shares an allele of
    ``alt``. Identifiers are distinct, in text order and joined by ``;``, or null
    if no matching site has one. Every call stays, once. Only distinct calls meet the sites.
    """
    key = ["contig", "pos", "ref", "alt"]
    allele = F.explode(F.array_distinct(F.split("alt", ","))).alias("allele")
    sites = known.select("contig", "pos", "ref", "id", allele)
    ids = F.array_sort(F.collect_set("id"))
    found = (
        calls.select(*key).distinct().select(*key, allele)
        .join(sites, ["contig", "pos", "ref", "allele"])
        .groupBy(*key)
        .agg(F.when(F.size(ids) > 0, F.array_join(ids, ";")).alias("known_ids"), F.lit(True).alias("is_known"))
    )
    return calls.join(found, key, "left").withColumn("is_known", F.coalesce("is_known", F.lit(False)))


def calls_in_targets(calls: DataFrame, targets: DataFrame) -> DataFrame:
    """Calls whose reference span shares a position with some target, each once."""
    spans = reference_span_rows(calls)
    hit = overlapping(spans, targets.select("contig", "start", "end"), "left_semi")
    return hit.drop("start", "end")


def merge_shards(**shards: DataFrame) -> DataFrame:
    """Union all rows of several call sets, labelling each row with its source."""
    frames = [df.withColumn("source", F.lit(name)) for name, df in shards.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def calls_per_region(calls: DataFrame, contigs: DataFrame, regions: DataFrame) -> DataFrame:
    """Calls per region; calls on contigs without a region count under null.

    Both the dictionary and the region table are small (one row per contig),
    so the calls are never shuffled for the lookup.
    """
    lookup = contigs.select("contig", "contig_idx").join(
        F.broadcast(regions.select("contig_idx", "region")), "contig_idx", "inner"
    )
    labelled = calls.select("contig").join(lookup.select("contig", "region"), "contig", "left")
    return labelled.groupBy("region").agg(F.count(F.lit(1)).alias("n_calls"))
