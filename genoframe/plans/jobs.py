"""Jobs over a data folder: each reads the stored tables it needs, runs the
operators and returns a DataFrame with a fixed set of columns.

Every job takes ``(spark, data_dir)``. Jobs that also write files take an
``out_dir``; without one they write a fresh folder below the shared
``spark.checkpoint.dir``.

Shared definitions used throughout:

* *kept rows*: alignment rows with flag bit 4 clear whose contig is, exactly,
  a dictionary contig with index 1..24 (chr1..chr22, chrX, chrY);
  secondary, supplementary and repeated rows stay;
* *targets*: capture-target BED rows as 1-based closed intervals, empty or
  inverted rows dropped;
* *regions*: the contigs packed greedily into four balanced groups by kept
  row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.functions.alignment import DUPLICATE, QC_FAIL, SECONDARY, SUPPLEMENTARY, is_primary
from genoframe.functions.variants import contig_rank
from genoframe.operators import accuracy as AC
from genoframe.operators import alignments as A
from genoframe.operators import coverage as CV
from genoframe.operators import duplicates as D
from genoframe.operators import intervals as I
from genoframe.operators import quality as Q
from genoframe.operators import regions as R
from genoframe.operators import variants as V
from genoframe.operators import align as AL
from genoframe.operators import calling as C
from genoframe.operators import confidence as CF
from genoframe.operators import observations as O
from genoframe.operators import phasing as PH
from genoframe.operators import realign as RA
from genoframe.plans import pipeline as PL
from genoframe.operators.ordering import number_rows
from genoframe.session import cut_lineage, run_dir
from genoframe.sinks import text as S
from genoframe.sources import records as P
from genoframe.sources import tables as T

N_REGIONS = 4


# ---------------------------------------------------------------- helpers


def kept_rows(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Kept alignment rows with ``contig_idx``."""
    sam = T.sam_records(spark, data_dir, columns)
    return A.filter_mapped(sam, T.contigs(spark, data_dir))


def kept_with_end(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Kept rows with their alignment ``end``."""
    from genoframe.functions.alignment import alignment_end

    return kept_rows(spark, data_dir, columns).withColumn("end", alignment_end("start", "cigar"))


def targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.read_bed(T.exome_targets(spark, data_dir)).rows


def regions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = kept_rows(spark, data_dir, ["flag", "contig"])
    return R.assign_regions(R.count_by_contig(kept), N_REGIONS)


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or run_dir(spark, job)


# ---------------------------------------------------------------- alignments


def filter_mapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows with every alignment column and ``contig_idx``."""
    return kept_rows(spark, data_dir)


def with_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alignment keyed by contig index, start and end."""
    sam = T.sam_records(spark, data_dir, ["chunk", "qname", "flag", "contig", "start", "cigar"])
    out = A.with_coordinates(sam, T.contigs(spark, data_dir))
    return out.select("chunk", "qname", "flag", "contig", "contig_idx", "start", "cigar", "end")


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chunk: alignment rows and kept rows."""
    sam = T.sam_records(spark, data_dir, ["chunk", "flag", "contig"])
    return A.record_counts(sam, T.contigs(spark, data_dir))


def count_by_contig(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows per contig, largest first."""
    return R.count_by_contig(kept_rows(spark, data_dir, ["flag", "contig"]))


def assign_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per contig with kept rows: its count and balanced region."""
    return regions_table(spark, data_dir)


def attach_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept row labelled with its contig's region."""
    kept = kept_rows(spark, data_dir, ["chunk", "qname", "flag", "contig", "start"])
    out = R.attach_region(kept, regions_table(spark, data_dir))
    return out.select("chunk", "qname", "flag", "contig_idx", "start", "region")


def region_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: contigs and kept rows received."""
    return R.region_balance(regions_table(spark, data_dir))


def clean_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignments clipped to their contig's end, with MAPQ 0 on unmapped rows."""
    sam = T.sam_records(spark, data_dir, ["chunk", "qname", "flag", "contig", "start", "mapq", "cigar"])
    return A.clean_alignments(sam, T.contigs(spark, data_dir))


def set_read_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alignment stamped with the default read group."""
    sam = T.sam_records(spark, data_dir, ["chunk", "qname", "flag", "tags"])
    out = A.set_read_group(sam)
    return out.select("chunk", "qname", "flag", "rg_id", "library", "platform", "unit", "sample", "tags")


def pair_mates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary rows with mate position, strand and template length refilled."""
    sam = T.sam_records(spark, data_dir, ["chunk", "qname", "flag", "contig", "start", "cigar"])
    out = A.pair_mates(sam)
    return out.select("chunk", "qname", "flag", "mate_contig", "mate_start", "mate_reverse", "tlen")


def set_pair_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary reads with their proper-pair and mate flags set anew."""
    sam = T.sam_records(spark, data_dir, ["chunk", "qname", "flag", "contig", "start", "cigar"])
    return A.set_pair_flags(sam).select("chunk", "qname", "contig", "start", "old_flag", "flag")


def sort_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows per region in (contig_idx, start, qname, flag) order, with their place."""
    kept = kept_rows(spark, data_dir, ["qname", "flag", "contig", "start"])
    labelled = R.attach_region(kept, regions_table(spark, data_dir)).select(
        "region", "contig_idx", "start", "qname", "flag"
    )
    order = [F.col(c).asc_nulls_last() for c in ("contig_idx", "start", "qname", "flag")]
    numbered = number_rows(labelled, order, group_cols=["region"], name="pos_in_region")
    return numbered.select("region", "pos_in_region", "contig_idx", "start", "qname", "flag")


def load_alignments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store kept rows with coordinates and regions, partitioned by region and sorted.

    The table lands in ``<out>/alignments`` (one folder per region, rows in
    (contig_idx, start, qname, flag) order across part files) with the contig
    dictionary in ``<out>/contigs``. Returns the stored table.
    """
    out = _out(spark, "load_alignments", out_dir)
    kept = kept_with_end(spark, data_dir, ["chunk", "qname", "flag", "contig", "start", "mapq", "cigar"])
    labelled = R.attach_region(kept, regions_table(spark, data_dir))
    cols = ["chunk", "qname", "flag", "contig", "contig_idx", "start", "end", "mapq", "cigar", "region"]
    order = ["region", "contig_idx", "start", "qname", "flag"]
    (
        labelled.select(*cols)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .write.mode("errorifexists")
        .partitionBy("region")
        .parquet(f"{out}/alignments")
    )
    T.contigs(spark, data_dir).write.mode("errorifexists").parquet(f"{out}/contigs")
    return spark.read.parquet(f"{out}/alignments").select(*cols)


def region_sam_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each region's kept reads, sorted, as a SAM file with its header; returns the numbered lines.

    Qualities are Phred+33. The files are ``<out>/regions/region<n>.sam``.
    """
    out = _out(spark, "region_sam_export", out_dir)
    sam, contigs = T.sam_records(spark, data_dir), T.contigs(spark, data_dir)
    norm = Q.normalize_qualities(sam, Q.detect_quality_encoding(sam, ["chunk"]), ["chunk"])
    norm.quarantine.write.mode("errorifexists").parquet(f"{out}/quarantine")
    labelled = R.attach_region(A.filter_mapped(norm.rows, contigs), regions_table(spark, data_dir))
    lines = labelled.select("region", "contig_idx", F.coalesce("start", F.lit(0)).alias("start"), "qname", "flag", S.sam_record_line().alias("line"))
    order = [F.col(c).asc_nulls_first() for c in ("contig_idx", "start", "qname", "flag", "line")]
    numbered = number_rows(lines, order, group_cols=["region"]).select("region", "line_no", "line")
    S.write_region_sams(numbered, contigs, f"{out}/regions", N_REGIONS)
    return numbered


# ---------------------------------------------------------------- intervals


def covered_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Islands of kept reads joined within 51 bases."""
    kept = kept_with_end(spark, data_dir, ["flag", "contig", "start", "cigar"])
    return I.covered_intervals(kept)


def intersect_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared part of every (target, island) pair."""
    islands = covered_intervals(spark, data_dir)
    return I.intersect_intervals(targets(spark, data_dir), islands)


def restrict_to_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows touching at least one target, each once."""
    kept = kept_with_end(spark, data_dir, ["chunk", "qname", "flag", "contig", "start", "cigar"])
    out = I.restrict_to_intervals(kept, targets(spark, data_dir))
    return out.select("chunk", "qname", "flag", "contig", "start", "end")


def on_target_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chunk: kept rows, those on target, and the share."""
    kept = kept_with_end(spark, data_dir, ["chunk", "flag", "contig", "start", "cigar"])
    return I.on_target_fraction(kept, targets(spark, data_dir))


def target_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct target: primary kept rows touching it."""
    kept = kept_with_end(spark, data_dir, ["flag", "contig", "start", "cigar"])
    counted = kept.where(is_primary("flag"))
    return I.target_depth(counted, targets(spark, data_dir))


def target_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct target: mean and least depth, and the share of positions read 20 times or more."""
    marked = D.mark_duplicates(T.sam_records(spark, data_dir, [*_DUP_COLS, "mapq"]))
    skipped = SECONDARY | QC_FAIL | DUPLICATE | SUPPLEMENTARY
    counted = A.filter_mapped(marked, T.contigs(spark, data_dir)).where(
        (F.col("mapq") >= 20) & (F.col("flag").bitwiseAND(skipped) == 0) & F.col("start").isNotNull() & F.col("cigar").isNotNull()
    )
    return CV.target_coverage(counted, targets(spark, data_dir))


def interval_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contig: targets, first start and last end in genome order."""
    return I.interval_summary(targets(spark, data_dir), ["contig"])


def merge_padded_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targets padded 10 bases on the left and merged, contigs lower-cased."""
    return I.merge_padded_intervals(targets(spark, data_dir), pad=10)


def write_bed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Covered islands written as BED text; returns the rows written."""
    out = _out(spark, "write_bed", out_dir)
    return S.write_bed(covered_intervals(spark, data_dir), f"{out}/covered.bed")


def write_interval_list(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Covered islands written as ``contig:start-end`` lines; returns the lines."""
    out = _out(spark, "write_interval_list", out_dir)
    return S.write_interval_list(covered_intervals(spark, data_dir), f"{out}/covered.interval_list")


# ---------------------------------------------------------------- sources


def read_bed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Targets as 1-based closed intervals; empty or inverted rows are quarantined."""
    parsed = P.read_bed(T.exome_targets(spark, data_dir))
    parsed.quarantine.write.mode("errorifexists").parquet(f"{_out(spark, 'read_bed', out_dir)}/quarantine")
    return parsed.rows


def read_contigs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The dictionary; entries without a positive length are quarantined."""
    parsed = P.read_contigs(T.load(spark, data_dir, "contigs"))
    parsed.quarantine.write.mode("errorifexists").parquet(f"{_out(spark, 'read_contigs', out_dir)}/quarantine")
    return parsed.rows


def read_fasta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference tiles, upper-cased, keyed by contig index and position."""
    return P.read_fasta(T.ref_tiles(spark, data_dir), T.contigs(spark, data_dir))


def read_sam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed alignments with resolved mate contig and a tag map."""
    return P.read_sam(T.sam_records(spark, data_dir))


def read_vcf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed calls with an INFO map and the genotype."""
    return P.read_vcf(T.sample_calls(spark, data_dir))


def read_fastq(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed reads with pair name and mate; malformed records are quarantined."""
    parsed = P.read_fastq(T.fastq_reads(spark, data_dir))
    parsed.quarantine.write.mode("errorifexists").parquet(f"{_out(spark, 'read_fastq', out_dir)}/quarantine")
    return parsed.rows


def normalize_fastq_qualities(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed reads with Phred+64 chunks converted to Phred+33.

    Malformed records and records that cannot be converted are quarantined.
    """
    out = _out(spark, "normalize_fastq_qualities", out_dir)
    parsed = P.read_fastq(T.fastq_reads(spark, data_dir))
    enc = Q.detect_quality_encoding(parsed.rows, ["chunk"])
    norm = Q.normalize_qualities(parsed.rows, enc, ["chunk"])
    parsed.quarantine.write.mode("errorifexists").parquet(f"{out}/malformed")
    norm.quarantine.write.mode("errorifexists").parquet(f"{out}/unconvertible")
    return norm.rows


def detect_quality_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chunk: highest quality and its encoding."""
    sam = T.sam_records(spark, data_dir, ["chunk", "qual"])
    return Q.detect_quality_encoding(sam, ["chunk"])


def normalize_qualities(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alignments with Phred+64 chunks rewritten as Phred+33; bad rows quarantined."""
    sam = T.sam_records(spark, data_dir, ["chunk", "qname", "flag", "contig", "start", "qual"])
    enc = Q.detect_quality_encoding(sam, ["chunk"])
    norm = Q.normalize_qualities(sam, enc, ["chunk"])
    norm.quarantine.write.mode("errorifexists").parquet(
        f"{_out(spark, 'normalize_qualities', out_dir)}/quarantine"
    )
    return norm.rows


# ---------------------------------------------------------------- duplicates

_DUP_COLS = ["chunk", "qname", "flag", "contig", "start", "cigar", "qual"]


def mark_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alignment, with bit 1024 on the losing examined reads."""
    marked = D.mark_duplicates(T.sam_records(spark, data_dir, _DUP_COLS))
    return marked.select("chunk", "qname", "flag", "contig", "start")


def duplicate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Examined unpaired reads and pairs, their duplicates and the fraction."""
    return D.duplicate_metrics(T.sam_records(spark, data_dir).drop("tags"))


def duplicate_rate_by_chunk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chunk: examined rows and those marked duplicate."""
    marked = D.mark_duplicates(T.sam_records(spark, data_dir, _DUP_COLS))
    return D.duplicate_rate_by_chunk(marked)


# ---------------------------------------------------------------- variants


def variant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (contig, pos, ref, alt) keys of the sample's calls."""
    return V.variant_keys(T.sample_calls(spark, data_dir))


def shared_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys in both the curated and the sample call sets."""
    return V.shared_variants(T.curated_calls(spark, data_dir), T.sample_calls(spark, data_dir))


def missed_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated keys the sample calls lack."""
    return V.missed_variants(T.curated_calls(spark, data_dir), T.sample_calls(spark, data_dir))


def vcf_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct truth keys, shared keys and missed keys."""
    return V.vcf_concordance(T.curated_calls(spark, data_dir), T.sample_calls(spark, data_dir))


def concordance_by_contig(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concordance per contig holding truth keys."""
    return V.concordance_by_contig(T.curated_calls(spark, data_dir), T.sample_calls(spark, data_dir))


def call_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kind of variant: precision and recall of the sample's calls inside the targets."""
    return AC.call_accuracy(
        T.curated_calls(spark, data_dir), T.sample_calls(spark, data_dir), targets(spark, data_dir), reference(spark, data_dir), T.contigs(spark, data_dir)
    )


def known_site_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the sample's distinct keys that are known sites."""
    return V.known_site_rate(T.sample_calls(spark, data_dir), T.known_sites(spark, data_dir))


def with_contig_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls with their contig's genome-order rank."""
    calls = T.sample_calls(spark, data_dir).select("contig", "pos", "ref", "alt")
    return V.with_contig_rank(calls)


def filter_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls with QUAL >= 30, labelled LowQual below the calling threshold."""
    calls = T.sample_calls(spark, data_dir).select("contig", "pos", "ref", "alt", "qual", "filter")
    return V.filter_calls(calls, emit_conf=30.0, call_conf=30.0)


def mask_known_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls at positions no known site covers."""
    calls = T.sample_calls(spark, data_dir).select("contig", "pos", "ref", "alt")
    return V.mask_known_sites(calls, T.known_sites(spark, data_dir))


def annotate_known_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each call with the identifiers of the known variants it matches."""
    found = V.annotate_known_ids(T.sample_calls(spark, data_dir), T.known_sites(spark, data_dir).select("contig", "pos", "ref", "alt", "id"))
    return found.select("contig", "pos", "ref", "alt", "known_ids", "is_known")


def calls_in_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls whose reference span touches a target."""
    calls = T.sample_calls(spark, data_dir).select("contig", "pos", "ref", "alt", "qual")
    return V.calls_in_targets(calls, targets(spark, data_dir))


def merge_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All curated rows (source 'truth') and sample rows (source 'test')."""
    cols = ["contig", "pos", "ref", "alt", "qual", "filter"]
    out = V.merge_shards(
        truth=T.curated_calls(spark, data_dir).select(*cols),
        test=T.sample_calls(spark, data_dir).select(*cols),
    )
    return out.select("source", *cols)


def calls_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per region; calls on contigs without a region under null."""
    return V.calls_per_region(
        T.sample_calls(spark, data_dir), T.contigs(spark, data_dir), regions_table(spark, data_dir)
    )


def sort_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls in (rank, contig, pos, ref, alt) order with their line number."""
    calls = V.with_contig_rank(T.sample_calls(spark, data_dir).select("contig", "pos", "ref", "alt"))
    order = [F.col(c).asc_nulls_last() for c in ("rank", "contig", "pos", "ref", "alt")]
    numbered = number_rows(calls, order)
    return numbered.select("line_no", "rank", "contig", "pos", "ref", "alt")


def combine_region_calls(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all calls as one VCF in genome order, header first; returns the numbered calls."""
    out = _out(spark, "combine_region_calls", out_dir)
    calls = T.sample_calls(spark, data_dir)
    order = [contig_rank("contig").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ("contig", "pos", "ref", "alt")
    ]
    numbered = number_rows(calls, order)
    S.write_vcf(numbered, T.contigs(spark, data_dir), f"{out}/combined.vcf", header=True, single_file=True)
    return numbered.select("line_no", "contig", "pos", "ref", "alt", "qual", "filter")


def region_vcf_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one VCF per region; returns each call's region and line number."""
    out = _out(spark, "region_vcf_export", out_dir)
    contigs = T.contigs(spark, data_dir)
    lookup = contigs.select("contig", "contig_idx").join(
        F.broadcast(regions_table(spark, data_dir).select("contig_idx", "region")), "contig_idx", "inner"
    )
    calls = T.sample_calls(spark, data_dir).join(lookup, "contig", "inner")
    order = [F.col(c).asc_nulls_last() for c in ("contig_idx", "pos", "ref", "alt")]
    numbered = number_rows(calls, order, group_cols=["region"])
    S.write_region_vcfs(numbered, contigs, f"{out}/regions", n_regions=N_REGIONS)
    return numbered.select("region", "line_no", "contig", "pos", "ref", "alt")


# ---------------------------------------------------------------- base-level evidence and calling


def reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-cased reference tiles."""
    return P.read_fasta(T.ref_tiles(spark, data_dir), T.contigs(spark, data_dir)).select("contig", "tile_start", "bases")


def prepared_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows with qualities repaired, clipped to contig ends, duplicates marked, read group set."""
    return PL.prepare_alignments(kept_rows(spark, data_dir), T.contigs(spark, data_dir)).reads


def base_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per aligned base or indel of every kept read, beside the reference base."""
    kept = kept_rows(spark, data_dir)
    return O.base_observations(kept, reference(spark, data_dir), keep=["chunk", "qname"])


def pileup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evidence per site, allele and base quality from duplicate-marked kept reads."""
    marked = C.countable_reads(D.mark_duplicates(kept_rows(spark, data_dir)))
    # Reads with and without gaps take different ways; duplicates are marked once for both.
    reads = cut_lineage(marked.select("contig", "start", "flag", "mapq", "cigar", "seq", "qual"))
    return C.pileup(O.base_observations(reads, reference(spark, data_dir), tally=C.TALLY))


def _calling_pile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pileup of the evidence inside the calling intervals."""
    reads = prepared_reads(spark, data_dir)
    intervals = PL.calling_intervals(reads, targets(spark, data_dir))
    restricted = PL.restrict_reads(reads, intervals)
    return C.pileup(PL.observations_in(restricted, reference(spark, data_dir), intervals))


def call_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genotyped SNVs and short indels inside the calling intervals, before confidence filtering."""
    return C.call_variants(_calling_pile(spark, data_dir))


def reference_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of the targets with a variant, surely without one, or undecided."""
    pile = cut_lineage(_calling_pile(spark, data_dir))
    known = T.contigs(spark, data_dir).where("contig_idx BETWEEN 1 AND 24")
    return CF.reference_confidence(pile, C.call_variants(pile), targets(spark, data_dir).join(known, "contig", "left_semi"))


def phase_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sample's heterozygous SNVs, phased by the read pairs that cover neighbours."""
    calls = cut_lineage(PH.heterozygous_snvs(T.sample_calls(spark, data_dir)))
    sites = calls.select("contig", F.col("pos").alias("start"), F.col("pos").alias("end"))
    tiles, skipped = reference(spark, data_dir), SECONDARY | QC_FAIL | DUPLICATE | SUPPLEMENTARY
    marked = A.filter_mapped(D.mark_duplicates(T.sam_records(spark, data_dir)), T.contigs(spark, data_dir))
    reads = marked.where((F.col("mapq") >= PH.MIN_MAPQ) & (F.col("flag").bitwiseAND(skipped) == 0))
    # Bases elsewhere are never formed, as the reference shows the calls' positions only.
    obs = O.base_observations(reads, tiles, keep=["chunk", "qname"], shown=PL.masked_reference(tiles, sites, inside=False))
    return PH.phase_calls(calls, obs.where((F.col("kind") == "base") & (F.col("base_qual") >= PH.MIN_BASE_QUAL)))


def recalibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mismatch counts and empirical qualities by read group, quality, cycle and context."""
    reads = prepared_reads(spark, data_dir)
    return PL.learn_recalibration(reads, reference(spark, data_dir), T.known_sites(spark, data_dir))


def _recalibrated(spark: SparkSession, data_dir: str) -> DataFrame:
    reads = prepared_reads(spark, data_dir)
    return PL.recalibrate(reads, reference(spark, data_dir), T.known_sites(spark, data_dir))


def apply_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prepared read's qualities before and after recalibration."""
    out = _recalibrated(spark, data_dir)
    return out.select("chunk", "qname", "flag", "contig", "start", "orig_qual", "qual")


def recalibrate_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared alignment rows with recalibrated base qualities."""
    out = _recalibrated(spark, data_dir)
    return out.select(
        "chunk", "qname", "flag", "contig", "contig_idx", "start", "mapq", "cigar", "seq", "qual", "rg_id"
    )


def realignment_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intervals around indels and mismatch-heavy sites of the prepared reads."""
    reads = prepared_reads(spark, data_dir)
    return RA.realignment_targets(O.base_observations(RA.usable_reads(reads), reference(spark, data_dir), tally=RA.TALLY))


def realign_indels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads in the calling intervals with CIGARs moved onto the best-supported indels."""
    reads = prepared_reads(spark, data_dir)
    intervals = PL.calling_intervals(reads, targets(spark, data_dir))
    restricted = PL.restrict_reads(reads, intervals)
    out = RA.realign_indels(restricted, reference(spark, data_dir))
    return out.select("chunk", "qname", "flag", "contig", "start", "cigar", "realigned")


def alignments_to_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confident calls from the stored alignments: the whole preparation, realignment,
    recalibration, pileup and genotyping flow."""
    return PL.alignments_to_variants(
        kept_rows(spark, data_dir),
        T.contigs(spark, data_dir),
        reference(spark, data_dir),
        targets(spark, data_dir),
        T.known_sites(spark, data_dir),
    )


# ---------------------------------------------------------------- alignment of raw reads


def clean_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid raw reads with Phred+33 qualities (malformed and unconvertible records left out)."""
    parsed = P.read_fastq(T.fastq_reads(spark, data_dir))
    enc = Q.detect_quality_encoding(parsed.rows, ["chunk"])
    return Q.normalize_qualities(parsed.rows, enc, ["chunk"]).rows


def align_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid raw read placed on the reference, with strand, CIGAR, MAPQ and score."""
    return AL.align_reads(clean_reads(spark, data_dir), reference(spark, data_dir))


def aligned_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned raw reads with mate fields and mate flag bits filled."""
    # Mates are looked up among the same reads, which are aligned once for both.
    aligned = cut_lineage(AL.align_reads(clean_reads(spark, data_dir), reference(spark, data_dir)))
    paired = A.pair_mates(aligned)
    mate_bits = F.when(F.col("mate_reverse"), F.lit(32)).otherwise(F.lit(0)).bitwiseOR(
        F.when(F.col("mate_start").isNull(), F.lit(8)).otherwise(F.lit(0))
    )
    return paired.withColumn("flag", F.col("flag").bitwiseOR(mate_bits))


def align_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw read chunks aligned, mates paired, and kept on chr1..chrY with their contig index."""
    kept = A.filter_mapped(aligned_pairs(spark, data_dir), T.contigs(spark, data_dir))
    return kept.select(
        "chunk", "qname", "flag", "contig", "contig_idx", "start", "mapq", "cigar",
        "mate_contig", "mate_start", "tlen", "seq", "qual",
    )


def reads_to_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reads to one sorted, region-labelled set of confident calls."""
    contigs = T.contigs(spark, data_dir)
    kept = cut_lineage(align_chunks(spark, data_dir))
    regions = R.assign_regions(R.count_by_contig(kept.select("contig_idx")), N_REGIONS)
    calls = PL.alignments_to_variants(
        kept, contigs, reference(spark, data_dir), targets(spark, data_dir), T.known_sites(spark, data_dir)
    )
    lookup = contigs.select("contig", "contig_idx").join(F.broadcast(regions.select("contig_idx", "region")), "contig_idx")
    labelled = V.with_contig_rank(calls.join(F.broadcast(lookup.select("contig", "region")), "contig", "left"))
    cols = ["region", "rank", "contig", "pos", "id", "ref", "alt", "qual", "filter", "format", "sample"]
    order = [F.col(c).asc_nulls_last() for c in ("rank", "contig", "pos", "ref", "alt")]
    numbered = number_rows(labelled.select(*cols), order)
    return numbered.select("line_no", *cols)


# ---------------------------------------------------------------- incremental loading


def append_alignment_chunks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the alignment files into a stored table, each chunk once; returns the table.

    Calling it again with the same ``out_dir`` resumes: loaded files and
    chunks are skipped.
    """
    from genoframe.streaming import chunks as ST

    out = _out(spark, "append_alignment_chunks", out_dir)
    source = T.table_path(data_dir, "sam_records")
    schema = spark.read.parquet(source).schema
    ST.append_chunks(
        spark,
        ST.as_stream_path(source),
        schema,
        T.contigs(spark, data_dir),
        table_dir=f"{out}/alignments",
        ledger_dir=f"{out}/loaded_chunks",
        checkpoint_dir=f"{out}/stream_checkpoint",
    )
    return ST.stored_table(spark, f"{out}/alignments", f"{out}/loaded_chunks")
