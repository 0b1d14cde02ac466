"""Operators over alignment rows: filtering, coordinates, cleaning, read groups
and mate pairing.

Input rows have the SAM columns of ``sam_records``: chunk, qname, flag,
contig, start, mapq, cigar, mate_contig, mate_start, tlen, seq, qual, tags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoframe.functions.alignment import (
    FIRST_OF_PAIR,
    REVERSE,
    SECOND_OF_PAIR,
    UNMAPPED,
    alignment_end,
    cigar_ops,
    has_flag,
    is_primary,
    lacks_flag,
)

# The main assembly: chr1..chr22, chrX and chrY sit at these dictionary indexes.
MAIN_CONTIGS = (1, 24)


def main_contigs(contigs: DataFrame, min_idx: int = MAIN_CONTIGS[0], max_idx: int = MAIN_CONTIGS[1]) -> DataFrame:
    """The dictionary rows whose index lies in ``[min_idx, max_idx]``.

    Dictionary indexes are unique, so the result has at most
    ``max_idx - min_idx + 1`` rows and is always safe to broadcast.
    """
    return F.broadcast(
        contigs.where(F.col("contig_idx").between(min_idx, max_idx)).select("contig", "contig_idx")
    )


def filter_mapped(
    aln: DataFrame, contigs: DataFrame, min_idx: int = MAIN_CONTIGS[0], max_idx: int = MAIN_CONTIGS[1]
) -> DataFrame:
    """Keep mapped rows on the main contigs and add their ``contig_idx``.

    A row is kept when flag bit 4 is clear and its contig name equals, exactly,
    a dictionary contig with index in ``[min_idx, max_idx]``. Mates are judged
    apart; secondary, supplementary and repeated rows stay.
    """
    kept = aln.where(lacks_flag("flag", UNMAPPED)).join(
        main_contigs(contigs, min_idx, max_idx), "contig", "inner"
    )
    cols = [c for c in aln.columns]
    at = cols.index("contig") + 1
    return kept.select(*cols[:at], "contig_idx", *cols[at:])


def with_coordinates(aln: DataFrame, contigs: DataFrame) -> DataFrame:
    """Add ``contig_idx`` (null for an unknown contig) and the alignment ``end``.

    ``end = start - 1 + span`` where span sums CIGAR M, D, N, = and X; it is
    null when start or cigar is null. The dictionary join is left to the
    planner, which broadcasts it when its measured size is small.
    """
    keyed = aln.join(contigs.select("contig", "contig_idx"), "contig", "left")
    return keyed.withColumn("end", alignment_end("start", "cigar"))


def record_counts(aln: DataFrame, contigs: DataFrame) -> DataFrame:
    """Per chunk: all rows and the rows :func:`filter_mapped` keeps."""
    kept = main_contigs(contigs).withColumn("_kept", F.lit(1))
    marked = aln.select("chunk", "flag", "contig").join(kept, "contig", "left")
    is_kept = lacks_flag("flag", UNMAPPED) & F.col("_kept").isNotNull()
    return marked.groupBy("chunk").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(is_kept).alias("n_kept"),
    )


def _cigar_text(ops: Column) -> Column:
    return F.array_join(F.transform(ops, lambda o: F.concat(o["len"].cast("string"), o["op"])), "")


def clip_to_contig(cigar: Column, start: Column, length: Column) -> Column:
    """The CIGAR with every reference-consuming base past ``length`` soft-clipped.

    Bases after the cut, with any trailing soft clip, become one trailing S
    (hard clips stay last); a deletion or skip at the cut is dropped. When the
    alignment ends within the contig the CIGAR is returned unchanged.
    """
    ops = cigar_ops(cigar)
    state0 = F.struct(
        (start - 1).cast("long").alias("ref"),
        F.array().cast("array<struct<len:int,op:string>>").alias("out"),
        F.lit(0).alias("clip"),
        F.lit(0).alias("hard"),
        F.lit(False).alias("cut"),
    )

    def step(s: Column, o: Column) -> Column:
        n, op = o["len"], o["op"]
        room = length - s["ref"]
        consumes_ref = op.isin("M", "D", "N", "=", "X")
        consumes_read = op.isin("M", "I", "S", "=", "X")
        aligned = op.isin("M", "=", "X")
        fits = n.cast("long") <= room
        after_cut = s["cut"] | (consumes_ref & ~fits)
        # Bases inserted behind the contig's last base lie after the cut.
        behind = (op == "I") & (room <= 0)
        # Part of an aligned block that still fits before the contig end.
        kept_part = F.when(aligned & (room > 0), F.array(F.struct(room.cast("int").alias("len"), op.alias("op"))))
        new_out = (
            F.when(~s["cut"] & consumes_ref & fits, F.concat(s["out"], F.array(o)))
            .when(~s["cut"] & ~consumes_ref & (op != "H") & ~behind, F.concat(s["out"], F.array(o)))
            .when(~s["cut"] & consumes_ref & ~fits, F.concat(s["out"], F.coalesce(kept_part, F.array().cast("array<struct<len:int,op:string>>"))))
            .otherwise(s["out"])
        )
        new_clip = (
            F.when((s["cut"] & consumes_read) | behind, s["clip"] + n)
            .when(~s["cut"] & aligned & ~fits, s["clip"] + (n - F.greatest(room, F.lit(0)).cast("int")))
            .otherwise(s["clip"])
        )
        new_hard = F.when(op == "H", s["hard"] + F.when(s["cut"] | (F.size(s["out"]) > 0), n).otherwise(0)).otherwise(s["hard"])
        new_ref = F.when(~s["cut"] & consumes_ref & fits, s["ref"] + n).otherwise(
            F.when(~s["cut"] & consumes_ref, length).otherwise(s["ref"])
        )
        return F.struct(
            new_ref.alias("ref"),
            new_out.alias("out"),
            new_clip.alias("clip"),
            new_hard.alias("hard"),
            after_cut.alias("cut"),
        )

    lead_hard = F.regexp_extract(cigar, r"^(\d+H)", 1)
    final = F.aggregate(ops, state0, step)
    out = final["out"]
    # Drop soft clips, deletions and skips left right before the cut; clipped
    # bases among them join the trailing clip.
    last_keep = F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.size(out), F.lit(1))),
        F.lit(0),
        lambda acc, i: F.when(
            (i <= F.size(out)) & ~F.element_at(out, i)["op"].isin("S", "D", "N"), i
        ).otherwise(acc),
    )
    trimmed = F.slice(out, 1, last_keep)
    dropped = F.slice(out, last_keep + 1, F.greatest(F.size(out) - last_keep, F.lit(0)))
    extra = F.aggregate(
        dropped,
        F.lit(0),
        lambda acc, o: acc + F.when(o["op"] == "S", o["len"]).otherwise(0),
    )
    clip = final["clip"] + extra
    tail = F.concat(
        F.when(clip > 0, F.array(F.struct(clip.alias("len"), F.lit("S").alias("op")))).otherwise(
            F.array().cast("array<struct<len:int,op:string>>")
        ),
        F.when(final["hard"] > 0, F.array(F.struct(final["hard"].alias("len"), F.lit("H").alias("op")))).otherwise(
            F.array().cast("array<struct<len:int,op:string>>")
        ),
    )
    body = F.concat(trimmed, tail)
    rebuilt = F.concat(lead_hard, _cigar_text(body))
    return F.when(final["cut"], rebuilt).otherwise(cigar)


def clean_alignments(aln: DataFrame, contigs: DataFrame) -> DataFrame:
    """Soft-clip bases past the contig end and zero MAPQ on unmapped rows.

    Only mapped rows on a known contig whose end passes the contig length are
    clipped; their start stays. Rows with flag bit 4 set get MAPQ 0.
    """
    lengths = contigs.select("contig", F.col("length").alias("_contig_length"))
    joined = aln.join(lengths, "contig", "left")
    end = alignment_end("start", "cigar")
    needs_clip = (
        lacks_flag("flag", UNMAPPED)
        & F.col("_contig_length").isNotNull()
        & F.col("cigar").isNotNull()
        & (end > F.col("_contig_length"))
    )
    cleaned = joined.withColumn(
        "cigar",
        F.when(needs_clip, clip_to_contig(F.col("cigar"), F.col("start"), F.col("_contig_length"))).otherwise(
            F.col("cigar")
        ),
    ).withColumn("mapq", F.when(has_flag("flag", UNMAPPED), F.lit(0)).otherwise(F.col("mapq")))
    return cleaned.select(*aln.columns)


# Read-group values stamped on every read: group id, library, platform,
# platform unit and sample name.
READ_GROUP = ("GROUP1", "LIB1", "ILLUMINA", "UNIT1", "SAMPLE1")


def set_read_group(
    aln: DataFrame,
    rg_id: str = READ_GROUP[0],
    library: str = READ_GROUP[1],
    platform: str = READ_GROUP[2],
    unit: str = READ_GROUP[3],
    sample: str = READ_GROUP[4],
) -> DataFrame:
    """Stamp every row with one read group and replace its ``RG`` tag.

    ``tags`` keeps its other tab-separated fields in order and text, with
    ``RG:Z:<rg_id>`` appended; null or empty tags become just that field.
    """
    if "tags" not in aln.columns:
        aln = aln.withColumn("tags", F.lit(None).cast("string"))
    fields = F.when(
        F.col("tags").isNull() | (F.col("tags") == ""), F.array().cast("array<string>")
    ).otherwise(F.split(F.col("tags"), "\t"))
    kept = F.filter(fields, lambda f: F.substring_index(f, ":", 1) != "RG")
    tags = F.array_join(F.concat(kept, F.array(F.lit(f"RG:Z:{rg_id}"))), "\t")
    return aln.withColumns(
        {
            "rg_id": F.lit(rg_id),
            "library": F.lit(library),
            "platform": F.lit(platform),
            "unit": F.lit(unit),
            "sample": F.lit(sample),
            "tags": tags,
        }
    )


def _mate_summary(primary: DataFrame) -> DataFrame:
    """Per (chunk, qname): the lowest candidate first and second mate.

    Candidates are ordered by (contig, start) with nulls last, so exact
    repeats collapse and differing candidates resolve deterministically.
    """
    cand = F.struct(
        F.col("contig").isNull().alias("k1"),
        F.col("contig").alias("contig"),
        F.col("start").isNull().alias("k2"),
        F.col("start").alias("start"),
        F.col("flag").alias("flag"),
        F.col("_end").alias("end"),
    )
    first = has_flag("flag", FIRST_OF_PAIR) & lacks_flag("flag", SECOND_OF_PAIR)
    second = has_flag("flag", SECOND_OF_PAIR) & lacks_flag("flag", FIRST_OF_PAIR)
    return primary.groupBy("chunk", "qname").agg(
        F.min(F.when(first, cand)).alias("_m1"),
        F.min(F.when(second, cand)).alias("_m2"),
    )


def _with_mate(aln: DataFrame) -> DataFrame:
    """Primary rows with their ``_end`` and ``_mate``, the primary row of the other mate or null."""
    primary = aln.where(is_primary("flag")).withColumn("_end", alignment_end("start", "cigar"))
    mates = _mate_summary(primary.select("chunk", "qname", "flag", "contig", "start", "_end"))
    is_first = has_flag("flag", FIRST_OF_PAIR) & lacks_flag("flag", SECOND_OF_PAIR)
    is_second = has_flag("flag", SECOND_OF_PAIR) & lacks_flag("flag", FIRST_OF_PAIR)
    mate = F.when(is_first, F.col("_m2")).when(is_second, F.col("_m1"))
    return primary.join(mates, ["chunk", "qname"], "left").withColumn("_mate", mate).drop("_m1", "_m2")


def set_pair_flags(aln: DataFrame, max_insert: int = 1000) -> DataFrame:
    """Primary rows with bits 2, 8 and 32 of ``flag`` set anew; ``old_flag`` keeps the stored one.

    Bit 8 tells that the mate is unmapped and bit 32 that it is reversed. Bit 2
    marks a proper pair: both mates on one contig, facing each other, and at most
    ``max_insert`` bases from end to end. Without a mate all three are clear.
    """
    rows = _with_mate(aln)
    mate, reverse = F.col("_mate"), has_flag("flag", REVERSE)
    forward_start = F.when(reverse, mate["start"]).otherwise(F.col("start"))
    reverse_end = F.when(reverse, F.col("_end")).otherwise(mate["end"])
    insert = F.greatest("_end", mate["end"]) - F.least("start", mate["start"]) + 1
    placed = F.col("start").isNotNull() & F.col("_end").isNotNull() & mate["start"].isNotNull() & mate["end"].isNotNull()
    proper = (
        placed & lacks_flag("flag", UNMAPPED) & lacks_flag(mate["flag"], UNMAPPED) & (F.col("contig") == mate["contig"])
        & (reverse != has_flag(mate["flag"], REVERSE)) & (forward_start <= reverse_end) & (insert <= max_insert)
    )
    bits = {2: proper, 8: has_flag(mate["flag"], UNMAPPED), 32: has_flag(mate["flag"], REVERSE)}
    flag = F.col("flag").bitwiseAND(F.lit(~sum(bits)))
    for bit, holds in bits.items():
        flag = flag.bitwiseOR(F.when(holds, bit).otherwise(0))
    return rows.withColumns({"old_flag": F.col("flag"), "flag": flag}).drop("_mate", "_end")


def pair_mates(aln: DataFrame) -> DataFrame:
    """Fill mate contig, start, strand and template length of primary rows.

    The mate of a primary row is the primary row with the same chunk and qname
    and the other of bits 64/128. ``tlen`` is the outer span when both mates
    are mapped on one contig, positive for the leftmost read (ties: the first
    mate), negative for the other, and 0 otherwise. Rows that are secondary or
    supplementary are not returned. The per-pair summary is a partial
    aggregate, so exact copies collapse before the shuffle.
    """
    joined = _with_mate(aln)
    is_first = has_flag("flag", FIRST_OF_PAIR) & lacks_flag("flag", SECOND_OF_PAIR)
    mate = F.col("_mate")
    both_mapped = lacks_flag("flag", UNMAPPED) & lacks_flag(mate["flag"], UNMAPPED)
    same_contig = F.col("contig") == mate["contig"]
    left = F.least(F.col("start"), mate["start"])
    right = F.greatest(F.col("_end"), mate["end"])
    span = right - left + 1
    self_leftmost = (F.col("start") < mate["start"]) | ((F.col("start") == mate["start"]) & is_first)
    tlen = F.when(
        both_mapped & same_contig & span.isNotNull(),
        F.when(self_leftmost, span).otherwise(-span),
    ).otherwise(F.lit(0).cast("long"))
    out = joined.withColumns(
        {
            "mate_contig": mate["contig"],
            "mate_start": mate["start"],
            "mate_reverse": has_flag(mate["flag"], REVERSE),
            "tlen": tlen.cast("long"),
        }
    )
    mate_cols = ["mate_contig", "mate_start", "mate_reverse", "tlen"]
    return out.select(*[c for c in aln.columns if c not in mate_cols], *mate_cols)
