"""Hand-worked cases for the operators, on small rows built here."""

from __future__ import annotations

import random

import pytest
from genoframe.operators import alignments as A
from genoframe.operators import intervals as I
from genoframe.sources import records as P

SAM = "chunk string, qname string, flag int, contig string, start long, mapq int, cigar string"


def test_clip_to_contig_end(spark):
    contigs = spark.createDataFrame([(1, "chr1", 100)], "contig_idx int, contig string, length long")
    rows = [
        ("c", "a", 0, "chr1", 95, 60, "10M"),
        ("c", "b", 0, "chr1", 95, 60, "5S10M2S"),
        ("c", "d", 0, "chr1", 97, 60, "3M2D5M"),
        ("c", "e", 0, "chr1", 95, 60, "8M2I5M"),
        ("c", "h", 0, "chr1", 95, 60, "4M3I5D5M"),
        ("c", "i", 0, "chr1", 95, 60, "6M3I5M"),
        ("c", "f", 0, "chr1", 10, 60, "50M"),
        ("c", "g", 4, "chr1", 10, 37, None),
    ]
    out = {r["qname"]: r for r in A.clean_alignments(spark.createDataFrame(rows, SAM), contigs).collect()}
    assert out["a"]["cigar"] == "6M4S"
    assert out["b"]["cigar"] == "5S6M6S"
    assert out["d"]["cigar"] == "3M5S"
    assert out["e"]["cigar"] == "6M9S"
    assert out["h"]["cigar"] == "4M3I5S"
    assert out["i"]["cigar"] == "6M8S"
    assert out["f"]["cigar"] == "50M"
    assert out["g"]["mapq"] == 0 and out["a"]["mapq"] == 60
    assert all(out[q]["start"] == s for q, s in [("a", 95), ("d", 97)])


def test_islands_join_within_gap(spark):
    reads = spark.createDataFrame(
        [("chr1", 1, 100), ("chr1", 151, 200), ("chr1", 10, 20), ("chr1", 252, 300), ("chr2", 5, 6)],
        "contig string, start long, end long",
    )
    got = sorted(tuple(r) for r in I.covered_intervals(reads).collect())
    assert got == [("chr1", 1, 200, 3), ("chr1", 252, 300, 1), ("chr2", 5, 6, 1)]


def test_islands_do_not_depend_on_bin_size(spark, sf001):
    from genoframe.plans import jobs

    kept = jobs.kept_with_end(spark, sf001, ["flag", "contig", "start", "cigar"])
    a = sorted(tuple(r) for r in I.covered_intervals(kept, bin_size=64).collect())
    b = sorted(tuple(r) for r in I.covered_intervals(kept).collect())
    assert a == b


def test_padded_merge_is_strict(spark):
    t = spark.createDataFrame(
        [("chr1", 111, 200), ("chr1", 210, 300), ("chr1", 309, 400), ("CHR1", 5, 8)],
        "contig string, start long, end long",
    )
    got = sorted(tuple(r) for r in I.merge_padded_intervals(t).collect())
    # 210 pads to 200, which touches 200 and stays apart; 309 pads to 299 < 300 and merges.
    assert got == [("chr1", 1, 8), ("chr1", 101, 200), ("chr1", 200, 400)]


def test_fastq_names_and_quarantine(spark):
    rows = [
        ("f", 0, "A/1", "ACGT", "IIII"),
        ("f", 1, "A/2", "ACGT", "IIII"),
        ("f", 2, "B 2:N:0:X", "AC", "II"),
        ("f", 3, "C", "AC", "II"),
        ("f", 4, "D/1", "ACGT", "II"),
    ]
    df = spark.createDataFrame(rows, "chunk string, rec_no long, name string, seq string, qual string")
    parsed = P.read_fastq(df)
    got = {r["rec_no"]: (r["qname"], r["mate"]) for r in parsed.rows.collect()}
    assert got == {0: ("A", 0), 1: ("A", 1), 2: ("B", 1), 3: ("C", 1)}
    assert [r["rec_no"] for r in parsed.quarantine.collect()] == [4]


@pytest.mark.parametrize("span", [None, 30_000_000])
def test_reads_of_any_length_meet_each_target_once(spark, span):
    rng = random.Random(6)
    lengths = [0, 1, 90, 16_384, 16_385, 70_000, 4_194_304, 4_194_305, 30_000_000]
    starts = [rng.randrange(1, 20_000_000) for _ in range(60)]
    reads = [(i, "chr1", s, s + lengths[i % 9] - 1) for i, s in enumerate(starts)]
    targets = [("chr1", s, s + rng.choice([0, 200, 50_000])) for s in (rng.randrange(1, 40_000_000) for _ in range(300))]
    targets += [("chr1", end, end + 5) for *_, end in reads] + [("chr1", end + 1, end + 9) for *_, end in reads] + [("chr2", 1, 50_000_000)]
    expected = sorted((i, s, e) for i, c, a, b in reads for t, s, e in targets if c == t and a <= e and s <= b)
    r = spark.createDataFrame(reads, "id int, contig string, start long, end long")
    t = spark.createDataFrame(targets, "contig string, start long, end long")
    found = I.overlapping(r, t, "inner", span=span)
    assert sorted((x["id"], x["_t_start"], x["_t_end"]) for x in found.collect()) == expected
    semi, anti = (I.overlapping(r, t, how, span=span) for how in ("left_semi", "left_anti"))
    assert semi.columns == r.columns and sorted(x["id"] for x in semi.collect()) == sorted({i for i, *_ in expected})
    assert anti.count() == len(reads) - len({i for i, *_ in expected})
