"""Alignment of reads cut from a genome made up here, with known places and gaps."""

from __future__ import annotations

import random

import pytest
from genoframe.plans import jobs

READS = "chunk string, rec_no long, qname string, mate int, seq string, qual string"


def _complement(seq):
    return seq[::-1].translate(str.maketrans("ACGT", "TGCA"))


@pytest.fixture(scope="module")
def genome():
    rng = random.Random(11)
    text = "".join(rng.choice("ACGT") for _ in range(40_000))
    repeat = "".join(rng.choice("ACGT") for _ in range(90))
    # Thirty copies of a repeat, each with its own surroundings.
    tail = "".join(repeat + "".join(rng.choice("ACGT") for _ in range(110)) for _ in range(30))
    return text + tail


def _tiles(spark, genome):
    rows = [("chr1", i + 1, genome[i : i + 1024]) for i in range(0, len(genome), 1024)]
    return spark.createDataFrame(rows, "contig string, tile_start long, bases string")


def _plain_score(read, ref, band):
    """Best affine-gap score by a table over all cells."""
    low = -(10**6)
    h = {(0, j): 0 for j in range(2 * band + 1)}
    ins, dele = {}, {}
    for i in range(1, len(read) + 1):
        for j in range(2 * band + 1):
            at = i - 1 + j
            step = 1 if read[i - 1] == ref[at] else -4
            ins[i, j] = max(h.get((i - 1, j + 1), low) - 7, ins.get((i - 1, j + 1), low) - 1)
            dele[i, j] = max(h.get((i, j - 1), low) - 7, dele.get((i, j - 1), low) - 1)
            h[i, j] = max(h[i - 1, j] + step, ins[i, j], dele[i, j])
    return max(h[len(read), j] for j in range(2 * band + 1))


def test_reads_are_aligned_once_for_both_mates(spark, monkeypatch):
    seen = spark.sparkContext.accumulator(0)

    def watched(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    schema = "chunk string, rec_no long, qname string, flag int, contig string, start long, mapq int, cigar string, seq string, qual string, score int"
    rows = [("c", 2 * i + m, f"r{i}", 65 + 64 * m, "chr1", 10 * i + 50 * m + 1, 60, "4M", "ACGT", "IIII", 4) for i in range(20) for m in (0, 1)]
    for name in ("clean_reads", "reference"):
        monkeypatch.setattr(jobs, name, lambda *_: None)
    monkeypatch.setattr(jobs.AL, "align_reads", lambda *_: spark.createDataFrame(rows, schema).mapInArrow(watched, schema))
    found = jobs.aligned_pairs(spark, "").collect()
    assert {(r["qname"], r["mate_start"] - r["start"]) for r in found} == {(f"r{i}", d) for i in range(20) for d in (50, -50)}
    assert seen.value == len(rows)
