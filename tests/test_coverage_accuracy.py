"""Coverage, call accuracy and SAM export against plain loops over the rows."""

from __future__ import annotations

import glob
import os
import random
import re
from collections import Counter, defaultdict

import pytest

from genoframe.operators import accuracy as AC
from genoframe.operators import coverage as CV
from genoframe.plans import jobs
from genoframe.sources import tables as T


@pytest.fixture(params=["odd", "sf0.01"])
def data(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _depths(reads):
    depth = Counter()
    for contig, start, cigar in reads:
        at = start
        for n, op in re.findall(r"(\d+)([MIDNSHP=X])", cigar):
            if op in "M=X":
                depth.update((contig, p) for p in range(at, at + int(n)))
            at += int(n) if op in "MDN=X" else 0
    return depth


def _coverage(reads, targets):
    depth = _depths(reads)
    out = set()
    for contig, start, end in set(targets):
        found = [depth[contig, p] for p in range(start, end + 1)]
        out.add((contig, start, end, round(sum(found) / len(found), 9), min(found), round(sum(d >= 20 for d in found) / len(found), 9)))
    return out


def _rounded(df):
    return [(r[0], r[1], r[2], round(r[3], 9), r[4], round(r[5], 9)) for r in df.collect()]


def test_coverage_across_bins_and_overlapping_targets(spark):
    rng = random.Random(3)
    reads = [("chr1", rng.randint(3900, 4300), rng.choice(["50M", "10M200N40M", "5S20M3D20M2I3M", "9H1=1X1M"])) for _ in range(900)]
    targets = [("chr1", 3950, 4200), ("chr1", 4000, 4096), ("chr1", 4000, 4096), ("chr1", 1, 20000), ("chr2", 5, 5)]
    found = CV.target_coverage(spark.createDataFrame(reads, "contig string, start long, cigar string"), spark.createDataFrame(targets, "contig string, start long, end long"))
    assert sorted(_rounded(found)) == sorted(_coverage(reads, targets))


def _leftmost(pos, ref, alt, genome):
    while ref[-1] == alt[-1]:
        if min(len(ref), len(alt)) == 1:
            before = genome.get(pos - 1, "N")
            if before == "N":
                break
            pos, ref, alt = pos - 1, before + ref, before + alt
        ref, alt = ref[:-1], alt[:-1]
    while min(len(ref), len(alt)) > 1 and ref[0] == alt[0]:
        pos, ref, alt = pos + 1, ref[1:], alt[1:]
    return pos, ref, alt


def _accuracy(truth, test, targets, tiles, contigs):
    genome = defaultdict(dict)
    for contig, start, bases in tiles:
        genome[contig].update(enumerate(bases.upper(), start))

    def variants(calls):
        out = set()
        for contig, pos, ref, alts in calls:
            contig = "chr" + contig if contig not in contigs and "chr" + contig in contigs else contig
            for alt in (alts or "").upper().split(","):
                if re.fullmatch("[ACGTN]+", alt) and alt != ref.upper():
                    pos_, ref_, alt_ = _leftmost(pos, ref.upper(), alt, genome[contig])
                    if any(c == contig and s <= pos_ <= e for c, s, e in targets):
                        out.add((contig, pos_, ref_, alt_))
        return out

    kind = lambda v: "snv" if len(v[2]) == len(v[3]) == 1 else "indel" if len(v[2]) != len(v[3]) else "other"
    a, b = variants(truth), variants(test)
    out = set()
    for k in map(kind, a | b):
        x, y, z = (sum(kind(v) == k for v in s) for s in (a, b, a & b))
        out.add((k, x, y, z, z / x if x else None, z / y if y else None))
    return out


def _rows(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def test_accuracy_of_the_tables(spark, data):
    calls = [_rows(t(spark, data), "contig", "pos", "ref", "alt") for t in (T.curated_calls, T.sample_calls)]
    contigs = {r[0] for r in _rows(T.contigs(spark, data), "contig")}
    expected = _accuracy(*calls, _rows(jobs.targets(spark, data), "contig", "start", "end"), _rows(T.ref_tiles(spark, data), "contig", "tile_start", "bases"), contigs)
    assert set(_rows(jobs.call_accuracy(spark, data), "*")) == expected


def test_one_deletion_has_one_form_in_a_repeat_of_any_length(spark):
    text = "G" + "ACGTN"[4] + "T" + "CA" * 1500 + "GGG" + "T" * 1000
    text += "A" * (-len(text) % 1024)
    tiles = [("chr1", i + 1, text[i : i + 1024]) for i in range(0, len(text), 1024)]
    ways = [(p, text[p - 1 : p + 2], text[p - 1]) for p in (3, 4, 500, 1025, 2047, 2900)] + [(1, "G", "GT"), (3500, "T", "TT")]
    schema = "contig string, pos long, ref string, alt string"
    found = AC.leftmost(spark.createDataFrame([("chr1", *w) for w in ways], schema), spark.createDataFrame(tiles, "contig string, tile_start long, bases string"))
    genome = dict(enumerate(text, 1))
    assert sorted(map(tuple, found.collect())) == sorted(("chr1", *_leftmost(*w, genome)) for w in ways)
    assert found.distinct().count() == 3


def test_sam_files_hold_the_returned_lines(spark, data, tmp_path):
    found = jobs.region_sam_export(spark, data, str(tmp_path))
    by_region = defaultdict(list)
    for region, line_no, line in sorted(map(tuple, found.collect())):
        by_region[region].append(line)
        assert line_no == len(by_region[region])
    assert len(glob.glob(f"{tmp_path}/regions/*.sam")) == 4
    n_contigs = T.contigs(spark, data).count()
    for region in range(1, 5):
        with open(f"{tmp_path}/regions/region{region}.sam", newline="\n") as file:
            text = file.read()
        head = text.split("\n")[: n_contigs + 1]
        assert head[0].startswith("@HD") and all(line.startswith("@SQ") for line in head[1:])
        assert text == "".join(line + "\n" for line in head + by_region[region])
