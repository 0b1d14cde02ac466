"""Written VCF files, duplicate marks and pair flags, on rows made up here."""

from __future__ import annotations

import glob

from genoframe.operators import alignments as A
from genoframe.sinks import text as S

SAM = "chunk string, qname string, flag int, contig string, start long, mapq int, cigar string, qual string"


def _calls(spark):
    rows = spark.range(0, 40000, 1, 16)
    return rows.selectExpr(
        "int(id % 3) + 1 AS region", "id AS line_no", "'chr1' AS contig", "id + 1 AS pos", "string(null) AS id",
        "'A' AS ref", "'C' AS alt", "30.0D AS qual", "'PASS' AS filter", "string(null) AS info",
    )


def _check_file(folder: str, n: int):
    files = glob.glob(f"{folder}/part-*")
    assert len(files) == 1
    lines = open(files[0]).read().splitlines()
    assert lines[0].startswith("##fileformat") and lines[2].startswith("#CHROM")
    places = [int(line.split("\t")[1]) for line in lines[3:]]
    assert len(places) == n and places == sorted(places)


def test_vcf_files_hold_their_header_and_order(spark, tmp_path):
    contigs = spark.createDataFrame([(1, "chr1", 50000)], "contig_idx int, contig string, length long")
    S.write_region_vcfs(_calls(spark), contigs, f"{tmp_path}/regions", 4)
    for region, n in ((1, 13334), (2, 13333), (3, 13333), (4, 0)):
        _check_file(f"{tmp_path}/regions/region={region}", n)
    S.write_vcf(_calls(spark), contigs, f"{tmp_path}/all")
    _check_file(f"{tmp_path}/all", 40000)


def test_pair_flags(spark):
    pairs = {
        "near": ((64, 100, "50M"), (144, 300, "50M"), {66 | 32, 146}),
        "far": ((64, 100, "50M"), (144, 2000, "50M"), {64 | 32, 144}),
        "apart": ((80, 100, "50M"), (128, 300, "50M"), {80, 128 | 32}),
        "half": ((66, 100, "50M"), (132, None, None), {64 | 8, 132}),
    }
    rows = [("c", name, f, "chr1", s, 60, c, None) for name, (a, b, _) in pairs.items() for f, s, c in (a, b)]
    rows.append(("c", "alone", 64 | 2 | 8 | 32, "chr1", 5, 60, "50M", None))
    found = A.set_pair_flags(spark.createDataFrame(rows, SAM)).collect()
    assert {r["flag"] for r in found if r["qname"] == "alone"} == {64}
    for name, (_, _, flags) in pairs.items():
        assert {r["flag"] for r in found if r["qname"] == name} == flags, name
