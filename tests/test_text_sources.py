"""Text files made up here, cut into many splits, load as one whole."""

from __future__ import annotations

import gzip
import random

import pytest

from genoframe.plans import files
from genoframe.sources import text as X


@pytest.fixture(params=["700", "128m"])
def split(spark, request):
    """Splits of a few hundred bytes, so that records span them, and splits of the usual size."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def _bases(rng, n):
    return "".join(rng.choice("ACGTNacgt") for _ in range(n))


def test_fastq_records_span_splits(spark, tmp_path, split):
    rng = random.Random(1)
    expected = set()
    for name in ("a.fq", "b.fq.gz", "c d+e%20.fq"):
        text = ""
        for i in range(60):
            seq = _bases(rng, rng.randint(0, 90))
            qual = "".join(rng.choice("@+>I#5") for _ in range(len(seq) - (i % 13 == 4 and len(seq) > 0)))
            text += f"@r{i}/{i % 2 + 1} note\n{seq}\n+\n{qual}\n"
            if seq and len(qual) == len(seq):
                expected.add((name, i, f"r{i}", i % 2, seq, qual))
        if name.endswith("gz"):
            with gzip.open(tmp_path / name, "wt") as out:
                out.write(text)
        else:
            (tmp_path / name).write_text(text)
    parsed = X.load_fastq(spark, str(tmp_path))
    assert {tuple(r) for r in parsed.rows.collect()} == expected
    assert parsed.quarantine.count() == 180 - len(expected)


def test_fastq_with_broken_records(spark, tmp_path):
    (tmp_path / "x.fq").write_text("@a\r\nAC\r\n+\r\nII\r\nb\nAC\n+\nII\n@c\nAC\n-\nII\n@d\nAC\n+\n@I\n@e\nAC\n")
    parsed = X.load_fastq(spark, str(tmp_path))
    assert {(r["rec_no"], r["qname"], r["qual"]) for r in parsed.rows.collect()} == {(0, "a", "II"), (3, "d", "@I")}
    assert {r["rec_no"] for r in parsed.quarantine.collect()} == {1, 2, 4}


@pytest.mark.parametrize("width", [1, 7, 60, 1024, 5000])
def test_line_width_changes_nothing(spark, tmp_path, split, width):
    rng = random.Random(2)
    genome = {"chr1": _bases(rng, 5000), "none": "", "chr2": _bases(rng, 1024), "chrUn": _bases(rng, 1), "chr3": _bases(rng, 3000)}
    text = "".join(f">{name} sequence\tmade up\n" + "".join(seq[i : i + width] + "\n" for i in range(0, len(seq), width)) for name, seq in genome.items())
    (tmp_path / "g.fa").write_text(text)
    (tmp_path / "g.dict").write_text("@HD\tVN:1.6\n@SQ\tSN:chr2\tLN:1024\n@SQ\tSN:bad\tLN:0\n@SQ\tSN:chr1\tLN:5000\tM5:ab\n@SQ\tSN:chr3\tLN:x\n")
    found = files.load_reference_files(spark, str(tmp_path / "g.fa"), str(tmp_path / "g.dict"), str(tmp_path / "out")).collect()
    index = {"chr1": 2, "chr2": 0}
    expected = {(c, index.get(c), i + 1, seq[i : i + 1024].upper()) for c, seq in genome.items() for i in range(0, len(seq), 1024)}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert spark.read.parquet(str(tmp_path / "out" / "quarantine")).count() == 2


def test_sam_lines_take_the_index_of_their_own_header(spark, tmp_path):
    line = "{}\t{}\t{}\t5\t60\t4M\t=\t0\t0\tACGT\t*\tNM:i:1\tXA:Z:a:b\n"
    (tmp_path / "a.sam").write_text("@HD\tVN:1.6\n@SQ\tSN:chrM\tLN:9\n@SQ\tSN:chr1\tLN:9\n" + line.format("@r1", 0, "chr1") + line.format("r2", 4, "chr1") + line.format("r3", 0, "chrM") + "r4\tx\n")
    with gzip.open(tmp_path / "b.sam.gz", "wt") as out:
        out.write("@SQ\tLN:9\tSN:chrM\n@SQ\tSN:chr2\tLN:9\n@SQ\tSN:chr1\tLN:9\n" + line.format("r5", 16, "chr1") * 2 + line.format("r6", "no", "chr1"))
    found = files.load_sam_files(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert sorted((r["chunk"], r["qname"], r["contig_idx"]) for r in found) == [("a", "@r1", 1), ("b", "r5", 2), ("b", "r5", 2)]
    assert found[0]["tags"] == {"NM": "i:1", "XA": "Z:a:b"}
    assert (found[0]["mate_contig"], found[0]["mate_start"], found[0]["qual"]) == ("chr1", None, None)
    assert {r["line"].split("\t")[0] for r in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()} == {"r4", "r6"}


def test_bed_and_vcf_lines(spark, tmp_path):
    (tmp_path / "t.bed").write_text("browser x\ntrack y\n# z\n\nchr1\t0\t5\tone\nchr1\t0\t5\nchr1\t7\t7\nchr1\ta\t9\nchr1\t1.5\t9\nchr1\t3\n")
    parsed = X.load_bed(spark, str(tmp_path / "t.bed"))
    assert sorted(map(str, map(tuple, parsed.rows.collect()))) == ["('chr1', 1, 5, 'one')", "('chr1', 1, 5, None)"]
    assert parsed.quarantine.count() == 4
    (tmp_path / "c.vcf").write_text("##x\n#CHROM\n\n1\t5\t.\tA\tC\t9.5\t.\tDP=3;DB\tGT:DP\t0/1:3\nchr1\t6\trs1\tA\t.\t.\tPASS\t.\nchr1\tx\t.\tA\tC\t.\t.\t.\n")
    parsed = X.load_vcf(spark, str(tmp_path / "c.vcf"))
    assert sorted(map(str, map(tuple, parsed.rows.collect()))) == [
        "('1', 5, None, 'A', 'C', 9.5, None, {'DP': '3', 'DB': None}, '0/1')",
        "('chr1', 6, 'rs1', 'A', None, None, 'PASS', {}, None)",
    ]
    assert parsed.quarantine.count() == 1


def test_mates_are_cut_into_equal_chunks(spark, tmp_path):
    records = lambda side, bad: "".join(f"@{'odd' if (i, side) == (4, 2) else f'p{i}'}/{side}\nACG\n+\n{'II' if i == bad else 'III'}\n" for i in range(12))
    for side, bad in ((1, 2), (2, 7)):
        (tmp_path / f"{side}.fq").write_text(records(side, bad))
    found = files.chunk_fastq_pairs(spark, str(tmp_path / "1.fq"), str(tmp_path / "2.fq"), 4, str(tmp_path / "out")).collect()
    names = [f"p{i}/{side}" for i in range(12) if i not in (2, 4, 7) for side in (1, 2)]
    expected = [(f"chunk{i // 8}.fq.gz", i % 8, name, "ACG", "III") for i, name in enumerate(names)]
    assert sorted(map(tuple, found)) == sorted(expected)
    for chunk in range(3):
        with gzip.open(tmp_path / "out" / "chunks" / f"chunk{chunk}.fq.gz", "rt") as lines:
            assert lines.read() == "".join(f"@{n}\n{s}\n+\n{q}\n" for c, _, n, s, q in expected if c == f"chunk{chunk}.fq.gz")
    assert spark.read.parquet(str(tmp_path / "out" / "quarantine")).count() == 3
