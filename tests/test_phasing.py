"""Phasing against plain loops over the observations."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from genoframe.operators import phasing as PH
from genoframe.sources import tables as T


def _phased(calls, observations):
    """(contig, pos, phase_set, gt) of each call (contig, pos, ref, alt)."""
    seen = defaultdict(set)
    for chunk, qname, contig, pos, allele in observations:
        seen[contig, pos, chunk, qname].add(allele)
    shows = defaultdict(dict)
    for contig, pos, ref, alt in calls:
        for (c, p, *name), alleles in seen.items():
            if (c, p) == (contig, pos) and len(alleles) == 1 and alleles <= {ref, alt}:
                shows[contig, pos][tuple(name)] = alleles == {alt}
    out, previous, members, gt = [], None, [], "0|1"
    for contig, pos, *_ in [*sorted(calls), (None, 0)]:
        both = shows[previous].keys() & shows[contig, pos].keys() if previous and previous[0] == contig else ()
        same = sum(shows[previous][f] == shows[contig, pos][f] for f in both)
        most = max(same, len(both) - same) if both else 0
        if most >= 2 and most >= 0.9 * len(both):
            gt = gt if 2 * same > len(both) else gt[::-1]
        else:
            out += [(*m, members[0][0][1], g) for m, g in members] if len(members) > 1 else [(*m, None, "0/1") for m, _ in members]
            members, gt = [], "0|1"
        members.append(((contig, pos), gt))
        previous = (contig, pos)
    return out


def test_links_and_swaps(spark):
    calls = [("chr1", p, "A", "C") for p in (10, 20, 30, 40, 50)] + [("chr2", 5, "A", "C")]
    rows = []
    patterns = {"CC...": 1, "AA...": 2, ".CA..": 3, ".AC..": 1, "..CC.": 1, "...CC": 5, "...CA": 1, "C...C": 4, "..GC.": 3}
    for pattern, times in patterns.items():
        for i in range(times):
            rows += [("c", f"{pattern}{i}", "chr1", 10 * k + 10, base) for k, base in enumerate(pattern) if base != "."]
    rows += [("c", "odd", "chr1", 10, "A"), ("c", "odd", "chr1", 10, "C"), ("c", "odd", "chr1", 20, "C")]
    found = PH.phase_calls(
        spark.createDataFrame(calls, "contig string, pos long, ref string, alt string"),
        spark.createDataFrame(rows, "chunk string, qname string, contig string, pos long, allele string"),
    )
    result = sorted((r["contig"], r["pos"], r["phase_set"], r["gt"]) for r in found.collect())
    assert result == sorted(_phased(calls, rows))
    assert [r[2:] for r in result] == [(10, "0|1"), (10, "0|1"), (10, "1|0"), (None, "0/1"), (None, "0/1"), (None, "0/1")]
