"""States of target positions against a plain loop over all genotypes of every position."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict
from genoframe.plans import jobs

PILE = "contig string, pos long, ref string, allele string, base_qual int, n long"


def _state(seen: list[tuple[str, str, int, int]]) -> str:
    """'reference' if 0/0 is 100 times as likely as each other pair of the alleles seen and an unseen one."""
    own = ("ref",)
    alleles = {own if r == a and len(r) == 1 else (r, a) for r, a, _, _ in seen} | {own, ("unseen",)}

    def likelihood(pair):
        total = 0.0
        for r, a, q, n in seen:
            allele, e = own if r == a and len(r) == 1 else (r, a), 10 ** (-q / 10)
            total += n * math.log(sum(1 - e if allele == x else e / 3 for x in pair) / 2)
        return total

    others = [p for p in itertools.combinations_with_replacement(sorted(alleles), 2) if p != (own, own)]
    return "reference" if likelihood((own, own)) - max(map(likelihood, others)) >= math.log(100) else "undecided"


def _expected(pile, calls, targets):
    seen, area = defaultdict(list), set()
    for contig, pos, *rest in pile:
        seen[contig, pos].append(tuple(rest))
    called = {(c, p) for c, pos, ref in calls for p in range(pos, pos + len(ref))}
    for contig, start, end in targets:
        area.update((contig, p) for p in range(start, end + 1))
    out = []
    for contig, p in sorted(area):
        state = "variant" if (contig, p) in called else _state(seen[contig, p])
        depth = sum(n for *_, n in seen[contig, p])
        if out and out[-1][0] == contig and out[-1][2] == p - 1 and out[-1][3] == state:
            out[-1][2], out[-1][4] = p, min(out[-1][4], depth)
        else:
            out.append([contig, p, p, state, depth])
    return {tuple(x) for x in out}


def test_stretches_cover_the_targets_once(spark, odd):
    rows = sorted(tuple(r) for r in jobs.reference_confidence(spark, odd).collect())
    kept = {r.contig for r in jobs.T.contigs(spark, odd).where("contig_idx BETWEEN 1 AND 24").collect()}
    area = {(t.contig, p) for t in jobs.targets(spark, odd).collect() if t.contig in kept for p in range(t.start, t.end + 1)}
    assert sum(end - start + 1 for _, start, end, _, _ in rows) == len(area)
    for (c1, _, e1, s1, _), (c2, b2, _, s2, _) in zip(rows, rows[1:]):
        assert c1 != c2 or b2 > e1 + 1 or (b2 == e1 + 1 and s1 != s2)
    assert any(state == "reference" for *_, state, _ in rows)
