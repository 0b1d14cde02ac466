"""Scoring a call set against a trusted one, however the variants are written.

In a repeat, one deletion can be written at many places. Every variant is brought to
its shortest, leftmost form, which only equal variants share.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoframe.operators import intervals as I
from genoframe.session import cut_lineage

TILE = 1024
_KEY = ["contig", "pos", "ref", "alt"]


def single_variants(calls: DataFrame, contigs: DataFrame) -> DataFrame:
    """Distinct variants (``contig``, ``pos``, ``ref``, ``alt``), one for each alternative allele.

    A contig that ``contigs`` lacks gains ``chr`` if that makes it a known one. Alleles are
    upper-cased. An alternative that equals the reference, or that isn't written in A, C,
    G, T and N, gives none.
    """
    names = contigs.select(F.col("contig").alias("known"))
    short = names.where(F.col("known").startswith("chr")).select("known", F.substr("known", F.lit(4)).alias("contig"))
    lookup = short.join(names.select(F.col("known").alias("contig")), "contig", "left_anti")
    named = calls.join(F.broadcast(lookup), "contig", "left").withColumn("contig", F.coalesce("known", "contig"))
    alleles = named.select("contig", "pos", F.upper("ref").alias("ref"), F.explode(F.split(F.upper("alt"), ",")).alias("alt"))
    return alleles.where(F.col("alt").rlike("^[ACGTN]+$") & (F.col("alt") != F.col("ref")) & (F.col("ref") != "")).distinct()


def _shift(pos: int, ref: str, alt: str, tile_start: int, bases: str | None) -> tuple[int, str, str, bool]:
    """Drop equal last bases, moving left over the reference; the last value tells whether the tile before is needed."""
    while ref[-1] == alt[-1]:
        if len(ref) > 1 and len(alt) > 1:
            ref, alt = ref[:-1], alt[:-1]
            continue
        if pos - 1 < tile_start and pos > 1:
            return pos, ref, alt, True
        at = pos - 1 - tile_start
        before = bases[at] if bases and 0 <= at < len(bases) else "N"
        if before == "N":
            break
        pos, ref, alt = pos - 1, before + ref[:-1], before + alt[:-1]
    while len(ref) > 1 and len(alt) > 1 and ref[0] == alt[0]:
        pos, ref, alt = pos + 1, ref[1:], alt[1:]
    return pos, ref, alt, False


def leftmost(variants: DataFrame, tiles: DataFrame) -> DataFrame:
    """Every variant in its shortest, leftmost form; ``tiles`` are upper-cased reference tiles.

    A variant moves through one tile at a time. Nearly all stop in the first, and only
    those that reach a tile's edge go on, as far as their repeat goes.
    """

    def shift(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            moved = [_shift(*row) for row in zip(frame.pos, frame.ref, frame.alt, frame.tile_start, frame.bases, strict=True)]
            columns = pd.DataFrame(moved, columns=["pos", "ref", "alt", "unfinished"], index=frame.index)
            yield pd.concat([frame[["contig"]], columns], axis=1)

    done, open_variants = None, variants.select(*_KEY)
    while True:
        # The tile of the base in front of the variant.
        tile = F.floor((F.greatest(F.col("pos") - 1, F.lit(1)) - 1) / TILE) * TILE + 1
        placed = open_variants.withColumn("tile_start", tile).join(tiles.select("contig", "tile_start", "bases"), ["contig", "tile_start"], "left")
        moved = cut_lineage(placed.select(*_KEY, "tile_start", "bases").mapInPandas(shift, "contig string, pos long, ref string, alt string, unfinished boolean"))
        settled = moved.where("NOT unfinished").select(*_KEY)
        done = settled if done is None else done.union(settled)
        open_variants = moved.where("unfinished").select(*_KEY)
        if open_variants.isEmpty():
            return done


def call_accuracy(truth: DataFrame, test: DataFrame, targets: DataFrame, tiles: DataFrame, contigs: DataFrame) -> DataFrame:
    """Precision and recall of ``test`` against ``truth`` inside ``targets``.

    One row per ``kind`` found in either set: ``snv``, ``indel`` (the alleles differ in length)
    or ``other``. Genotypes don't matter. A share of nothing is null.
    """
    found = {
        side: leftmost(single_variants(calls, contigs), tiles).distinct().withColumn(side, F.lit(1))
        for side, calls in (("truth", truth), ("test", test))
    }
    both = found["truth"].join(found["test"], _KEY, "full")
    points = both.withColumn("start", F.col("pos")).withColumn("end", F.col("pos"))
    inside = I.overlapping(points, targets, "left_semi", span=1)
    one = (F.length("ref") == 1) & (F.length("alt") == 1)
    kind = F.when(one, "snv").when(F.length("ref") != F.length("alt"), "indel").otherwise("other")
    counts = inside.groupBy(kind.alias("kind")).agg(
        F.count("truth").alias("n_truth"), F.count("test").alias("n_test"), F.count(F.col("truth") + F.col("test")).alias("n_shared")
    )
    share = lambda of: F.try_divide(F.col("n_shared"), F.col(of))
    return counts.select("*", share("n_truth").alias("recall"), share("n_test").alias("precision"))
