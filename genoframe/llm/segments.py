"""Cutting texts into segments that equal passages have in common.

To find windows (so many words or bytes in a row) that stand in several places,
comparing the hashes of all windows would move more data than the corpus holds.
Instead every window picks an anchor: the short gram in it with the smallest
hash. Consecutive windows with the same anchor form a segment. Equal windows
have equal anchors, and passages of any length are cut alike wherever they
stand, except at their ends. So whole segments are counted first, by anchor and
content, and windows are looked at one by one only where an anchor has segments
of different content.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoframe.llm.bytetext import BYTE_CODES, SPACED, Block, blocks, map_batches, mix, owners, span_hashes
from genoframe.llm.storage import stored

_PLACE_BITS = np.uint64(28)
#: Stands for a missing doc_id, which counts as larger than all others.
NO_ID = (1 << 63) - 1
#: A key is hot if more than one in so many segments have it, so there are always fewer hot keys than this.
HOT_KEYS = 1000
#: Parts that the segments of a hot key are dealt to.
HOT_SLICES = 200


@dataclass(frozen=True)
class Units:
    """What windows are made of: ``window`` words or bytes, and grams of ``gram`` of them as anchors."""

    words: bool
    window: int
    gram: int

    def codes(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """One 64-bit code for each unit, and the number of units before each text."""
        if not self.words:
            return BYTE_CODES[block.data], block.bounds
        starts, ends, before = block.words(SPACED)
        return block.hashes(starts, ends), before


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of each ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def cut_segments(codes: np.ndarray, before: np.ndarray, units: Units) -> tuple[np.ndarray, ...]:
    """Segments of each text: text number, first window, number of windows, anchor and content hashes."""
    spread = units.window - units.gram + 1
    n = len(codes) - units.window + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    at = np.arange(len(codes) - units.gram + 1)
    grams = span_hashes(codes, at, at + units.gram)
    # The hash's upper bits order the grams; its place below them makes the leftmost of equals win.
    packed = (grams >> _PLACE_BITS << _PLACE_BITS) | at.astype(np.uint64)
    anchor = (_sliding_minimum(packed, spread) & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    text = owners(before)[:n]
    inside = np.flatnonzero(np.arange(n) + units.window <= before[1:][text])
    anchor, text = anchor[inside], text[inside]
    heads = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    sizes = np.diff(np.append(heads, len(inside)))
    starts = inside[heads]
    content = span_hashes(codes, starts, starts + sizes + units.window - 1)
    # The anchor's place tells segments apart whose equal texts belong to different windows.
    content = mix(content ^ mix((anchor[heads] - starts).astype(np.uint64)))
    return text[heads], starts - before[text[heads]], sizes, grams[anchor[heads]], content


def keyed(documents: DataFrame) -> DataFrame:
    """doc_id (missing: the largest number), text and a key that tells different rows apart."""
    return documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("row_key")
    )


def find_segments(rows: DataFrame, units: Units) -> DataFrame:
    """Segments of all rows of :func:`keyed`: row_key, doc_id, start, n (of windows), anchor and content."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = []
        for block in blocks(batch.column("text")):
            text, *rest = cut_segments(*units.codes(block), units)
            parts.append((text + block.first, *rest))
        text, start, n, anchor, content = (np.concatenate(x) for x in zip(*parts, strict=True))
        take = pa.array(text)
        return pa.RecordBatch.from_arrays(
            [batch.column("row_key").take(take), batch.column("doc_id").take(take), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)),
             pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
            names=["row_key", "doc_id", "start", "n", "anchor", "content"],
        )

    return map_batches(rows, work, "row_key long, doc_id long, start int, n int, anchor long, content long")


def repeated_segments(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The segments whose anchor stands in several places, and the keys that many of all segments share.

    Adds first (smallest doc_id with that anchor and content), copies (number of
    such places) and mixed (whether the anchor has segments of other content, too).
    The second table holds fewer than ``HOT_KEYS`` rows, however large the corpus.
    """
    distinct = stored(segments.groupBy("anchor", "content").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "segments")
    total = distinct.agg(F.sum("copies")).first()[0] or 0
    hot = stored(distinct.where(F.col("copies") * HOT_KEYS > total).select("anchor", "content"), "hot_segments")
    anchors = distinct.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("copies").alias("places")).where("places > 1")
    index = distinct.join(anchors, "anchor").select("anchor", "content", "first", "copies", (F.col("kinds") > 1).alias("mixed"))
    return stored(join_content(segments, index, hot), "segments"), hot


def join_content(segments: DataFrame, found: DataFrame, hot: DataFrame, how: str = "inner") -> DataFrame:
    """Join by anchor and content; segments of ``hot`` keys are dealt over many tasks, which all get the key's row of ``found``."""
    keys = ["anchor", "content"]
    marked = F.broadcast(hot.withColumn("hot", F.lit(True)))
    one = F.pmod(F.xxhash64("row_key", "start"), F.lit(HOT_SLICES)).cast("int")
    every = F.when(F.col("hot"), F.sequence(F.lit(0), F.lit(HOT_SLICES - 1))).otherwise(F.array(F.lit(0)))
    dealt = segments.join(marked, keys, "left").withColumn("slice", F.when(F.col("hot"), one).otherwise(0)).drop("hot")
    spread = found.join(marked, keys, "left").withColumn("slice", F.explode(every)).drop("hot")
    return dealt.join(spread, [*keys, "slice"], how).drop("slice")


def mixed_texts(rows: DataFrame, segments: DataFrame, units: Units) -> DataFrame:
    """One copy of each mixed segment of :func:`repeated_segments`: anchor, content, first, copies and ``codes``.

    ``codes`` holds the text itself for bytes, and 64-bit codes of its words otherwise.
    """
    places = segments.where("mixed AND doc_id = first").dropDuplicates(["anchor", "content"])
    wanted = places.groupBy("row_key").agg(F.collect_list(F.struct("start", "n", "anchor", "content", "first", "copies")).alias("wanted"))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        wanted = batch.column("wanted")
        items = wanted.flatten()
        sizes = pa.compute.list_value_length(wanted).to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(batch.num_rows), sizes)
        start, n = (items.field(c).to_numpy() for c in (0, 1))
        texts: list[bytes] = []
        done = 0
        for block in blocks(batch.column("text")):
            codes, before = units.codes(block)
            codes = codes if units.words else block.data
            end = int(np.searchsorted(owner, block.first + block.n_texts))
            lows = before[owner[done:end] - block.first] + start[done:end]
            highs = lows + n[done:end] + units.window - 1
            texts += [codes[a:b].tobytes() for a, b in zip(lows.tolist(), highs.tolist(), strict=True)]
            done = end
        return pa.RecordBatch.from_arrays([*(items.field(c) for c in (2, 3, 4, 5)), pa.array(texts, pa.binary())], names=["anchor", "content", "first", "copies", "codes"])

    # Repeated rows share a key, and one of them is enough.
    once = rows.join(wanted, "row_key").dropDuplicates(["row_key"])
    return map_batches(once.select("text", "wanted"), work, "anchor long, content long, first long, copies long, codes binary")


def with_ranges(rows: DataFrame, segments: DataFrame, ranges: Column) -> DataFrame:
    """``rows`` with ``ranges``: all (start, n) of windows to remove, by an expression over the segments.

    Repeated rows share a key and have the same ranges, which are gathered once.
    """
    found = segments.select("row_key", ranges.alias("ranges")).where("size(ranges) > 0")
    return rows.join(found.groupBy("row_key").agg(F.flatten(F.collect_set("ranges")).alias("ranges")), "row_key", "left")
