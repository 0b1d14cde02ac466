"""Removal of long passages that an earlier document has, by relative Lempel-Ziv parsing.

Every document is parsed against an index of reference blocks: the segments of
all documents with a smaller doc_id, found by anchor and content. Consecutive
blocks found there form the greedy factors of the parse. A factor seldom ends
where a block does, so at its ends, where an anchor is known but the block's
content differs, each window is looked up on its own. Words in factors of at
least a window's length are the duplicate spans.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoframe.llm.bytetext import SPACED, blocks, covered, map_batches, span_hashes
from genoframe.llm.segments import NO_ID, Units, find_segments, join_content, keyed, mixed_texts, repeated_segments, with_ranges
from genoframe.llm.storage import stored

WORDS = Units(words=True, window=50, gram=10)


def _boundary_windows(texts: DataFrame, units: Units) -> DataFrame:
    """Hash of every window of the mixed blocks: anchor, window, content, place and first."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        column = batch.column("codes").cast(pa.large_binary())
        codes = np.frombuffer(b"".join(column.to_pylist()), np.uint64)
        sizes = pa.compute.binary_length(column).to_numpy() // 8
        counts = sizes - units.window + 1
        owner = np.repeat(np.arange(len(sizes)), counts)
        place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        at = (np.cumsum(sizes) - sizes)[owner] + place
        window = span_hashes(codes, at, at + units.window).view(np.int64)
        take = pa.array(owner)
        return pa.RecordBatch.from_arrays(
            [batch.column("anchor").take(take), pa.array(window), batch.column("content").take(take), pa.array(place.astype(np.int32)), batch.column("first").take(take)],
            names=["anchor", "window", "content", "place", "first"],
        )

    return map_batches(texts, work, "anchor long, window long, content long, place int, first long")


def copied_windows(documents: DataFrame, units: Units = WORDS) -> DataFrame:
    """doc_id, text and ``ranges``: the (start, n) of windows that also start in a document with a smaller doc_id."""
    rows = keyed(documents)
    segments, hot = repeated_segments(stored(find_segments(rows, units), "segments"))
    windows = stored(_boundary_windows(mixed_texts(rows, segments, units), units), "windows")
    owner = windows.groupBy("anchor", "window").agg(F.min("first").alias("owner"), F.count("*").alias("n")).where("n > 1").drop("n")
    earlier = (
        windows.join(owner, ["anchor", "window"]).where("owner < first")
        .groupBy("anchor", "content").agg(F.collect_list(F.struct("place", "owner")).alias("earlier"))
    )
    one = lambda x: F.struct((F.col("start") + x["place"]).alias("start"), F.lit(1).alias("n"))
    ranges = F.when(F.col("first") < F.col("doc_id"), F.array(F.struct("start", "n"))).otherwise(
        F.transform(F.filter(F.coalesce("earlier", F.array().cast("array<struct<place:int,owner:long>>")), lambda x: x["owner"] < F.col("doc_id")), one)
    )
    return with_ranges(rows, join_content(segments, earlier, hot, "left"), ranges)


def remove_copied_passages(documents: DataFrame, units: Units = WORDS, with_text: bool = True) -> DataFrame:
    """Remove each word inside a window that an earlier document has, too.

    Words are runs without ASCII white space; a window is 50 of them. Earlier
    means a smaller doc_id; a missing one counts as the largest. Returns one row
    per input row: ``doc_id``, ``n_words``, ``n_removed``, ``factors`` (removed
    spans as start and end in words), ``kept_sha256`` and, unless left out,
    ``kept_text``, the words that stay, joined by one space.
    """
    schema = "doc_id long, n_words long, n_removed long, factors array<struct<start:long,end:long>>, kept_sha256 string"

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        ranges = batch.column("ranges")
        out: list[tuple] = []
        for block in blocks(batch.column("text")):
            starts, ends, before = block.words(SPACED)
            raw = block.data.tobytes()
            for i in range(block.n_texts):
                low, high = int(before[i]), int(before[i + 1])
                found = ranges[block.first + i].values
                words = [raw[a:b] for a, b in zip(starts[low:high].tolist(), ends[low:high].tolist(), strict=True)]
                spans = []
                if found is not None and len(found):
                    first, n = (found.field(c).to_numpy().astype(np.int64) for c in (0, 1))
                    gone = covered(high - low, first, first + n + units.window - 1)
                    edges = np.diff(gone.astype(np.int8), prepend=0, append=0)
                    spans = [{"start": a, "end": b} for a, b in zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist(), strict=True)]
                    words = [word for word, x in zip(words, gone.tolist(), strict=True) if not x]
                kept = b" ".join(words)
                out.append((high - low, high - low - len(words), spans, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "replace")))
        n_words, n_removed, spans, digests, texts = zip(*out, strict=True)
        doc_id = pa.array([None if x == NO_ID else x for x in batch.column("doc_id").to_pylist()], pa.int64())
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        columns = [doc_id, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(digests, pa.string())]
        names = ["doc_id", "n_words", "n_removed", "factors", "kept_sha256"]
        if with_text:
            columns, names = [*columns, pa.array(texts, pa.string())], [*names, "kept_text"]
        return pa.RecordBatch.from_arrays(columns, names=names)

    found = copied_windows(documents, units).select("doc_id", "text", "ranges")
    return map_batches(found, work, schema + ", kept_text string" * with_text)
