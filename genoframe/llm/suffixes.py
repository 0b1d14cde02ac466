"""Removal of byte strings that stand in several places, with suffix arrays by induced sorting.

The corpus is cut into segments by anchors (see :mod:`genoframe.llm.segments`).
Those whose anchor stands in several places with different surroundings are
dealt to shards by anchor, so that equal strings mostly meet. Each shard's
suffix array is induced from its leftmost-smaller suffixes, and neighbours in it
with a common prefix of a window's length are repeats. An anchor with more
segments than a shard holds is spread over several, and its windows are matched
across them by their hashes, so no shard grows with the corpus.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoframe.llm.bytetext import BYTE_CODES, blocks, covered, map_batches, span_hashes
from genoframe.llm.segments import NO_ID, Units, find_segments, join_content, keyed, mixed_texts, repeated_segments, with_ranges
from genoframe.llm.storage import stored

BYTES = Units(words=False, window=200, gram=32)
#: Bytes of segments that share a suffix array.
SHARD_BYTES = 2 << 20


def _place(sa: np.ndarray, symbols: np.ndarray, items: np.ndarray, edge: np.ndarray, step: int) -> None:
    """Put ``items`` in order at the edge of their symbols' buckets, and move the edges by ``step`` each."""
    keys = symbols[items]
    order = np.argsort(keys, kind="stable")
    keys, items = keys[order], items[order]
    heads = np.flatnonzero(np.diff(keys, prepend=keys[:1] + 1))
    counts = np.diff(np.append(heads, len(keys)))
    sa[edge[keys] + step * (np.arange(len(keys)) - np.repeat(heads, counts))] = items
    edge[keys[heads]] += step * counts


def _induce(symbols: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Sort all suffixes, given the leftmost-smaller ones in order.

    One scan over the buckets from the left places the larger suffixes, each by
    the one after it, and one from the right the smaller ones. A bucket is
    handled in waves, as it may feed itself.
    """
    sa = np.full(len(symbols), -1, np.int64)
    ends = np.cumsum(np.bincount(symbols))
    starts = np.concatenate(([0], ends[:-1]))
    tails = ends - 1
    _place(sa, symbols, seeds[::-1], tails, -1)
    seeded = tails + 1
    fronts = starts.copy()

    def feed(items: np.ndarray, kind: bool, edge: np.ndarray, step: int) -> None:
        items = items[items > 0] - 1
        items = items[smaller[items] == kind]
        if len(items):
            _place(sa, symbols, items, edge, step)

    for c in range(len(ends)):
        done = starts[c]
        while done < fronts[c]:
            done, part = fronts[c], sa[done : fronts[c]].copy()
            feed(part, False, fronts, 1)
        if seeded[c] < ends[c]:
            feed(sa[seeded[c] : ends[c]], False, fronts, 1)
    backs = ends - 1
    for c in reversed(range(len(ends))):
        done = ends[c] - 1
        while done > backs[c]:
            done, part = backs[c], sa[backs[c] + 1 : done + 1][::-1].copy()
            feed(part, True, backs, -1)
        if starts[c] < fronts[c]:
            feed(sa[starts[c] : fronts[c]][::-1], True, backs, -1)
    return sa


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in the order of at least their first ``depth`` symbols.

    ``symbols`` are small numbers; the last is 0 and stands nowhere else.
    """
    n = len(symbols)
    change = np.flatnonzero(np.diff(symbols) != 0)
    rising = np.append(symbols[change] < symbols[change + 1], True)
    smaller = rising[np.searchsorted(change, np.arange(n))]
    first = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(first) < 2:
        return _induce(symbols, smaller, first)
    # Sort the strings between leftmost-smaller places, and name them by their order.
    order = _induce(symbols, smaller, first)
    is_first = np.zeros(n, bool)
    is_first[first] = True
    order = order[is_first[order]]
    number = np.zeros(n, np.int64)
    number[first] = np.arange(len(first))
    ends = np.append(first[1:] + 1, n)
    content = span_hashes(BYTE_CODES[symbols % 256] + (symbols // 256).astype(np.uint64), first, ends)[number[order]]
    ranks = np.empty(len(first), np.int64)
    ranks[number[order]] = np.cumsum(np.diff(content, prepend=content[:1]) != 0)
    # Names repeat where strings do. Ranks of ever longer runs of names settle the order;
    # a run of so many names is at least as many symbols long.
    run = 1
    while run < depth and ranks.max() + 1 < len(ranks):
        following = np.append(ranks[run:] + 1, np.zeros(min(run, len(ranks)), np.int64))
        ranks = np.unique(ranks * (len(ranks) + 2) + following, return_inverse=True)[1]
        run *= 2
    return _induce(symbols, smaller, first[np.argsort(ranks, kind="stable")])


def repeated_windows(texts: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All windows of some texts, in suffix order: text number, place, hash and class.

    Windows of one class are equal. They are neighbours in the suffix array,
    where the common prefix, looked up by place, reaches the window's length.
    """
    sizes = np.array([len(t) for t in texts])
    flat = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    ends = np.cumsum(sizes + 1) - 1
    symbols = flat.astype(np.int64) + 2
    symbols[ends] = 1
    symbols[-1] = 0
    order = suffix_array(symbols, window)
    owner = np.repeat(np.arange(len(texts)), sizes + 1)
    order = order[order + window <= ends[owner[order]]]
    hashes = span_hashes(BYTE_CODES[flat], order, order + window)
    classes = np.cumsum(np.diff(hashes, prepend=hashes[:1]) != 0)
    text = owner[order]
    return text, order - (ends - sizes)[text], hashes, classes


def _search_shard(anchors: np.ndarray, copies: np.ndarray, texts: list[bytes], open_: np.ndarray, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Repeated windows of a shard: segment number, first place, number of windows, hash and times.

    Runs of windows that the shard shows to be repeated have times 0. For
    segments of ``open_`` anchors, whose others may lie elsewhere, each distinct
    window follows with the number of places it stands for.
    """
    text, place, hashes, classes = repeated_windows(texts, window)
    if not len(text):
        return
    times = np.bincount(classes, copies[text]).astype(np.int64)[classes]
    sizes = np.array([len(t) for t in texts])
    before = np.cumsum(sizes + 1) - sizes - 1
    # Segments with copies are repeated as a whole; only the others need their windows listed.
    hit = np.zeros(before[-1] + sizes[-1] + 2, np.int8)
    some = (times > 1) & (copies[text] == 1)
    hit[before[text[some]] + place[some]] = 1
    edges = np.diff(hit, prepend=0)
    begins, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    segment = np.searchsorted(before, begins, "right") - 1
    none = np.zeros(len(begins), np.int64)
    yield segment, begins - before[segment], ends - begins, none, none
    lead = (np.diff(classes, prepend=-1) != 0) & open_[text]
    yield text[lead], place[lead], np.ones(lead.sum(), np.int64), hashes[lead].view(np.int64), times[lead]


def _sharded_windows(texts: DataFrame, units: Units, shard_bytes: int) -> DataFrame:
    """Rows of :func:`_search_shard` for all segments, with anchor and content."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size, continued = 0, False
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                held.append(batch)
                size += batch.column("codes").nbytes
                if size < shard_bytes:
                    continue
            if not held:
                return
            table = pa.Table.from_batches(held).combine_chunks()
            anchors = table["anchor"].to_numpy()
            # Whole anchors form a shard; the last one waits for the rest of its segments, unless it fills a shard.
            end = len(anchors) if batch is None else int(np.searchsorted(anchors, anchors[-1]))
            end = end or len(anchors)
            part, rest = table.slice(0, end), table.slice(end)
            anchors = anchors[:end]
            split = batch is not None and end == table.num_rows
            open_ = ((anchors == anchors[0]) & continued) | ((anchors == anchors[-1]) & split)
            continued = split
            held, size = (rest.to_batches(), rest.nbytes) if rest.num_rows else ([], 0)
            sizes = pa.compute.binary_length(part["codes"]).to_numpy()
            found = list(_search_shard(anchors, part["copies"].to_numpy(), part["codes"].to_pylist(), open_, units.window)) if len(sizes) else []
            for segment, place, n, window, times in found:
                take = pa.array(segment)
                yield pa.RecordBatch.from_arrays(
                    [part["anchor"].combine_chunks().take(take), part["content"].combine_chunks().take(take), pa.array(place.astype(np.int32)),
                     pa.array(n.astype(np.int32)), pa.array(window), pa.array(times)],
                    names=["anchor", "content", "place", "n", "window", "times"],
                )

    dealt = texts.repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(run, "anchor long, content long, place int, n int, window long, times long")


def repeated_strings(documents: DataFrame, units: Units = BYTES, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """doc_id, text and ``ranges``: the (start, n) of windows that also start anywhere else."""
    rows = keyed(documents)
    segments, hot = repeated_segments(stored(find_segments(rows, units), "segments"))
    texts = stored(mixed_texts(rows, segments, units), "texts")
    windows = stored(_sharded_windows(texts, units, shard_bytes), "windows")
    open_ = windows.where("times > 0")
    several = open_.groupBy("anchor", "window").agg(F.sum("times").alias("total"), F.count("*").alias("shards")).where("total > 1 AND shards > 1")
    across = open_.where("times = 1").join(several, ["anchor", "window"], "left_semi").select(windows.columns)
    places = windows.where("times = 0").union(across).groupBy("anchor", "content").agg(F.collect_list(F.struct("place", "n")).alias("places"))
    ranges = F.when(F.col("copies") > 1, F.array(F.struct("start", "n"))).otherwise(
        F.transform("places", lambda x: F.struct((F.col("start") + x["place"]).alias("start"), x["n"].alias("n")))
    )
    return with_ranges(rows, join_content(segments, places, hot, "left"), ranges)


def remove_repeated_strings(documents: DataFrame, units: Units = BYTES, with_text: bool = True) -> DataFrame:
    """Remove each byte inside a 200-byte string that also starts anywhere else.

    Texts are UTF-8 bytes; strings never cross documents but may overlap or
    repeat within one. Returns one row per input row: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``spans`` (maximal removed runs, in bytes), ``kept_sha256``
    and, unless left out, ``kept``, the bytes that stay. These can begin or end
    inside a character.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        ranges = batch.column("ranges")
        out: list[tuple] = []
        for block in blocks(batch.column("text")):
            for i in range(block.n_texts):
                text, spans = block.data[block.bounds[i] : block.bounds[i + 1]], []
                kept = text.tobytes()
                found = ranges[block.first + i].values
                if found is not None and len(found):
                    first, n = (found.field(c).to_numpy().astype(np.int64) for c in (0, 1))
                    gone = covered(len(text), first, first + n + units.window - 1)
                    edges = np.diff(gone.astype(np.int8), prepend=0, append=0)
                    spans = [{"start": a, "end": b} for a, b in zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist(), strict=True)]
                    kept = text[~gone].tobytes()
                out.append((len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
        n_bytes, n_removed, spans, digests, kept = zip(*out, strict=True)
        doc_id = pa.array([None if x == NO_ID else x for x in batch.column("doc_id").to_pylist()], pa.int64())
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        columns = [doc_id, pa.array(n_bytes, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(digests, pa.string())]
        names = ["doc_id", "n_bytes", "n_removed", "spans", "kept_sha256"]
        if with_text:
            columns, names = [*columns, pa.array(kept, pa.binary())], [*names, "kept"]
        return pa.RecordBatch.from_arrays(columns, names=names)

    schema = "doc_id long, n_bytes long, n_removed long, spans array<struct<start:long,end:long>>, kept_sha256 string" + ", kept binary" * with_text
    return map_batches(repeated_strings(documents, units).select("doc_id", "text", "ranges"), work, schema)
