"""Finding benchmark texts in a training corpus with suffix arrays.

Each shard of documents gets a word-level suffix array. Every suffix of a
benchmark text is looked up in it by binary search, one word at a time up to a
window's length, which yields all places where the two agree so far. There the
match goes on for as long as the following places continue the same benchmark
text; sorting both sides' suffixes together gives the longest one for each place.
The benchmark is the stated query set: it is read in parts of a bounded size, and
each part meets all documents in one pass without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoframe.llm.bytetext import ALNUM, Block, blocks, covered, map_batches, owners

WINDOW = 10
#: Bytes of benchmark text that one pass carries to the tasks.
PART_BYTES = 4 << 20
#: Bytes of documents that share a suffix array.
SHARD_BYTES = 4 << 20


class Windows:
    """Distinct windows of some benchmark items, as word numbers, and the items that hold each.

    ``texts`` has the number of the window at each place of the items, and -1 behind each item.
    """

    def __init__(self, items: list[tuple[str | None, str]], size: int = WINDOW):
        (block,) = blocks(pa.array([text for _, text in items], pa.string()), 1 << 62)
        starts, ends, before = block.words(ALNUM)
        hashes = block.hashes(starts, ends, lower=True)
        self.vocabulary, codes = np.unique(hashes, return_inverse=True)
        codes += 1  # 0 stands for words that no item has
        holders: dict[tuple[int, ...], set[str]] = defaultdict(set)
        numbers: dict[tuple[int, ...], int] = {}
        texts: list[int] = []
        for (name, _), low, high in zip(items, before[:-1].tolist(), before[1:].tolist(), strict=True):
            words = codes[low:high].tolist()
            for at in range(max(1, len(words) - size + 1)) if words else ():
                window = tuple(words[at : at + size])
                holders[window].update([] if name is None else [name])
                texts.append(numbers.setdefault(window, len(numbers)))
            texts.append(-1)
        self.texts = np.array(texts, np.int64)
        self.items = [sorted(names) for names in holders.values()]
        self.lengths = np.array([len(w) for w in holders], np.int64)
        self.words = np.zeros((len(holders), size), np.int64)
        for row, words in zip(self.words, holders, strict=True):
            row[: len(words)] = words


def _bisect(column: np.ndarray, low: np.ndarray, high: np.ndarray, value: np.ndarray, after: bool) -> np.ndarray:
    """For each value, where it belongs in the sorted slice column[low:high]; ``after`` equal entries or before."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        entry = column[np.minimum(middle, len(column) - 1)]
        right = open_ & ((entry <= value) if after else (entry < value))
        low = np.where(right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


def suffix_array(codes: np.ndarray, depth: int, shortest: int) -> np.ndarray:
    """Positions in the order of the ``depth`` codes that follow them.

    Positions with a 0 among their first ``shortest`` codes can't begin a match and are left out.
    """
    unknown = np.concatenate(([0], np.cumsum(codes == 0)))
    positions = np.arange(max(0, len(codes) - depth))
    positions = positions[unknown[positions + shortest] == unknown[positions]]
    return positions[np.lexsort([codes[positions + t] for t in reversed(range(depth))])]


def _runs(numbers: np.ndarray, places: np.ndarray, free: int) -> tuple[np.ndarray, np.ndarray]:
    """``numbers`` with one of its own, from ``free`` on, behind each run of consecutive places; and where each went."""
    ends = np.append(np.flatnonzero(np.diff(places) != 1) + 1, len(numbers))
    at = np.arange(len(numbers))
    return np.insert(numbers, ends, free + np.arange(len(ends))), at + np.searchsorted(ends, at, "right")


def longest_runs(found: np.ndarray, places: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """How many windows in a row, from each place on, stand in the same order somewhere in ``texts``.

    ``found`` has the number of the window at each of the ascending ``places``;
    ``texts`` is that of :class:`Windows`.
    """
    known = np.flatnonzero(np.isin(texts, found))
    free = int(texts.max()) + 1
    ours, at = _runs(found, places, free)
    theirs, _ = _runs(texts[known], known, free + len(ours))
    # Ranks of the first 1, 2, 4, ... numbers of every suffix, until all differ.
    ranks = [np.unique(np.concatenate((ours, theirs)), return_inverse=True)[1]]
    n = len(ranks[0])
    while ranks[-1].max() + 1 < n:
        run = 1 << (len(ranks) - 1)
        following = np.append(ranks[-1][run:] + 1, np.zeros(min(run, n), np.int64))
        ranks.append(np.unique(ranks[-1] * (n + 1) + following, return_inverse=True)[1])
    order = np.argsort(ranks[-1])
    # The best match of a suffix is the nearest benchmark suffix on either side of it.
    index, theirs_at = np.arange(n), order >= len(ours)
    before = np.maximum.accumulate(np.where(theirs_at, index, -1))
    after = np.minimum.accumulate(np.where(theirs_at, index, n)[::-1])[::-1]
    longest = np.zeros(len(at), np.int64)
    for near in (before[ranks[-1][at]], after[ranks[-1][at]]):
        some = np.flatnonzero((near >= 0) & (near < n))
        one, other = at[some], order[near[some]]
        common = np.zeros(len(some), np.int64)
        for level in reversed(range(len(ranks))):
            common += (ranks[level][one + common] == ranks[level][other + common]).astype(np.int64) << level
        longest[some] = np.maximum(longest[some], common)
    return longest


def _search(block: Block, windows: Windows) -> tuple[np.ndarray, list[list[tuple[int, int]]], list[set[str]], np.ndarray]:
    """For each text: number of words, spans of words inside an occurrence, items found, and the longest match.

    The last is an array of two columns, the match's words and its first word; the first of equals counts.
    """
    starts, ends, before = block.words(ALNUM)
    n, depth = block.n_texts, windows.words.shape[1]
    spans: list[list[tuple[int, int]]] = [[] for _ in range(n)]
    found: list[set[str]] = [set() for _ in range(n)]
    longest = np.zeros((n, 2), np.int64)
    if not len(windows.lengths) or not len(starts):
        return np.diff(before), spans, found, longest
    hashes = block.hashes(starts, ends, lower=True)
    at = np.minimum(np.searchsorted(windows.vocabulary, hashes), len(windows.vocabulary) - 1)
    # One unknown word after each text keeps matches inside it.
    owner = owners(before)
    codes = np.zeros(len(starts) + n + depth, np.int64)
    codes[np.arange(len(starts)) + owner] = np.where(windows.vocabulary[at] == hashes, at + 1, 0)
    order = suffix_array(codes, depth, int(windows.lengths.min()))
    if not len(order):
        return np.diff(before), spans, found, longest

    live = np.arange(len(windows.lengths))
    low, high = np.zeros(len(live), np.int64), np.full(len(live), len(order), np.int64)
    for t in range(depth):
        column = codes[order + t]
        some = live[(windows.lengths[live] > t)]
        low[some], high[some] = (_bisect(column, low[some], high[some], windows.words[some, t], after) for after in (False, True))
        live = live[high[live] > low[live]]
    sizes = high[live] - low[live]
    which = np.repeat(live, sizes)
    places = order[np.repeat(low[live] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
    gap_owner = np.searchsorted(before[:-1] + np.arange(n), places, "right") - 1
    for text, window in np.unique(np.stack((gap_owner, which), axis=1), axis=0).tolist():
        found[text].update(windows.items[window])
    full = np.flatnonzero(windows.lengths[which] == depth)
    full = full[np.argsort(places[full])]
    sizes = windows.lengths[which]
    if len(full):
        sizes[full] = longest_runs(which[full], places[full], windows.texts) + depth - 1
    best = np.lexsort((places, -sizes, gap_owner))
    best = best[np.diff(gap_owner[best], prepend=-1) != 0]
    texts = gap_owner[best]
    longest[texts] = np.stack((sizes[best], places[best] - before[texts] - texts), axis=1)
    hit = covered(len(codes), places, places + windows.lengths[which]).astype(np.int8)
    edges = np.diff(hit, prepend=0, append=0)
    for start, end in zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist(), strict=True):
        text = int(np.searchsorted(before[:-1] + np.arange(n), start, "right")) - 1
        base = int(before[text]) + text
        spans[text].append((start - base, end - base))
    return np.diff(before), spans, found, longest


def benchmark_parts(benchmark: DataFrame, part_bytes: int = PART_BYTES) -> Iterator[Windows]:
    """Windows of the benchmark's items, in parts of about ``part_bytes`` of text; at least one part."""
    part, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").where("text IS NOT NULL").toLocalIterator():
        part.append((row.item_id, row.text))
        size += len(row.text)
        if size >= part_bytes:
            yield Windows(part)
            part, size = [], 0
    yield Windows(part) if part else Windows([(None, "")])


def _hit_words(spans: Column) -> Column:
    """Words inside at least one of the spans."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("total"))
    step = lambda done, s: F.struct(
        F.greatest(done["end"], s["end"]).alias("end"),
        (done["total"] + F.greatest(F.lit(0), s["end"] - F.greatest(done["end"], s["start"]))).alias("total"),
    )
    return F.aggregate(F.array_sort(spans), start, step)["total"]


def find_contamination(documents: DataFrame, benchmark: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Find windows of ``WINDOW`` benchmark words in every document.

    Words are runs of ASCII letters, digits and characters beyond ASCII, in
    lower case. An item with fewer words, but not none, is one window. Returns
    one row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words inside an
    occurrence), ``longest_hit`` (words of the longest passage that stands
    verbatim in one item, 0 if none), ``longest_start`` (its first word, that of
    the first of equals; null if none), ``spans`` (where windows occur, in
    words; those of different parts of the benchmark may overlap), ``items``
    (found item_ids as text, sorted) and ``contaminated``. A null text has no
    words; items without text or identifier name nothing.
    """
    schema = (
        "doc_id long, n_words long, spans array<struct<start:long,end:long>>, items array<string>, "
        "longest_hit long, longest_start long, row_key long"
    )
    rows = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    passes = []
    for windows in benchmark_parts(benchmark, part_bytes):

        def work(batch: pa.RecordBatch, windows: Windows = windows) -> pa.RecordBatch:
            counts, spans, items, longest = [], [], [], []
            for block in blocks(batch.column("text"), SHARD_BYTES):
                n, where, found, best = _search(block, windows)
                longest.append(best)
                counts.append(n)
                spans += [[{"start": a, "end": b} for a, b in s] for s in where]
                items += [sorted(f) for f in found]
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            length, start = np.concatenate(longest).T.copy()
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(np.concatenate(counts)), pa.array(spans, pa.list_(span)),
                 pa.array(items, pa.list_(pa.string())), pa.array(length), pa.array(start), batch.column("row_key")],
                names=["doc_id", "n_words", "spans", "items", "longest_hit", "longest_start", "row_key"],
            )

        passes.append(map_batches(rows, work, schema))
    found = passes[0]
    if len(passes) > 1:
        for more in passes[1:]:
            found = found.union(more)
        # Repeated rows share a key: they are merged once and given back as often as they came.
        found = (
            found.groupBy("row_key", "doc_id", "n_words")
            .agg(
                F.flatten(F.collect_set("spans")).alias("spans"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
                F.min(F.struct(-F.col("longest_hit"), "longest_start")).alias("best"), F.count("*").alias("n"),
            )
            .withColumns({"longest_hit": -F.col("best.col1"), "longest_start": F.col("best.longest_start")})
            .withColumn("copy", F.explode(F.sequence(F.lit(1), (F.col("n") / len(passes)).cast("int"))))
        )
    return found.select(
        "doc_id", "n_words", _hit_words(F.col("spans")).alias("n_hit"),
        "longest_hit", F.when(F.col("longest_hit") > 0, F.col("longest_start")).alias("longest_start"),
        "spans", F.array_sort("items").alias("items"), (F.size("spans") > 0).alias("contaminated"),
    )


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns."""
    kept = documents
    for windows in benchmark_parts(benchmark):

        def work(batch: pa.RecordBatch, windows: Windows = windows) -> pa.RecordBatch:
            clean = [not spans for block in blocks(batch.column("text"), SHARD_BYTES) for spans in _search(block, windows)[1]]
            return batch.filter(pa.array(clean, pa.bool_()))

        kept = map_batches(kept, work, documents.schema)
    return kept
