"""Collocations: phrases whose words stand together far more often than apart.

A phrase can be frequent only if all its parts are. So words are counted first, then
pairs of frequent words and triples of frequent pairs, both by a part of their hashes.
What passes is dealt over double-array tries by its first two words. One pass over the
texts sends every place where such a phrase may begin to the task that holds its trie.
There all places walk the trie at once, a level at a time, and are counted where they
arrive.

A trie holds about ``TRIE_PHRASES`` phrases, so its size does not grow with the
corpus. A corpus with more phrases takes more tries, but no more passes over the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genoframe.llm.bytetext import LOWER, Block, blocks, mix, owners
from genoframe.llm.storage import stored

MIN_COUNT = 10
TOP_PHRASES = 2000
SCALE = 1_000_000
#: Phrases of one trie, which takes about 60 bytes for each.
TRIE_PHRASES = 1 << 16
#: Bits of the filter that tells which parts are frequent. A wrong yes costs a proposal, never a result.
FILTER_BITS = 26
#: Leading bits of their keys by which phrases are first counted.
COUNTED_BITS = 40
#: Places that are gathered before they are dealt over the tries. Each takes some 70 bytes meanwhile.
PLACES_AT_ONCE = 1 << 20
#: Most places that are sent to a trie in one row.
PLACES_IN_ROW = 1 << 12
NO_LANGUAGE = "und"

_BYTES = np.arange(256)
_BREAK = np.isin(_BYTES, [ord(c) for c in ".,;:!?\n\v\f\r"])
_WORD = ~_BREAK & (_BYTES != 0x20) & (_BYTES != 0x09)
_SECOND = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """Words of a block: their keys, which differ by language, and which follow each other in a piece."""

    def __init__(self, block: Block, languages: list[str]):
        self.starts, self.ends, before = block.words(_WORD)
        seeds = {name: int.from_bytes(hashlib.sha256(name.encode()).digest()[:8], "little") for name in set(languages)}
        self.text = owners(before)
        salt = np.array([seeds[name] for name in languages], np.uint64)
        self.keys = mix(block.hashes(self.starts, self.ends, lower=True) + salt[self.text])
        breaks = np.concatenate(([0], np.cumsum(_BREAK[block.data], dtype=np.int32)))
        #: Whether each word follows the one before in the same piece.
        self.follows = np.zeros(len(self.keys) + 2, bool)
        self.follows[1 : len(self.keys)] = (self.text[1:] == self.text[:-1]) & (breaks[self.starts[1:]] == breaks[self.ends[:-1]])


def _word_blocks(batch: pa.RecordBatch) -> Iterator[tuple[Block, list[str], Words]]:
    languages = [NO_LANGUAGE if name is None else name for name in batch.column("lang").to_pylist()]
    for block in blocks(batch.column("text")):
        names = languages[block.first : block.first + block.n_texts]
        yield block, names, Words(block, names)


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * _SECOND + second)


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each distinct key, and how often it occurs."""
    _, sample, n = np.unique(keys, return_index=True, return_counts=True)
    return sample, n


def count_words(documents: DataFrame) -> DataFrame:
    """Occurrences ``n`` of every word in each language, with the ``key`` that stands for both."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, languages, words in _word_blocks(batch):
                sample, n = _counted(words.keys)
                low, high = words.starts[sample], words.ends[sample]
                sizes = high - low
                offsets = np.concatenate(([0], np.cumsum(sizes)))
                data = LOWER[block.data[np.repeat(low - offsets[:-1], sizes) + np.arange(offsets[-1])]]
                text = pa.StringArray.from_buffers(len(sample), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))
                lang = pa.array(languages, pa.string()).take(pa.array(words.text[sample]))
                yield pa.RecordBatch.from_arrays([lang, text, pa.array(words.keys[sample].view(np.int64)), pa.array(n)], names=["lang", "word", "key", "n"])

    found = documents.select("text", "lang").mapInArrow(count, "lang string, word string, key long, n long")
    return found.groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bit for every value of the leading bits of a key: whether some row of ``keys`` has it."""
    cell = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - FILTER_BITS}) & 63 as int))")
    # At most 2**FILTER_BITS / 64 rows, whatever the corpus.
    rows = keys.select(F.shiftright(cell, 6).alias("cell"), bit.alias("bit")).groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    out[rows["cell"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return out


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    cell = keys >> np.uint64(64 - FILTER_BITS)
    return (bits[(cell >> np.uint64(6)).astype(np.int64)] >> (cell & np.uint64(63))) & np.uint64(1) != 0


def _dealt(parts: list[tuple[np.ndarray, ...]], tries: int) -> pa.RecordBatch:
    """Distinct phrases among ``parts`` (phrase keys and word keys ``a``, ``b``, ``c``), with their numbers ``n``, in a row for each trie."""
    sample, n = _counted(np.concatenate([part[0] for part in parts]))
    # One column at a time, as all of them together are many times as large as what is left.
    a, b, c = (np.concatenate([part[i] for part in parts])[sample] for i in (1, 2, 3))
    # A pair and its triples share a trie, whatever number of phrases begin with the same word.
    trie = (pair_keys(a, b) % np.uint64(tries)).astype(np.int64)
    order = np.argsort(trie, kind="stable")
    trie = trie[order]
    place = np.arange(len(trie)) - np.searchsorted(trie, trie)
    rows = np.flatnonzero(place % PLACES_IN_ROW == 0)
    bounds = pa.array(np.append(rows, len(trie)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(bounds, pa.array(x[order].view(np.int64))) for x in (a, b, c, n)]
    return pa.RecordBatch.from_arrays([pa.array(trie[rows]), *lists], names=["trie", "a", "b", "c", "n"])


def frequent_keys(documents: DataFrame, size: int, frequent: np.ndarray, least: int) -> DataFrame:
    """The ``key`` of every phrase of ``size`` words (2 or 3) that may occur ``least`` times, for :func:`key_filter`.

    ``frequent`` is the filter of the phrases that are one word shorter. Most phrases are
    rare, so they are counted by the leading bits of their keys alone. Phrases that share
    those bits count together, which never loses one.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.zeros(0, np.uint64)]
            for _, _, words in _word_blocks(batch):
                keys = np.append(words.keys, np.zeros(2, np.uint64))
                if size == 2:
                    good = _passes(frequent, keys)
                    at = np.flatnonzero(good[:-1] & good[1:] & words.follows[1:])
                    phrase = pair_keys(keys[at], keys[at + 1])
                else:
                    pairs = pair_keys(keys[:-1], keys[1:])
                    good = words.follows[1:] & _passes(frequent, pairs)
                    at = np.flatnonzero(good[:-1] & good[1:])
                    phrase = pair_keys(pairs[at], keys[at + 2])
                parts.append(phrase >> np.uint64(64 - COUNTED_BITS))
            leads = np.concatenate(parts)
            parts.clear()
            leads.sort()
            first = np.flatnonzero(np.diff(leads, prepend=~leads[:1]))
            n = np.diff(first, append=len(leads))
            yield pa.RecordBatch.from_arrays([pa.array(leads[first].view(np.int64)), pa.array(n)], names=["lead", "n"])

    found = documents.select("text", "lang").mapInArrow(windows, "lead long, n long")
    return found.groupBy("lead").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select(F.shiftleft("lead", 64 - COUNTED_BITS).alias("key"))


def _sent(batch: pa.RecordBatch, pairs: np.ndarray, triples: np.ndarray, tries: int) -> Iterator[pa.RecordBatch]:
    """The places of a batch of texts, dealt about ``PLACES_AT_ONCE`` at a time, so that long texts take no more memory."""
    parts, held = [], 0
    for _, _, words in _word_blocks(batch):
        keys = np.append(words.keys, np.zeros(2, np.uint64))
        both = pair_keys(keys[:-1], keys[1:])
        good = words.follows[1:] & _passes(pairs, both)
        two = np.flatnonzero(good)
        parts.append((both[two], keys[two], keys[two + 1], np.zeros(len(two), np.uint64)))
        three = np.flatnonzero(good[:-1] & good[1:])
        phrase = pair_keys(both[three], keys[three + 2])
        passed = _passes(triples, phrase)
        three = three[passed]
        parts.append((phrase[passed], keys[three], keys[three + 1], keys[three + 2]))
        held += len(two) + len(three)
        if held >= PLACES_AT_ONCE:
            yield _dealt(parts, tries)
            parts, held = [], 0
    if held:
        yield _dealt(parts, tries)


def _places(documents: DataFrame, pairs: np.ndarray, triples: np.ndarray, tries: int) -> DataFrame:
    """Word keys ``a``, ``b``, ``c`` (0 in a pair) of every place with a phrase that passes its filter, ``n`` times each.

    All that some texts have for one ``trie`` stands in arrays.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _sent(batch, pairs, triples, tries)

    return documents.select("text", "lang").mapInArrow(windows, "trie long, a array<long>, b array<long>, c array<long>, n array<long>")


class Trie:
    """A double-array trie of phrases.

    Words have numbers, and the trie reads a number as three digits of a byte. From
    state ``s``, digit ``d`` leads to ``base[s] + d`` if ``check`` there names ``s``. The
    first word's number is its own state.
    """

    def __init__(self, phrases: np.ndarray):
        """``phrases`` has a row of three word keys for each phrase, the last one 0 in a pair."""
        self.words = np.unique(phrases)
        self.words = self.words[self.words != 0]
        self.numbers = np.where(phrases == 0, 0, np.searchsorted(self.words, phrases) + 1).astype(np.int32)
        n_words = len(self.words) + 1
        node, n_nodes = self.numbers[:, 0].astype(np.int64), n_words
        last = node.copy()
        edges = []
        for column in (1, 2):
            rows = np.flatnonzero(self.numbers[:, column])
            for shift in (16, 8, 0):
                digit = self.numbers[rows, column] >> shift & 0xFF
                steps, which = np.unique(node[rows] << 8 | digit, return_inverse=True)
                edges.append(steps)
                node[rows] = which + n_nodes
                n_nodes += len(steps)
            last[rows] = node[rows]
        steps = np.concatenate(edges)  # the k-th edge leads to node n_words + k
        parent, digit = steps >> 8, steps & 0xFF
        base = self._place(parent, digit, n_nodes) + n_words
        state = np.concatenate((np.arange(n_words), base[parent] + digit))
        self.base = np.zeros(int(max(state.max(), base.max())) + 257, np.int32)
        self.check = np.full(len(self.base), -1, np.int32)
        self.base[state] = base
        self.check[state[n_words:]] = state[parent]
        self.accepts = state[last]

    @staticmethod
    def _place(parent: np.ndarray, digit: np.ndarray, n_nodes: int) -> np.ndarray:
        """A base for every node such that no two nodes' children share a slot.

        Nodes with many children come first. All of one size try random bases together;
        whoever finds only free slots, and is first there, stays. Those that fail often,
        and all that nearly fill a range of 256, get a range of their own.
        """
        order = np.argsort(parent, kind="stable")
        parent, digit = parent[order], digit[order]
        heads = np.flatnonzero(np.diff(parent, prepend=-1))
        counts = np.diff(np.append(heads, len(parent)))
        base = np.zeros(n_nodes, np.int64)
        room = 2 * len(parent) + 512
        taken = np.zeros(room, bool)
        random = np.random.Generator(np.random.PCG64(7))
        alone = [np.flatnonzero(counts > 64)]
        for low, high in ((32, 64), (16, 32), (8, 16), (4, 8), (2, 4), (1, 2), (0, 1)):
            left = np.flatnonzero((counts > low) & (counts <= high))
            for _ in range(60):
                if not len(left):
                    break
                tried = random.integers(0, room - 256, len(left))
                sizes = counts[left]
                who = np.repeat(np.arange(len(left)), sizes)
                before = np.cumsum(sizes) - sizes
                slots = tried[who] + digit[np.repeat(heads[left] - before, sizes) + np.arange(len(who))]
                good = ~taken[slots]
                first = np.zeros(len(slots), bool)
                first[np.unique(slots, return_index=True)[1]] = True
                fits = np.logical_and.reduceat(good & first, before)
                base[parent[heads[left[fits]]]] = tried[fits]
                taken[slots[fits[who]]] = True
                left = left[~fits]
            alone.append(left)
        own = np.concatenate(alone)
        base[parent[heads[own]]] = room + 256 * np.arange(len(own))
        return base

    def arrivals(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which rows of ``phrases`` the trie holds, and the states that accept them."""
        at = np.minimum(np.searchsorted(self.words, phrases), len(self.words) - 1)
        number = np.where(phrases == 0, 0, np.where(self.words[at] == phrases, at + 1, -1))
        place = np.flatnonzero((number >= 0).all(axis=1))
        state = number[place, 0]
        for column in (1, 2):
            for shift in (16, 8, 0):
                going = number[place, column] > 0
                to = np.where(going, self.base[state] + (number[place, column] >> shift & 0xFF), state)
                right = ~going | (self.check[to] == state)
                place, state = place[right], to[right]
        return place, state


def _tally(places: pa.Table) -> pa.Table:
    """The distinct phrases at ``places``, with the sum ``n`` of their places."""
    *keys, times = (pc.list_flatten(places[name]).to_numpy() for name in "abcn")
    words = np.column_stack(keys).view(np.uint64)
    phrases = np.unique(pair_keys(pair_keys(words[:, 0], words[:, 1]), words[:, 2]), return_index=True)[1]
    trie = Trie(words[phrases])
    place, state = trie.arrivals(words)
    total = np.zeros(len(trie.base), np.int64)
    np.add.at(total, state, times[place])
    return pa.table([*(pa.array(x[phrases]) for x in keys), pa.array(total[trie.accepts])], names=["a", "b", "c", "n"])


def count_phrases(documents: DataFrame, pairs: np.ndarray, triples: np.ndarray, tries: int) -> DataFrame:
    """Occurrences ``n`` of each phrase (word keys ``a``, ``b``, ``c``) that passes its filter, counted in ``tries`` tries."""
    return _places(documents, pairs, triples, tries).groupBy("trie").applyInArrow(_tally, "a long, b long, c long, n long")


def _score(n: Column, left: Column, right: Column) -> Column:
    """``floor(SCALE * n * n / (left * right))`` in whole numbers of up to 38 digits."""
    n, left, right = (x.cast("decimal(15,0)") for x in (n, left, right))
    return F.call_function("div", n * n * F.lit(SCALE).cast("decimal(7,0)"), left * right)


def collocations(documents: DataFrame, least: int = MIN_COUNT, top: int = TOP_PHRASES, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """The ``top`` phrases of two or three words in each language.

    A-Z count as a-z. Phrases end at stops, commas, colons, semicolons, question and
    exclamation marks, and line ends. A phrase that occurs ``a`` times (``least`` or more)
    is cut in two parts that occur ``l`` and ``r`` times, where that makes ``score``, a
    million times ``a * a / (l * r)``, lowest; equal scores cut earlier. A pair is left
    out if a triple around it occurs at least half as often.

    Returns ``lang`` (``und`` for null), ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of
    the language) and ``score``. Equal scores rank by ``a``, then by the phrase's bytes.
    Null texts count as empty; repeated rows count each time; no texts give no rows.
    """
    all_words = stored(count_words(documents), "words")
    words = all_words.where(F.col("n") >= least)
    pairs = stored(frequent_keys(documents, 2, key_filter(words), least), "pairs")
    pair_filter = key_filter(pairs)
    triples = stored(frequent_keys(documents, 3, pair_filter, least), "triples")
    tries = max(1, -(-(pairs.count() + triples.count()) // (trie_phrases * 3 // 4)))
    counts = stored(count_phrases(documents, pair_filter, key_filter(triples), tries), "counts").where(F.col("n") >= least)

    def part(name: str, of: DataFrame, *keys: str) -> DataFrame:
        return of.select(*[F.col(old).alias(new) for old, new in zip("abc", keys, strict=False)], F.col("n").alias(name))

    single = words.select(F.col("key").alias("a"), "n")
    pair = counts.where("c = 0")
    triple = counts.where("c <> 0")
    around = triple.select("a", "b", "n").union(triple.select("b", "c", "n")).groupBy("a", "b").agg(F.max("n").alias("around"))
    two = (
        pair.join(around, ["a", "b"], "left").where("around IS NULL OR 100 * around < 50 * n")
        .join(part("l", single, "a"), "a").join(part("r", single, "b"), "b")
        .select("a", "b", "c", "n", "l", "r", _score(F.col("n"), F.col("l"), F.col("r")).alias("score"))
    )
    cut = lambda k, l, r: F.struct(_score(F.col("n"), F.col(l), F.col(r)).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r"))
    three = (
        triple.join(part("l1", single, "a"), "a").join(part("r1", pair, "b", "c"), ["b", "c"])
        .join(part("l2", pair, "a", "b"), ["a", "b"]).join(part("r2", single, "c"), "c")
        .withColumn("cut", F.least(cut(1, "l1", "r1"), cut(2, "l2", "r2")))
        .select("a", "b", "c", "n", "cut.l", "cut.r", "cut.score")
    )
    scored = two.union(three).withColumnRenamed("n", "count")
    for key in "abc":
        text = words.select(F.col("key").alias(key), F.col("word").alias(f"word_{key}"), *(["lang"] if key == "a" else []))
        scored = scored.join(text, key, "left")
    named = scored.withColumn("phrase", F.concat_ws(" ", "word_a", "word_b", "word_c"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("count"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = all_words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(F.broadcast(totals.join(ranked.select("lang").distinct(), "lang")), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("count").alias("a"), "l", "r", "n", "score"
    )
