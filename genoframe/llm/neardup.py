"""Near-duplicate documents by weighted MinHash over TF-IDF shingles.

A text is the weighted set of its five-word shingles. Improved consistent
weighted sampling draws ``BANDS * BAND_SAMPLES`` samples from it, such that two
texts agree on a sample with a probability equal to their weighted Jaccard
similarity. Texts that agree on a whole band meet, and pairs count only after
their true similarity is worked out from the texts.

A band may be shared by very many texts. Its members are compared with one
leader, which joins most of them into groups. What is left between groups is
settled exactly: similar texts share one of their rarest shingles, and only
texts of different groups that do are compared. So the pairs of a large group
are never all formed, and no link between groups is lost.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genoframe.llm.bytetext import ALNUM, Block, blocks, map_batches, mix, owners, span_hashes
from genoframe.llm.components import connected_components
from genoframe.llm.storage import stored

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: A pair at the threshold agrees on some band with a probability of 1 - (1 - 0.8**3)**12, or 0.9998.
BANDS = 12
BAND_SAMPLES = 3
#: Counters of document frequencies. Words share a counter where their hashes fall together.
FREQUENCY_CELLS = 1 << 16
_SPREAD = 0x9E3779B97F4A7C15
#: Text of the pairs that are compared at a time.
COMPARED_BYTES = 1 << 19
#: Shingles sampled at a time, so that their draws stay in the processor's cache.
_CACHED = 1 << 15


def document_frequencies(documents: DataFrame) -> np.ndarray:
    """Weight of each word cell: the logarithm of all documents over those with a word in the cell."""

    def count(batches):
        total = np.zeros(FREQUENCY_CELLS, np.int64)
        n = 0
        for batch in batches:
            for block in blocks(batch.column("text")):
                starts, ends, before = block.words(ALNUM)
                cells = (block.hashes(starts, ends, lower=True) % np.uint64(FREQUENCY_CELLS)).astype(np.int64)
                seen = np.unique(owners(before) * FREQUENCY_CELLS + cells)
                total += np.bincount(seen % FREQUENCY_CELLS, minlength=FREQUENCY_CELLS)
            n += batch.num_rows
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(cells, -1)), pa.array(np.append(total[cells], n))], names=["cell", "n"])

    # At most FREQUENCY_CELLS + 1 rows, whatever the corpus.
    rows = documents.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    known = rows[rows.cell >= 0]
    weights = np.zeros(FREQUENCY_CELLS)
    total = int(rows.n[rows.cell < 0].sum())
    weights[known.cell] = np.log1p(total / known.n)
    weights[weights == 0] = np.log1p(max(total, 1))
    return weights.astype(np.float32)


def shingles(block: Block, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text number, hash and TF-IDF weight, in that order.

    A text of fewer than five words, but not none, is one shingle.
    """
    starts, ends, before = block.words(ALNUM)
    words = block.hashes(starts, ends, lower=True)
    sizes = np.diff(before)
    first = np.arange(len(starts))
    text = owners(before)
    last = np.minimum(first + SHINGLE_WORDS, before[1:][text]) if len(text) else first
    whole = (last - first == SHINGLE_WORDS) | (first == before[:-1][text])
    first, last, text = first[whole], last[whole], text[whole]
    assert len(first) == np.where(sizes, np.maximum(1, sizes - SHINGLE_WORDS + 1), 0).sum()
    total = np.concatenate(([0.0], np.cumsum(weights[(words % np.uint64(FREQUENCY_CELLS)).astype(np.int64)], dtype=np.float64)))
    idf = (total[last] - total[first]) / (last - first)
    hashes = span_hashes(words, first, last)
    # A shingle that repeats within its text counts once, with its number of times.
    keys = hashes ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    groups = np.flatnonzero(np.diff(keys[order], prepend=keys[order[:1]] + np.uint64(1)))
    times = np.zeros(len(keys))
    if len(keys):
        times[np.minimum.reduceat(order, groups)] = np.diff(np.append(groups, len(keys)))
    once = np.flatnonzero(times)
    return text[once], hashes[once], times[once] * np.round(idf[once], 3)


def _draws(hashes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random numbers of sample ``k`` for each shingle, from all bits of its hash.

    Two exponential draws, whose sum is the sampler's r and whose first is r times
    its beta, and the logarithm of a gamma draw. No two shingles share them, however
    long the text.
    """
    bits = mix(hashes + np.uint64((2 * k + 1) * _SPREAD % 2**64))
    one, two, three, four = (
        (half.astype(np.float32) + np.float32(0.5)) * np.float32(2**-32)
        for word in (bits, mix(bits + np.uint64(_SPREAD)))
        for half in (word >> np.uint64(32), word & np.uint64(0xFFFFFFFF))
    )
    gamma = np.maximum(-np.log(three * four), np.float32(2**-25))
    return np.maximum(-np.log(one), np.float32(2**-25)), -np.log(two), np.log(gamma)


def band_keys(block: Block, weights: np.ndarray) -> np.ndarray:
    """Key of each band of each text; 0 in all bands for a text without words."""
    text, hashes, weight = shingles(block, weights)
    out = np.zeros((block.n_texts, BANDS), np.uint64)
    if not len(text):
        return out
    spread = np.uint64(_SPREAD)
    heads = np.flatnonzero(np.diff(text, prepend=-1))
    log_weight = np.log(weight).astype(np.float32)
    number = np.arange(len(text))
    joined = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(heads), 1))
    value, step = np.empty((2, len(text)), np.float32)
    for k in range(BANDS * BAND_SAMPLES):
        for at in range(0, len(text), _CACHED):
            part = slice(at, at + _CACHED)
            first, second, log_c = _draws(hashes[part], k)
            r = first + second
            step[part] = np.floor((log_weight[part] + first) / r)
            value[part] = log_c + first - r * (step[part] + np.float32(1))
        # As integers in the same order, values leave room for the shingle's number below them.
        bits = value.view(np.int32)
        bits ^= (bits >> 31) & 0x7FFFFFFF
        least = np.minimum.reduceat((bits.astype(np.int64) << 32) | number, heads) & 0xFFFFFFFF
        sample = mix(hashes[least] + step[least].astype(np.int64).astype(np.uint64) * spread)
        band = k // BAND_SAMPLES
        joined[:, band] = mix(joined[:, band] * spread + sample)
    out[text[heads]] = joined
    return out


def weighted_jaccard(left: Block, right: Block, weights: np.ndarray) -> np.ndarray:
    """Similarity of each text of ``left`` with the one in the same place of ``right``."""
    sides = [shingles(block, weights) for block in (left, right)]
    sums = [np.bincount(text, weight, left.n_texts) for text, _, weight in sides]
    keys = [hashes ^ mix(text.astype(np.uint64) + np.uint64(1)) for text, hashes, _ in sides]
    _, a, b = np.intersect1d(*keys, return_indices=True)
    common = np.bincount(sides[0][0][a], np.minimum(sides[0][2][a], sides[1][2][b]), left.n_texts)
    return common / np.maximum(sums[0] + sums[1] - common, 1e-12)


def _compared(pairs: DataFrame, texts: DataFrame, weights: np.ndarray) -> DataFrame:
    """``pairs`` (node, leader) with the ``similarity`` of the two texts."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [np.zeros(0)]
        # About COMPARED_BYTES of text at a time, or one pair if that is longer.
        sizes = np.cumsum(sum(pa.compute.binary_length(batch.column(c)).to_numpy().astype(np.int64) for c in ("text", "leader_text")))
        cuts = np.unique(np.append(np.flatnonzero(np.diff(sizes // COMPARED_BYTES, prepend=0)), [0, batch.num_rows])).tolist()
        for low, high in itertools.pairwise(cuts):
            part = batch.slice(low, high - low)
            left, right = (next(blocks(part.column(c), 1 << 62)) for c in ("text", "leader_text"))
            found.append(weighted_jaccard(left, right, weights))
        return pa.RecordBatch.from_arrays(
            [batch.column("node"), batch.column("leader"), pa.array(np.concatenate(found))], names=["node", "leader", "similarity"]
        )

    # Pairs are small and the work on each is not, so they are dealt out by number instead of by size.
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = pairs.repartition(tasks, "node").join(texts, "node").join(texts.select(F.col("node").alias("leader"), F.col("text").alias("leader_text")), "leader")
    return map_batches(both.select("node", "leader", "text", "leader_text"), work, "node long, leader long, similarity double")


def _rare_shingles(texts: DataFrame, weights: np.ndarray, least: float) -> DataFrame:
    """Bands (band, node, root, total, after) in which any two of ``texts`` meet that are similar enough.

    With shingles in one fixed order, the first that two similar texts share has at most
    ``1 - least`` of either text's weight before it. Rare ones come first, so texts
    that differ in more than that rarely meet, however many have the rest in common.
    ``total`` is the text's weight and ``after`` what is left of it from the shingle on.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                text, hashes, weight = shingles(block, weights)
                rows = batch.select(["node", "root"]).take(pa.array(text + block.first))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(hashes.view(np.int64)), pa.array(weight)], names=["node", "root", "band", "weight"])

    found = stored(texts.select("node", "root", "text").mapInArrow(work, "node long, root long, band long, weight double"), "shingles")
    shared = found.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    total = found.groupBy("node").agg(F.sum("weight").alias("total"))
    common = found.join(shared, "band")
    alone = total.join(common.groupBy("node").agg(F.sum("weight").alias("common")), "node").where(F.col("common") >= least * F.col("total") - 1e-6)
    after = F.sum("weight").over(Window.partitionBy("node").orderBy(F.desc("size"), F.desc("band")))
    first = common.join(alone, "node").withColumn("after", after).where(F.col("after") >= least * F.col("total") - 1e-6)
    return first.select("band", "node", "root", "total", "after")


def similar_texts(documents: DataFrame, least: float = MIN_SIMILARITY) -> tuple[DataFrame, DataFrame]:
    """Distinct texts and the groups that they form.

    Returns a table of ``doc_id`` and ``node`` (the text's 64-bit hash, null for
    a text without words) for every input row, and one of ``node`` and ``root``
    for the texts that a weighted Jaccard similarity of ``least`` or more joins
    to others, directly or through a chain.
    """
    weights = document_frequencies(documents)
    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("node"))

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys = np.concatenate([band_keys(block, weights) for block in blocks(batch.column("text"))])
        empty = pa.array(~keys.any(axis=1))
        bands = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), pa.array(keys.view(np.int64).ravel()))
        node = pa.compute.if_else(empty, None, batch.column("node"))
        return pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), node, bands], names=["doc_id", "node", "bands"])

    signed = stored(map_batches(rows, sign, "doc_id long, node long, bands array<long>"), "signatures")
    members = signed.where("node IS NOT NULL").select("node", F.explode("bands").alias("band")).distinct()
    shared = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(shared, "band"), "bands")
    # Texts that share bands with many others lead: copies resemble their original more than each other.
    rank = members.groupBy("node").agg(F.sum("size").alias("rank"))
    members = stored(members.join(rank, "node").select("band", "node", "rank"), "bands")
    texts = stored(rows.join(rank.select("node"), "node", "left_semi").select("node", "text").dropDuplicates(["node"]), "candidates")

    linked = F.col("similarity") >= least
    leader = F.max(F.struct("rank", "node"))["node"].alias("leader")
    led = members.join(members.groupBy("band").agg(leader), "band").where("node <> leader").select("node", "leader").distinct()
    links = stored(_compared(led, texts, weights), "links").where(linked).select(F.col("node").alias("a"), F.col("leader").alias("b"))
    roots = connected_components(links)

    # Two texts of a band that are in different groups by now may still be similar.
    grouped = members.join(roots, "node", "left").select("band", "node", F.coalesce("root", "node").alias("root"))
    open_bands = grouped.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n")).where("low < high AND n > 2")
    left = stored(grouped.join(open_bands, "band", "left_semi").select("node", "root").distinct(), "bands")
    keyed = stored(_rare_shingles(texts.join(left, "node"), weights, least), "bands")
    # One leader a band again, so that most of these texts are in one group before groups are compared.
    first = keyed.groupBy("band").agg(F.max(F.struct("after", "node", "root")).alias("l")).select("band", "l.node", "l.root")
    led = keyed.join(first.toDF("band", "leader", "leader_root"), "band").where("root <> leader_root").select("node", "leader").distinct()
    links = stored(_compared(led, texts, weights), "links").where(linked).select("node", "leader")
    roots = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(links))
    keyed = keyed.withColumnRenamed("root", "own").join(roots, "node", "left").withColumn("root", F.coalesce("root", "own")).drop("own")
    sizes = keyed.groupBy("band", "root").agg(F.count("*").alias("n"))
    main = sizes.groupBy("band").agg(F.max(F.struct("n", "root"))["root"].alias("main"), F.count("*").alias("groups")).where("groups > 1")
    # Members of a band's largest group are never compared with each other.
    small = keyed.join(main, "band").where("root <> main").selectExpr(
        "band", "main", "node AS leader", "root AS leader_root", "total AS leader_total", "after AS leader_after"
    )
    # From the first shingle that two texts share, both must have as much left as similar texts have in common.
    enough = F.least("after", "leader_after") >= least / (1 + least) * (F.col("total") + F.col("leader_total")) - 1e-6
    across = keyed.join(small, "band").where("(root = main OR root < leader_root) AND root <> leader_root").where(enough)
    rest = stored(_compared(across.select("node", "leader").distinct(), texts, weights), "links").where(linked)
    if not rest.isEmpty():
        roots = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(rest.select("node", "leader")))
    return signed.select("doc_id", "node"), roots


def duplicate_classes(documents: DataFrame, least: float = MIN_SIMILARITY) -> DataFrame:
    """Class of near-duplicates of each document: one row per input row with ``doc_id`` and ``class_id``.

    ``class_id`` is the smallest doc_id of the class. Two documents are in one
    class if a chain of similar texts joins them. Texts without words, null
    among them, resemble nothing: each is a class of its own. Words are compared
    without punctuation, with A-Z as a-z.
    """
    rows, roots = similar_texts(documents, least)
    placed = rows.join(roots, "node", "left").select("doc_id", "node", F.coalesce("root", "node").alias("root"))
    classes = placed.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return placed.join(classes, "root", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def keep_one_of_each(documents: DataFrame, least: float = MIN_SIMILARITY) -> DataFrame:
    """One document of each class, the one with the smallest doc_id, with all its columns.

    Of rows that repeat a doc_id and its text one stays. Rows without doc_id
    count as larger than all others.
    """
    rows, roots = similar_texts(documents, least)
    placed = rows.join(roots, "node", "left").where("node IS NOT NULL")
    first = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "node")
    kept = placed.groupBy(F.coalesce("root", "node").alias("root")).agg(F.min(first).alias("first")).select(F.col("first.node").alias("__kept_node"), F.col("first.doc_id").alias("__kept_id"))
    keyed = documents.withColumn("__node", F.xxhash64("text"))
    chosen = keyed.join(kept, (F.col("__node") == F.col("__kept_node")) & F.col("doc_id").eqNullSafe(F.col("__kept_id")), "left_semi")
    single = chosen.dropDuplicates(["__node", "doc_id"])
    wordless = documents.where(F.coalesce(~F.col("text").rlike(r"[0-9A-Za-z\x{80}-\x{10FFFF}]"), F.lit(True)))
    return single.select(documents.columns).union(wordless)
