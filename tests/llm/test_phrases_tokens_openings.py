"""Phrases, token ids and shared openings against brute-force versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from genoframe.llm.bytepairs import decode_texts, encode_texts, merge_pairs, vocabulary
from genoframe.llm.packing import SPLIT_PATTERN, tokenizer_file
from genoframe.llm.phrases import FILTER_BITS, _sent, collocations, count_words, frequent_keys, key_filter
from genoframe.llm.prefixes import NOBODY, prefix_tree

# ---------------------------------------------------------------- phrases

DOCUMENTS = "doc_id long, text string, lang string, n long, a string"


def _phrases(rows, least, top):
    """Every phrase counted in a dictionary."""
    found, total = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                found.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    frequent = {key: n for key, n in found.items() if len(key) > 2 and n >= least}
    around = defaultdict(int)
    for (lang, *words), n in frequent.items():
        if len(words) == 3:
            for pair in (words[:2], words[1:]):
                around[lang, *pair] = max(around[lang, *pair], n)
    by_lang = defaultdict(list)
    for key, n in frequent.items():
        if 100 * around[key] < 50 * n:
            lang = key[0]
            parts = [(found[key[:i]], found[(lang, *key[i:])]) for i in range(2, len(key))]
            score, _, left, right = min((10**6 * n * n // (a * b), i, a, b) for i, (a, b) in enumerate(parts))
            phrase = " ".join(key[1:])
            by_lang[lang].append((-score, -n, phrase.encode(), phrase, left, right))
    return sorted(
        (lang, rank, phrase, -n, left, right, total[lang], -score)
        for lang, items in by_lang.items()
        for rank, (score, n, _, phrase, left, right) in enumerate(sorted(items)[:top], 1)
    )


@pytest.fixture(scope="module")
def prose(spark):
    rng = random.Random(5)
    words = "New york city é state of the art, . ; : ! \n the the a\tb of\x0bof Ünï 漢字".split(" ")
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 60))) for _ in range(60)]
    texts += ["x " * 3000, None, "", "...", texts[0], texts[0]]
    rows = [(i % 50, text, rng.choice(["en", "de", None, "und"]), 1, "a column whose name clashes") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3).cache()


@pytest.mark.parametrize("trie_phrases", [1 << 20, 40])
def test_phrases(prose, trie_phrases):
    rows = [tuple(r) for r in prose.select("text", "lang").collect()]
    found = sorted(tuple(r) for r in collocations(prose, least=5, top=30, trie_phrases=trie_phrases).collect())
    assert found == _phrases(rows, 5, 30)


def test_more_tries_take_no_more_passes_over_the_texts(spark, prose):
    def rows_read(trie_phrases):
        read = spark.sparkContext.accumulator(0)

        def watched(batches):
            for batch in batches:
                read.add(batch.num_rows)
                yield batch

        texts = prose.select("text", "lang").mapInArrow(watched, "text string, lang string")
        collocations(texts, least=5, top=30, trie_phrases=trie_phrases).collect()
        return read.value

    assert rows_read(40) == rows_read(1 << 20)


@pytest.mark.parametrize("size", [2, 3])
def test_rare_phrases_travel_as_part_of_a_hash(spark, size):
    """Rare phrases are by far the most, so their word keys may not be shuffled to find the frequent ones."""
    texts = spark.createDataFrame([("a b c. a b c d", "en"), ("a b, c a", "en")], "text string, lang string")
    found = key_filter(count_words(texts))
    for n in range(2, size + 1):
        keys = frequent_keys(texts, n, found, 2)
        found = key_filter(keys)
    assert "hashpartitioning(lead" in keys._jdf.queryExecution().executedPlan().toString()
    # "a b", "b c" and "a b c" occur twice or more.
    assert keys.count() == {2: 2, 3: 1}[size]


def test_places_of_long_texts_take_no_more_memory():
    everything = np.full(1 << (FILTER_BITS - 6), ~np.uint64(0))

    def peak(n_texts):
        batch = pa.RecordBatch.from_pydict({"text": ["a b c d e f g h " * (1 << 16)] * n_texts, "lang": ["en"] * n_texts})
        tracemalloc.start()
        places = sum(sum(part["n"].flatten().to_pylist()) for part in _sent(batch, everything, everything, 3))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert places == n_texts * (2 * 8 * (1 << 16) - 3)
        return most

    assert peak(12) < 1.2 * peak(3)


def test_no_texts_have_no_phrases(prose):
    assert collocations(prose.where("false")).count() == 0


# ---------------------------------------------------------------- token ids

PARTS = ["'", "s", "t", "re", "ve", "ll", "d", " ", "  ", "\n", "\t", " ", "　", "a", "é", "漢", "1", "٣", ".", "!", "😀", "S", "́", "\x1c", "\x85"]


def test_token_ids_match_the_public_library_and_decode_to_the_text(spark):
    ranks = tokenizer_file(name="byte_bpe_multi_50k.tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary(ranks).ranks, special_tokens={})
    rng = random.Random(9)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    texts += [None, "", "<|endoftext|>", "ab" * 20000, " " * 5000, "'" * 999, "word " * 50000, texts[1], texts[1]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS ids").repartition(3)
    found = {r["doc_id"]: r for r in decode_texts(encode_texts(rows, ranks), ranks).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = plain.encode_ordinary(text or "")
        assert found[i]["ids"] == ids
        assert bytes(found[i]["decoded"]) == (text or "").encode()
        assert found[i]["ends"][-1:] == ([len(text.encode())] if text else [])


def test_long_pieces_merge_like_short_ones():
    words = vocabulary(tokenizer_file(name="byte_bpe_multi_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=words.ranks, special_tokens={})
    rng = random.Random(2)
    for _ in range(300):
        piece = "".join(rng.choice("abcdeilnorst") for _ in range(rng.randint(1, 90)))
        assert merge_pairs(piece.encode(), words.ranks) == plain.encode_ordinary(piece)


def test_no_texts_have_no_tokens(spark):
    ranks = tokenizer_file(name="byte_bpe_multi_50k.tiktoken")
    none = spark.createDataFrame([], "doc_id long, text string")
    assert decode_texts(encode_texts(none, ranks), ranks).count() == 0


# ---------------------------------------------------------------- shared openings

TURNS = "conv_id long, turn int, role string, text string, path string, n long"


def _openings(rows, more=()):
    """Every opening of every chat listed in a dictionary."""
    chats = defaultdict(list) | {c: [] for c in more}
    for chat, turn, role, text, *_ in rows:
        chats[chat].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for chat, turns in chats.items():
        path = [turn[2:] for turn in sorted(turns)]
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append((chat, len(path)))
    below = defaultdict(list)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        if node:
            below[node[:-1]].append(node)
        leaves[node] = sum(leaves[c] for c in below[node]) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = sum(saved[c] for c in below[node]) + (len(members[node]) - 1) * words
    out = []
    for node, inside in members.items():
        ends = ",".join(str(chat) for chat, size in sorted(inside) if size == len(node))
        parent = min(members[node[:-1]])[0] if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.append((min(inside)[0], len(node), parent, len(inside), len(below[node]), leaves[node], saved[node], digest))
    return sorted(out, key=str)


@pytest.mark.parametrize("shard_turns", [1 << 19, 60, 7])
def test_openings(spark, shard_turns):
    # Made-up chats: few different turns, so that many openings are shared; copies, nulls and one long chat.
    rng = random.Random(4)
    rows = []
    for chat in range(120):
        for turn in range(rng.randint(1, 6)):
            rows.append((chat * 3, turn or None, rng.choice(["user", "bot", None]), rng.choice(["hello", "two words", "", None]), "clash", 1))
    rows += [(c, t, "user", "the same", "clash", 1) for c in range(1000, 1060) for t in range(3)]
    rows += [(5000, t, "user", f"turn {t}", "clash", 1) for t in range(400)]
    turns = spark.createDataFrame(rows, TURNS).repartition(4)
    found = prefix_tree(turns, shard_turns=shard_turns).collect()
    assert sorted((tuple(r) for r in found), key=str) == _openings(rows)


def test_chats_without_turns_end_at_the_root(spark):
    rows = [(4, 1, "user", "a b", "", 1), (7, 1, "user", "a b", "", 1)]
    chats = spark.createDataFrame([(4,), (2,), (9,), (9,)], "conv_id long").union(spark.createDataFrame([(7,)], "conv_id long"))
    found = prefix_tree(spark.createDataFrame(rows, TURNS), chats).collect()
    assert sorted((tuple(r) for r in found), key=str) == _openings(rows, more=[4, 2, 9, 7])
    (root,) = prefix_tree(spark.createDataFrame([], TURNS)).collect()
    assert tuple(root) == (None, 0, None, 0, 0, 1, 0, NOBODY)
