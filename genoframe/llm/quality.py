"""Line-first cleaning of documents, and counts that describe a text.

Each line is judged on its own: lines that look like navigation, boilerplate or
symbol noise fail and leave the text. A document is rejected when too small a
share of its words survives.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from genoframe.llm.bytetext import SPACED, Block, blocks, covered, map_batches, mix, owners, per_text, span_hashes

#: Characters that mark markup, tables or noise rather than prose.
SYMBOLS = b"#*$%&|<>"
#: Phrases of licence, cookie and script notices. A line that consists of them to a fair share is boilerplate.
BOILERPLATE = (
    "all rights reserved", "apache license", "cookie policy", "enable javascript", "lorem ipsum",
    "privacy policy", "terms of service", "terms of use", "use cookies",
)
#: A line fails when more than this share of its words holds a symbol (navigation bars, tables, noise).
MAX_SYMBOL_WORDS = 0.3
#: A line of several words fails when more than this share of them ends in an exclamation or question mark.
MAX_SHOUTED_WORDS = 0.5
#: A line fails when at least this share of its words belongs to boilerplate phrases.
MIN_PHRASE_WORDS = 0.1
#: So many lines in a row, each of few words and bytes and without end punctuation, are a menu.
MENU_LINES = 3
MENU_WORDS = 3
MENU_BYTES = 40
#: A document is rejected when less than this share of its words survives the line rules.
MIN_KEPT_WORDS = 0.5
#: Limits of the document-level base rules.
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5

_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))
_SHOUT = np.isin(np.arange(256), np.frombuffer(b"!?", np.uint8))
#: The last character of a line that ends like a menu entry: a letter or digit of any script.
_ENTRY_END = re.compile(r"\w\s*\Z")
_PHRASES = re.compile("|".join(map(re.escape, BOILERPLATE)).encode())

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, n_lines long, n_failed_lines long, n_clean_words long, kept boolean, clean_text string"
)


def _repeated(keys: np.ndarray) -> np.ndarray:
    """True for every key that occurs more than once."""
    order = np.argsort(keys)
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    flags = np.zeros(len(keys), bool)
    flags[order[1:][same]] = True
    flags[order[:-1][same]] = True
    return flags


def _menus(block: Block, line_docs, line_starts, line_ends, n_words) -> np.ndarray:
    """Which lines stand in a menu. Empty lines between its entries don't end it."""
    full = np.flatnonzero(n_words > 0)
    short = (n_words[full] <= MENU_WORDS) & (line_ends[full] - line_starts[full] <= MENU_BYTES)
    for i in np.flatnonzero(short).tolist():
        line = block.data[line_starts[full[i]] : line_ends[full[i]]].tobytes().decode("utf-8", "replace")
        short[i] = _ENTRY_END.search(line) is not None
    # A run ends where a line is no entry or another text begins.
    run = np.cumsum(~short | (np.diff(line_docs[full], prepend=-1) != 0))
    sizes = np.bincount(run[short], minlength=len(full) + 1)
    menu = np.zeros(len(n_words), bool)
    menu[full[short & (sizes[run] >= MENU_LINES)]] = True
    return menu


def _failed_lines(block: Block, line_starts, line_ends, words_before, word_has_symbol, word_shouts) -> np.ndarray:
    """Which lines break a rule for navigation, noise, shouting or boilerplate."""
    n = np.diff(words_before)
    some = np.maximum(n, 1)
    symbols = per_text(word_has_symbol, words_before)
    shouts = per_text(word_shouts, words_before)
    failed = (n > 0) & ((symbols > MAX_SYMBOL_WORDS * some) | ((n >= 3) & (shouts > MAX_SHOUTED_WORDS * some)))
    lowered = block.data.tobytes().lower()
    phrase_words = np.zeros(len(n), np.int64)
    for match in _PHRASES.finditer(lowered):
        line = np.searchsorted(line_starts, match.start(), "right") - 1
        if match.end() <= line_ends[line]:
            phrase_words[line] += match[0].count(b" ") + 1
    return failed | ((phrase_words > 0) & (phrase_words >= MIN_PHRASE_WORDS * n))


def _measure(block: Block, with_text: bool) -> dict[str, np.ndarray | list]:
    data, bounds = block.data, block.bounds
    starts, ends, before = block.words(SPACED)
    doc_of_word = owners(before)
    n_words = np.diff(before)
    total = lambda flags: np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    in_word = SPACED[data] & ((data & 0xC0) != 0x80)
    chars = total(in_word)
    symbols = total(_SYMBOL[data])

    hashes = block.hashes(starts, ends)
    windows = np.arange(max(0, len(starts) - 2))
    windows = windows[doc_of_word[windows] == doc_of_word[windows + 2]]
    salt = mix(doc_of_word.astype(np.uint64) + np.uint64(1))
    keys = span_hashes(hashes, windows, windows + 3) ^ salt[windows]
    twice = windows[_repeated(keys)]
    repeated = covered(len(starts), twice, twice + 3)

    # Every text is at least one line; a line feed ends one line and begins the next.
    feeds = np.flatnonzero(data == 0x0A)
    line_starts = np.concatenate((bounds[:-1], feeds + 1))
    line_docs = np.concatenate((np.arange(block.n_texts), np.searchsorted(bounds, feeds, "right") - 1))
    order = np.lexsort((line_starts, line_docs))
    line_starts, line_docs = line_starts[order], line_docs[order]
    line_ends = np.empty_like(line_starts)
    line_ends[:-1] = line_starts[1:] - (line_docs[1:] == line_docs[:-1])
    line_ends[-1:] = len(data)
    line_words = np.concatenate((np.searchsorted(starts, line_starts), [len(starts)]))
    full = np.flatnonzero(np.diff(line_words) > 0)
    keys = block.hashes(line_starts[full], line_ends[full]) ^ mix(line_docs[full].astype(np.uint64) + np.uint64(1))
    firsts = np.zeros(len(full), bool)
    firsts[np.unique(keys, return_index=True)[1]] = True
    dup_lines = np.bincount(line_docs[full][~firsts], minlength=block.n_texts)

    shouted = _SHOUT[data[ends - 1]] if len(ends) else np.zeros(0, bool)
    failed = _failed_lines(block, line_starts, line_ends, line_words, symbols[ends] > symbols[starts], shouted)
    line_sizes = np.diff(line_words)
    failed |= _menus(block, line_docs, line_starts, line_ends, line_sizes)
    clean = np.bincount(line_docs, np.where(failed, 0, line_sizes), block.n_texts).astype(np.int64)
    n_repeat = per_text(repeated, before)
    base_failed = (n_words < MIN_WORDS) | (n_repeat > MAX_REPEATED_SHARE * n_words)
    out = {
        "n_words": n_words, "word_chars": chars[bounds[1:]] - chars[bounds[:-1]],
        "n_symbols": symbols[bounds[1:]] - symbols[bounds[:-1]], "n_dup_lines": dup_lines,
        "n_repeat_words": n_repeat, "base_failed": base_failed,
        "n_lines": np.bincount(line_docs[full], minlength=block.n_texts),
        "n_failed_lines": np.bincount(line_docs[failed], minlength=block.n_texts),
        "n_clean_words": clean, "kept": ~base_failed & (clean >= MIN_KEPT_WORDS * n_words),
    }
    if with_text:
        lines = [[] for _ in range(block.n_texts)]
        for doc, start, end, bad in zip(line_docs, line_starts, line_ends, failed, strict=True):
            if not bad:
                lines[doc].append(data[start:end].tobytes())
        out["clean_text"] = [b"\n".join(x).decode("utf-8", "replace") for x in lines]
    return out


def clean_lines(documents: DataFrame, with_text: bool = True) -> DataFrame:
    """Measure each document, drop its failing lines and decide whether it is kept.

    Returns one row per input row: ``doc_id``, counts of the original text
    (``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``), ``base_failed``, line counts, ``kept`` and
    ``clean_text``, the lines that passed (left out if ``with_text`` is false).
    A null or empty text has no words, so it fails the base rules. Repeated
    rows are judged each on its own; further columns are ignored.
    """
    fields = [f.split() for f in SCHEMA.split(", ") if with_text or not f.startswith("clean_text")]
    names = [name for name, _ in fields]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = [_measure(block, with_text) for block in blocks(batch.column("text"))]
        columns = {"doc_id": batch.column("doc_id").cast(pa.int64())}
        for name in names[1:]:
            values = [part[name] for part in parts]
            if name == "clean_text":
                columns[name] = pa.array([text for part in values for text in part], pa.string())
            else:
                columns[name] = pa.array(np.concatenate(values))
        return pa.RecordBatch.from_pydict(columns)

    return map_batches(documents.select("doc_id", "text"), work, ", ".join(" ".join(f) for f in fields))
