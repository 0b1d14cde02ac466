"""Texts of an Arrow array as character codes, so that NumPy handles all of them together."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Character codes of all ``texts``, one behind the other, and the length of each (0 for null)."""
    texts = texts.cast(pa.string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    _, places, data = texts.buffers()
    bounds = np.frombuffer(places, np.int32, len(texts) + 1, 4 * texts.offset).astype(np.int64)
    codes = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
    if not len(codes) or codes.max() < 128:
        return codes, np.diff(bounds)
    words = [text.decode("utf-8", "replace") for text in texts.cast(pa.binary()).to_pylist()]
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), np.array([len(word) for word in words], np.int64)


def from_codes(codes: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The texts that :func:`to_codes` takes apart."""
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    if not len(codes) or codes.max() < 128:
        return pa.StringArray.from_buffers(len(lengths), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(codes.astype(np.uint8)))
    text = codes.astype("<u4").tobytes().decode("utf-32-le")
    return pa.array([text[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.string())
