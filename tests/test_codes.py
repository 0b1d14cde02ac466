"""K-mers and qualities that are worked out for a whole batch, against their plain definitions."""

from __future__ import annotations

import pyarrow as pa

from genoframe.functions.alignment import max_quality_code, quality_sum_at_least
from genoframe.functions.codes import from_codes, to_codes


def test_codes_give_the_texts_back():
    for texts in (["ab", None, "", "c"], ["é漢", "x"], []):
        array = pa.array(["skipped", *texts], pa.string())[1:]
        codes, lengths = to_codes(array)
        assert from_codes(codes, lengths).to_pylist() == [text or "" for text in texts]


def test_quality_sums(spark):
    rows = spark.createDataFrame([("!05I",), ("",), (None,), ("é",)], "qual string")
    found = rows.select(quality_sum_at_least("qual", 15), max_quality_code("qual")).collect()
    assert [tuple(r) for r in found] == [(15 + 20 + 40, 40), (0, None), (0, None), (ord("é") - 33,) * 2]
