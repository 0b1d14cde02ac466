"""Column expressions over SAM-style alignment fields.

Nearly everything here is a plain ``Column`` built from Spark built-ins, so it
stays inside whole-stage code generation where Spark allows it. Only sums over
quality strings go through Arrow, as array functions take far longer for each base.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from genoframe.functions.codes import to_codes

# SAM flag bits, as defined by the SAM format specification.
PAIRED = 1
PROPER_PAIR = 2
UNMAPPED = 4
MATE_UNMAPPED = 8
REVERSE = 16
MATE_REVERSE = 32
FIRST_OF_PAIR = 64
SECOND_OF_PAIR = 128
SECONDARY = 256
QC_FAIL = 512
DUPLICATE = 1024
SUPPLEMENTARY = 2048

# CIGAR operations that consume reference bases.
REFERENCE_OPS = "MDN=X"
# CIGAR operations that consume read bases.
READ_OPS = "MIS=X"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_flag(flag: str | Column, bit: int) -> Column:
    """True when ``bit`` is set in the SAM flag."""
    return _col(flag).bitwiseAND(F.lit(bit)) != 0


def lacks_flag(flag: str | Column, bit: int) -> Column:
    """True when ``bit`` is clear in the SAM flag."""
    return _col(flag).bitwiseAND(F.lit(bit)) == 0


def is_primary(flag: str | Column = "flag") -> Column:
    """Neither secondary nor supplementary."""
    return _col(flag).bitwiseAND(F.lit(SECONDARY | SUPPLEMENTARY)) == 0


def is_primary_mapped(flag: str | Column = "flag") -> Column:
    """Mapped, and neither secondary nor supplementary."""
    return _col(flag).bitwiseAND(F.lit(UNMAPPED | SECONDARY | SUPPLEMENTARY)) == 0


def op_lengths_sum(cigar: str | Column, ops: str) -> Column:
    """Sum of the lengths of the CIGAR operations listed in ``ops``.

    Null when the CIGAR is null; 0 when no such operation occurs.
    """
    pattern = f"(\\d+)[{ops}]"
    lengths = F.regexp_extract_all(_col(cigar), F.lit(pattern), 1)
    return F.aggregate(lengths, F.lit(0).cast("long"), lambda acc, x: acc + x.cast("long"))


def reference_span(cigar: str | Column = "cigar") -> Column:
    """Reference bases covered by an alignment: lengths of M, D, N, = and X."""
    return op_lengths_sum(cigar, REFERENCE_OPS)


def alignment_end(start: str | Column = "start", cigar: str | Column = "cigar") -> Column:
    """1-based closed end on the reference: ``start - 1 + reference span``."""
    return _col(start) - 1 + reference_span(cigar)


def leading_clip(cigar: str | Column = "cigar") -> Column:
    """Total length of the S and H operations before the first other operation.

    A missing CIGAR has no clips, so it gives 0.
    """
    lead = F.regexp_extract(_col(cigar), r"^((?:\d+[SH])*)", 1)
    return F.coalesce(op_lengths_sum(lead, "SH"), F.lit(0).cast("long"))


def trailing_clip(cigar: str | Column = "cigar") -> Column:
    """Total length of the S and H operations after the last other operation (0 without a CIGAR)."""
    tail = F.regexp_extract(_col(cigar), r"((?:\d+[SH])*)$", 1)
    return F.coalesce(op_lengths_sum(tail, "SH"), F.lit(0).cast("long"))


def cigar_ops(cigar: str | Column = "cigar") -> Column:
    """The CIGAR as ``array<struct<len:int, op:string>>`` in written order."""
    c = _col(cigar)
    lens = F.regexp_extract_all(c, F.lit(r"(\d+)[MIDNSHP=X]"), 1)
    ops = F.regexp_extract_all(c, F.lit(r"\d+([MIDNSHP=X])"), 1)
    return F.transform(
        F.arrays_zip(lens.alias("len"), ops.alias("op")),
        lambda z: F.struct(z["len"].cast("int").alias("len"), z["op"].alias("op")),
    )


def unclipped_five_prime(
    flag: str | Column = "flag", start: str | Column = "start", cigar: str | Column = "cigar"
) -> Column:
    """The 5' position the read would have without clipping.

    Forward reads: start minus the leading S and H lengths. Reverse reads: the
    alignment end plus the trailing S and H lengths.
    """
    return F.when(
        has_flag(flag, REVERSE), alignment_end(start, cigar) + trailing_clip(cigar)
    ).otherwise(_col(start) - leading_clip(cigar))


def max_quality_code(qual: str | Column = "qual") -> Column:
    """Highest character code in a quality string, minus 33; null for null or empty."""
    return F.ascii(F.array_max(F.split(F.nullif(_col(qual), F.lit("")), ""))) - 33


def quality_sum_at_least(qual: str | Column, min_qual: int) -> Column:
    """Sum of the Phred+33 values that are at least ``min_qual``; 0 for null."""

    def total(texts: pa.Array) -> pa.Array:
        codes, lengths = to_codes(texts)
        values = codes.astype(np.int64) - 33
        sums = np.concatenate(([0], np.cumsum(np.where(values >= min_qual, values, 0))))
        ends = np.cumsum(lengths)
        return pa.array(sums[ends] - sums[ends - lengths], pa.int64())

    return F.arrow_udf(total, "long")(_col(qual))
