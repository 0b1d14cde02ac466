"""Readers for text files: FASTQ, SAM, FASTA with its dictionary, BED and VCF.

Files may be plain or gzipped. Spark cuts a plain file into splits that are read
apart, and a gzipped one is a single split. Where a line's meaning depends on the
lines before it (a FASTQ record has four lines, a FASTA line continues its record),
a first pass takes a small summary of every split. Running totals over the
summaries tell each split what comes before it, and the second pass works on all
splits at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genoframe.functions.variants import key_map
from genoframe.session import run_dir
from genoframe.sources.records import Parsed, read_bed, read_fastq, read_sam, read_vcf

TILE = 1024
LINES_PER_READ = 4
SPLIT = ["file", "block"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of all files below ``path`` as ``value``, with their ``file`` name and the ``block`` (split) that they are in."""
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return lines.select(
        F.rtrim("value", F.lit("\r")).alias("value"),
        # Names come percent-encoded, with every plus sign as it is.
        F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))).alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
    )


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and reread it, so that its source is scanned once and its size is known."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch where the split changes."""
    file, block = pc.rank(batch.column("file"), tiebreaker="dense").to_numpy(), batch.column("block").to_numpy()
    edges = np.flatnonzero((np.diff(file) != 0) | (np.diff(block) != 0)) + 1
    for low, high in zip([0, *edges], [*edges, batch.num_rows], strict=True):
        yield batch.slice(low, high - low)


# ---------------------------------------------------------------- FASTQ


def _frame_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of each split to records: ``file``, ``rec_no``, ``first`` (0 for a whole record) and ``lines``."""
    split, number, left = None, 0, pa.array([], pa.string())

    def records(file: str, number: int, lines: pa.Array, size: int) -> pa.RecordBatch:
        n = len(lines) // size
        places = number + size * np.arange(n)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([file] * n, pa.string()), pa.array(places // LINES_PER_READ), pa.array((places % LINES_PER_READ).astype(np.int32)),
                pa.ListArray.from_arrays(np.arange(0, size * n + 1, size, dtype=np.int32), lines),
            ],
            names=["file", "rec_no", "first", "lines"],
        )

    for batch in batches:
        for run in _runs(batch) if batch.num_rows else ():
            here = (run.column("file")[0].as_py(), run.column("block")[0].as_py())
            if here != split:
                if len(left):  # the last record goes on in the next split
                    yield records(split[0], number, left, 1)
                split, number, left = here, run.column("before")[0].as_py(), pa.array([], pa.string())
            lines = pa.concat_arrays([left, run.column("value").cast(pa.string())])
            head = min(-number % LINES_PER_READ, len(lines))
            if head:  # the end of a record that began in the split before
                yield records(here[0], number, lines.slice(0, head), 1)
            whole = (len(lines) - head) // LINES_PER_READ * LINES_PER_READ
            if whole:
                yield records(here[0], number + head, lines.slice(head, whole), LINES_PER_READ)
            number, left = number + head + whole, lines.slice(head + whole)
    if len(left):
        yield records(split[0], number, left, 1)


def load_fastq(spark: SparkSession, path: str, raw_names: bool = False) -> Parsed:
    """Reads of all FASTQ files below ``path``, one record per four lines.

    ``chunk`` is the file's name and ``rec_no`` the record's place in it, from 0.
    Otherwise as :func:`genoframe.sources.records.read_fastq`. Records are told apart by
    counting lines alone, so qualities may begin with ``@`` or ``+``. A record also goes to
    quarantine if its first line lacks ``@``, its third lacks ``+``, or lines are missing at
    the end of a file. ``raw_names`` adds the whole header line as ``name``.
    """
    lines = read_lines(spark, path)
    splits = lines.groupBy(*SPLIT).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One short row a split: some 50 MB for 100 TB. A broadcast join leaves the lines in order.
    before = _stored(splits.select(*SPLIT, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "splits")
    framed = lines.join(F.broadcast(before), SPLIT).select("value", *SPLIT, "before").mapInArrow(
        _frame_records, "file string, rec_no long, first int, lines array<string>"
    )
    stored = _stored(framed, "fastq")
    # Only records that span two splits, a few lines for each, are put together by a shuffle.
    parts = stored.where(F.size("lines") < LINES_PER_READ).groupBy("file", "rec_no").agg(F.array_sort(F.collect_list(F.struct("first", "lines"))).alias("p"))
    joined = parts.select("file", "rec_no", F.flatten(F.col("p.lines")).alias("lines"))
    whole = stored.where(F.size("lines") == LINES_PER_READ).select("file", "rec_no", "lines")

    line = lambda i: F.get("lines", F.lit(i))
    records = whole.union(joined).where(F.array_join("lines", "") != "").select(
        F.col("file").alias("chunk"), "rec_no", F.substr(line(0), F.lit(2)).alias("name"), line(1).alias("seq"), line(3).alias("qual"),
        (line(0).startswith("@") & line(2).startswith("+") & line(3).isNotNull()).alias("framed"),
    )
    framed_well = F.coalesce("framed", F.lit(False))
    keep = ["name"] if raw_names else []
    parsed = read_fastq(records.where(framed_well), keep)
    broken = read_fastq(records.where(~framed_well), keep)
    bad = broken.rows.unionByName(broken.quarantine.drop("reason")).withColumn("reason", F.lit("not the four lines of a record"))
    return Parsed(parsed.rows, parsed.quarantine.unionByName(bad))


# ---------------------------------------------------------------- tab-separated files


def _field(i: int, missing: str) -> Column:
    """The ``i``-th tab-separated field; null if it is absent, empty or ``missing``."""
    text = F.get("fields", F.lit(i))
    return F.when(~text.isin("", missing), text)


def _sequence_lines(header: DataFrame) -> DataFrame:
    """``@SQ`` lines as ``file``, ``contig_idx`` (place among them), ``contig``, ``length`` and ``m5``."""
    ordered = header.where(F.col("value").startswith("@SQ\t")).withColumn("line", F.monotonically_increasing_id())
    tags = key_map(F.col("value"), "\t", ":", keep_bare=False)
    # Lines of a split keep their order, and splits are ordered by where they begin.
    place = F.row_number().over(Window.partitionBy("file").orderBy("block", "line")) - 1
    return ordered.select(
        "file", place.alias("contig_idx"), tags["SN"].alias("contig"),
        tags["LN"].try_cast("long").alias("length"), tags["M5"].alias("m5"),
    )


def load_sam(spark: SparkSession, path: str) -> Parsed:
    """Alignment lines of all SAM files below ``path``, with the contig index of their own file's header.

    ``chunk`` is the file's name without ``.sam`` or ``.sam.gz``. ``*`` and positions of 0
    become null; otherwise as :func:`genoframe.sources.records.read_sam`. Lines with fewer
    than eleven fields, or with text in place of a number, go to quarantine.
    """
    lines = read_lines(spark, path)
    # Stored, so that the planner knows that it is small beside the reads.
    contigs = _stored(_sequence_lines(lines).select("file", "contig", "contig_idx").dropDuplicates(["file", "contig"]), "headers")
    fields = lines.where(~F.col("value").rlike(r"^@[A-Z][A-Z](\t|$)") & (F.col("value") != "")).withColumn("fields", F.split("value", "\t"))
    number = lambda i, kind: F.get("fields", F.lit(i)).try_cast(kind)
    place = lambda i: F.nullif(number(i, "long"), F.lit(0))
    typed = fields.select(
        "value", "file", F.regexp_replace("file", r"\.sam(\.gz)?$", "").alias("chunk"),
        _field(0, "*").alias("qname"), number(1, "int").alias("flag"), _field(2, "*").alias("contig"), place(3).alias("start"),
        number(4, "int").alias("mapq"), _field(5, "*").alias("cigar"), _field(6, "*").alias("mate_contig"), place(7).alias("mate_start"),
        number(8, "long").alias("tlen"), _field(9, "*").alias("seq"), _field(10, "*").alias("qual"),
        F.array_join(F.slice("fields", 12, F.greatest(F.size("fields") - 11, F.lit(0))), "\t").alias("tags"),
        ((F.size("fields") >= 11) & number(3, "long").isNotNull() & number(7, "long").isNotNull()).alias("placed"),
    )
    valid = F.col("placed") & F.col("flag").isNotNull() & F.col("mapq").isNotNull() & F.col("tlen").isNotNull()
    quarantine = typed.where(~valid).select("chunk", F.col("value").alias("line"), F.lit("not an alignment line").alias("reason"))
    good = typed.where(valid).join(contigs, ["file", "contig"], "left")
    rows = read_sam(good, keep=["contig_idx"])
    return Parsed(rows, quarantine)


def load_bed(spark: SparkSession, path: str) -> Parsed:
    """Intervals of all BED files below ``path``, 1-based and closed.

    Blank lines, comments and ``browser`` or ``track`` lines give no row. Lines without
    whole-number positions, or with an end that isn't behind the start, go to quarantine.
    """
    data = read_lines(spark, path).where(~F.col("value").rlike(r"^(\s*$|#|browser(\s|$)|track(\s|$))"))
    position = lambda i: F.when(F.get("fields", F.lit(i)).rlike("^-?[0-9]+$"), F.get("fields", F.lit(i)).try_cast("long"))
    rows = data.withColumn("fields", F.split("value", "\t")).select(
        F.get("fields", F.lit(0)).alias("contig"), position(1).alias("start"), position(2).alias("end"), _field(3, "").alias("name"), F.col("value").alias("line")
    )
    return read_bed(rows)


def load_vcf(spark: SparkSession, path: str) -> Parsed:
    """Calls of all VCF files below ``path``, typed as by :func:`genoframe.sources.records.read_vcf`.

    ``.`` becomes null. Lines that start with ``#`` and blank ones give no row. Lines
    without a position, a reference allele or eight fields go to quarantine.
    """
    data = read_lines(spark, path).where(~F.col("value").rlike(r"^(\s*$|#)")).withColumn("fields", F.split("value", "\t"))
    names = ["contig", "pos", "id", "ref", "alt", "qual", "filter", "info", "format", "sample"]
    typed = data.select("value", *[_field(i, ".").alias(name) for i, name in enumerate(names)], F.size("fields").alias("n_fields"))
    calls = typed.withColumns({"pos": F.col("pos").try_cast("long"), "qual": F.col("qual").try_cast("double")})
    valid = (F.col("n_fields") >= 8) & F.col("pos").isNotNull() & F.col("contig").isNotNull() & F.col("ref").isNotNull()
    return Parsed(read_vcf(calls.where(valid)), calls.where(~valid).select(F.col("value").alias("line"), F.lit("not a call").alias("reason")))


# ---------------------------------------------------------------- reference genome


def load_dictionary(spark: SparkSession, path: str) -> Parsed:
    """The sequence dictionary: ``contig_idx``, ``contig``, ``length`` and ``m5`` of every ``@SQ`` line.

    Lines without a positive length go to quarantine. They keep their place in the order.
    """
    entries = _sequence_lines(read_lines(spark, path)).drop("file")
    valid = F.coalesce(F.col("length") > 0, F.lit(False))
    return Parsed(entries.where(valid), entries.where(~valid).withColumn("reason", F.lit("missing or non-positive length")))


def _headers(values: pa.Array) -> np.ndarray:
    return np.flatnonzero(pc.starts_with(values, ">").to_numpy(zero_copy_only=False))


def _record_name(header: str) -> str:
    """The header's text up to the first white space."""
    return (header[1:].split(None, 1) or [""])[0] if not header[1:2].isspace() else ""


def _sum_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each run of lines of a split: the last record that begins in it, and the letters from there on."""
    place = 0
    for batch in batches:
        for run in _runs(batch) if batch.num_rows else ():
            values, place = run.column("value"), place + 1
            heads = _headers(values)
            name = _record_name(values[heads[-1]].as_py()) if len(heads) else None
            rest = values.slice(heads[-1] + 1) if len(heads) else values
            letters = pc.sum(pc.binary_length(rest)).as_py() or 0
            yield pa.RecordBatch.from_pydict({
                "file": [run.column("file")[0].as_py()], "block": [run.column("block")[0].as_py()], "run": [place],
                "record": pa.array([name], pa.string()), "letters": [letters],
            })


def _cut_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of tiles: ``contig``, ``tile_start``, ``place`` of the piece and its ``bases``, one for each tile and split."""
    split, contig, at, held = None, None, 0, b""  # ``held`` holds the letters in front of ``at`` that aren't out yet
    out: list[tuple] = []

    def flush(final: bool) -> None:
        """Hand out all full tiles, and the rest if the record or the split ends."""
        nonlocal held
        start, low = at - len(held), 0
        while low < len(held):
            size = TILE - (start + low) % TILE
            if low + size > len(held) and not final:
                break
            piece = held[low : low + size]
            out.append((contig, (start + low) // TILE * TILE + 1, start + low, piece.decode()))
            low += len(piece)
        held = held[low:]

    def pieces() -> pa.RecordBatch:
        columns = list(zip(*out, strict=True)) or [[]] * 4
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
        out.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["contig", "tile_start", "place", "bases"])

    for batch in batches:
        for run in _runs(batch) if batch.num_rows else ():
            here = (run.column("file")[0].as_py(), run.column("block")[0].as_py())
            if here != split:
                flush(True)
                split, contig, at = here, run.column("record")[0].as_py(), run.column("before")[0].as_py()
            values = run.column("value")
            heads = _headers(values)
            for low, high in zip([-1, *heads], [*heads, len(values)], strict=True):
                if low >= 0:
                    flush(True)
                    contig, at = _record_name(values[low].as_py()), 0
                letters = "".join(values.slice(low + 1, high - low - 1).to_pylist()).encode()
                at, held = at + len(letters), held + letters
                flush(False)
        yield pieces()
    flush(True)
    yield pieces()


def load_reference(spark: SparkSession, fasta: str, contigs: DataFrame) -> DataFrame:
    """The genome of the FASTA files below ``fasta``, as upper-cased tiles of 1,024 bases.

    ``contig``, ``contig_idx`` (from the dictionary ``contigs``, null for a record that it
    lacks), ``tile_start`` (1-based) and ``bases``. A record's last tile may be shorter. How
    many letters a line holds makes no difference.
    """
    lines = read_lines(spark, fasta).withColumn("value", F.when(F.col("value").startswith(">"), F.col("value")).otherwise(F.regexp_replace("value", r"\s", "")))
    runs = _stored(lines.mapInArrow(_sum_letters, "file string, block long, run long, record string, letters long"), "runs")
    order = Window.partitionBy("file").orderBy("block", "run")
    # A record's letters so far, behind each run; what a split begins with is what the run before it left.
    numbered = runs.withColumn("nth", F.count("record").over(order))
    in_record = Window.partitionBy("file", "nth").orderBy("block", "run")
    so_far = numbered.withColumns({"total": F.sum("letters").over(in_record), "name": F.first("record", ignorenulls=True).over(in_record)})
    left = so_far.select(*SPLIT, "run", F.lag("name").over(order).alias("record"), F.coalesce(F.lag("total").over(order), F.lit(0)).alias("before"))
    first = left.groupBy(*SPLIT).agg(F.min_by(F.struct("record", "before"), "run").alias("f")).select(*SPLIT, "f.record", "f.before")
    pieces = lines.join(F.broadcast(_stored(first, "splits")), SPLIT).select("value", *SPLIT, "record", "before").mapInArrow(
        _cut_tiles, "contig string, tile_start long, place long, bases string"
    )
    tiles = pieces.where("contig IS NOT NULL").groupBy("contig", "tile_start").agg(F.array_sort(F.collect_list(F.struct("place", "bases"))).alias("p"))
    index = contigs.select("contig", "contig_idx").dropDuplicates(["contig"])
    return tiles.join(index, "contig", "left").select("contig", "contig_idx", "tile_start", F.upper(F.array_join(F.col("p.bases"), "")).alias("bases"))
