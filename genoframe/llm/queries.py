"""Jobs over the text tables of a data folder; each takes ``(spark, data_dir)``.

They apply an operator of this subpackage to its whole table and return counts
and digests that can be compared between runs. Use the operators themselves for
cleaned texts, spans and matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.llm.bytepairs import decode_texts, encode_texts
from genoframe.llm.contamination import find_contamination
from genoframe.llm.factors import remove_copied_passages
from genoframe.llm.html import extract_main_text
from genoframe.llm.language import fit_languages, identify_languages
from genoframe.llm.neardup import duplicate_classes
from genoframe.llm.packing import pack_documents, tokenizer_file
from genoframe.llm.phrases import collocations
from genoframe.llm.quality import clean_lines
from genoframe.llm.secrets import find_secrets, span_list
from genoframe.llm.suffixes import remove_repeated_strings


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left in each document without passages that earlier documents have."""
    found = remove_copied_passages(_table(spark, data_dir, "documents"), with_text=False)
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand verbatim in each document."""
    found = find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article text of each web page."""
    return extract_main_text(_table(spark, data_dir, "pages"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of each piece of a document in a training sequence."""
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer_file())


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates of each document."""
    return duplicate_classes(_table(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document. A third of them, picked by doc_id, is held out from the model."""
    documents = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_languages(documents.where(~held_out))
    return identify_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes left in each document without strings that stand anywhere else."""
    found = remove_repeated_strings(_table(spark, data_dir, "documents"), with_text=False)
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of each document, and whether it is kept."""
    return clean_lines(_table(spark, data_dir, "documents"), with_text=False)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document."""
    spans = F.col("spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    fixed: Column = F.filter(spans, lambda s: s["kind"] != "literal")
    return find_secrets(_table(spark, data_dir, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(span_list(fixed), 256).alias("base_sha256"), span_list(spans).alias("spans")
    )


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strongest collocations of each language."""
    return collocations(_table(spark, data_dir, "documents"))


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of each document, and the bytes that they decode to, as digests."""
    ranks = tokenizer_file(name="byte_bpe_multi_50k.tiktoken")
    decoded = decode_texts(encode_texts(_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
