"""Queries that run each operator on the full tables in a data directory and report per input."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from ledgerline.llm.banding import SimilarityConfig
from ledgerline.llm.best_fit import pack_pieces
from ledgerline.llm.decontamination import find_contamination
from ledgerline.llm.html_text import extract_main_text
from ledgerline.llm.licenses import BASE_NOTICES, scan_licenses
from ledgerline.llm.line_dedup import drop_frequent_lines
from ledgerline.llm.near_dedup import group_near_duplicates
from ledgerline.llm.passage_dedup import remove_repeated_passages
from ledgerline.llm.quality import BASE_RULES, apply_quality_rules
from ledgerline.llm.suffix_dedup import remove_repeated_strings
from ledgerline.llm.token_matrices import write_token_matrices
from ledgerline.llm.tokens import TokenFormat, tokenize_into_pieces
from ledgerline.operators.parallel import repartition_small_input
from ledgerline.scratch import materialize, create_scratch_dir
from ledgerline.sources.datasets import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return repartition_small_input(spark.read.parquet(table_path(data_dir, name)))


def _sha256(value: Column | str) -> Column:
    return sha2(value, 256)


def token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as packed matrices of token ids, and return the stored sequences."""
    path = f"{create_scratch_dir(spark, 'tokens')}/sequences"
    write_token_matrices(read_table(spark, data_dir, "documents"), path)
    return spark.read.parquet(path)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def frequent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; report line counts and the retained text's hash."""
    docs = drop_frequent_lines(read_table(spark, data_dir, "documents"))
    return docs.select(
        "doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main quality metrics, failed rules and whether it is kept."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_rules = lit([rule.name for rule in BASE_RULES])
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(f"measures.{name}" for name in metric_names),
        arrays_overlap("broken_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's detected licenses, their terms and the positions of base notices."""
    phrases = [notice.phrase for notice in BASE_NOTICES]
    base_notices = F.filter("notices", lambda notice: notice["phrase"].isin(phrases))
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_notices).cast("bigint").alias("n_base"),
        array_min(base_notices["word"]).alias("first_word"),
        array_max(base_notices["word"]).alias("last_word"),
        array_join(sort_array(array_distinct(base_notices["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
        "terms",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and report the number of words removed."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        size("removed_spans").cast("bigint").alias("n_spans"),
        (col("n_removed") > 0).alias("has_repeats"),
        "text",
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document piece's placement, with the CRC-32 of its ids as 32-bit integers."""
    token_format = TokenFormat(id_type="<u4")
    pieces = (
        tokenize_into_pieces(docs, token_format)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    return pack_pieces(materialize(pieces), token_format.sequence_length)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest for best-fit packing of the documents into 1,024-token sequences."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str, percent: int = 85) -> DataFrame:
    """Cluster near-duplicate documents and mark the first in each cluster as kept."""
    docs = group_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(percent)
    )
    return docs.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 100-byte substrings; report byte counts and a hash of the retained bytes."""
    return remove_repeated_strings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("bigint").alias("n_spans"),
        _sha256("kept_bytes").alias("kept_sha256"),
    )
