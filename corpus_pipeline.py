"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the columns of `docs`, including any extra ones. Nulls pass through in every
column except `text`, and empty input produces empty output.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from ledgerline.llm.decontamination import find_contamination
from ledgerline.llm.line_dedup import drop_frequent_lines
from ledgerline.llm.near_dedup import drop_near_duplicates
from ledgerline.llm.quality import apply_quality_rules
from ledgerline.llm.queries import build_packing_manifest, read_table
from ledgerline.operators.parallel import repartition_small_input
from ledgerline.scratch import materialize, staged


def _wrap_input_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row in a struct so outputs cannot shadow it."""
    input_cols = [name for name in ("doc_id", "text", "lang") if name in docs.columns]
    return docs.select(*input_cols, struct("*").alias("document"))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return (
        apply_quality_rules(_wrap_input_rows(docs)).filter("kept").select("document.*")
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in at least ten documents, and recompute `n_chars`.

    Documents that lose all their words are dropped. Documents that had no words to begin with are
    kept, with null text converted to an empty string.
    """
    is_emptied = (col("n_dropped") > 0) & ~col("text").rlike(r"\S")
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        document = document.withField("n_chars", length("text").cast("bigint"))
    deduped_df = drop_frequent_lines(_wrap_input_rows(docs)).withColumn(
        "document", document
    )
    return deduped_df.filter(~is_emptied).select("document.*")


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Documents without words are never clustered."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents without words are kept."""
    flagged_df = find_contamination(
        _wrap_input_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("not contaminated").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Null text yields only the end token."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing the output of each."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as stack:
        for stage in cleaning_stages:
            docs = repartition_small_input(
                stack.enter_context(staged(stage(spark, docs, sf_dir)))
            )
        return materialize(final_stage(spark, docs, sf_dir))
