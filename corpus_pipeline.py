"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. Every stage
except the last preserves the document schema. Each stage's output is materialized to shared
storage, so losing an executor never triggers recomputation of an earlier stage.

All stages process full texts without truncation, return no rows for empty input, and accept extra
columns with arbitrary names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.llm import jobs
from stockloom.llm.corpus import WORD_PATTERN
from stockloom.llm.language_id import LanguageIdentifier
from stockloom.llm.line_dedup import LineIndex
from stockloom.llm.near_duplicates import NearDuplicateDetector
from stockloom.llm.quality_ledger import filter_by_quality
from stockloom.sources.scratch import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the corpus's labelled languages.

    Prediction ignores a document's own label, which may be null. Texts that are null, contain no
    letters, or score about equally for two languages are dropped. If no document is labelled, all
    rows are dropped. Duplicate rows are kept or dropped together, and other columns are unchanged.
    """
    return docs.filter(LanguageIdentifier.fit(docs).predict("text")["accepted"])


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the web quality policy, preserving all columns.

    Null and empty texts are dropped. Duplicate rows are kept or dropped together.
    """
    return filter_by_quality(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents.

    Rows with the same id, including duplicates, count as one document. Rows with null or empty
    text, or with no words left, are dropped. Rows with no lines removed are unchanged; otherwise
    `n_chars` is recomputed from the new text.
    """
    deduped_df = LineIndex.empty(spark, min_documents=10).insert(docs).deduplicate(docs)
    updated_row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    output_row = F.when(F.col("n_dropped") > 0, updated_row).otherwise(
        F.col("original")
    )
    return deduped_df.filter(F.col("text").rlike(WORD_PATTERN)).select(
        F.inline(F.array(output_row))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles have a similarity of at least 0.8.

    Five-word shingles are used because bigrams would also match texts that only share phrases.
    Each cluster keeps the row with the lowest id, with all its columns; duplicate rows collapse to
    one. Texts with no words and rows with a null id never match and are always kept.
    """
    return NearDuplicateDetector(shingle_words=5, threshold=0.8).deduplicate(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return one row per document segment.

    A null or empty text becomes a single EOS token. Duplicate rows and rows with a null id are
    each packed separately. Other columns are ignored.
    """
    return jobs.build_packing_manifest(docs)


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
