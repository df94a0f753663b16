"""Job entry points. Each applies one operator to a full table with production settings.

A corpus directory contains `documents.parquet`, `labels.parquet`, `pages.parquet`,
`embeddings.parquet` and `conversations.parquet`. Tokenizer files are read from `tokenizer_dir`,
which defaults to the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.llm import packing, quality_ledger, url_filter
from stockloom.llm.approximation_file import ApproximationFile
from stockloom.llm.conversation_repair import ConversationRepair
from stockloom.llm.corpus import held_out, select_id_and_text
from stockloom.llm.hard_negatives import HardNegativeMiner
from stockloom.llm.language_id import LanguageIdentifier
from stockloom.llm.language_model import LanguageModel
from stockloom.llm.line_dedup import LineIndex
from stockloom.llm.near_duplicates import NearDuplicateDetector
from stockloom.llm.neighbours import find_neighbours
from stockloom.llm.sentence_pieces import SentencePieces
from stockloom.llm.toxicity import ToxicityModel
from stockloom.llm.url_filter import ALLOW, BLOCK, Rule
from stockloom.operators.relational import project
from stockloom.sources.scratch import materialize

SITE_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

# Hostname keywords for advertising, adult, gambling and pharmacy spam. Site rules take precedence.
SPAM_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)
KEYWORD_RULES = tuple(
    Rule(BLOCK, f"*^{word}^*", priority=-1) for word in SPAM_HOST_WORDS
)

PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
PIECE_MODEL = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def nearest_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the five nearest cosine neighbours of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, corpus_dir, "embeddings")
    return find_neighbours(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def packed_pieces(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    return build_packing_manifest(
        read_table(spark, corpus_dir, "documents"), tokenizer_dir
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run `pack_documents` with the production tokenizer, replacing token ids with a checksum."""
    tokenizer_path = _tokenizer_path(tokenizer_dir, PACKING_TOKENIZER)
    return project(
        packing.pack_documents(docs, tokenizer_path, PACKING_END_ID, capacity=2048),
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "`offset`",
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Classify each page by site `rule`, then by `keyword_rule`. Unmatched pages are allowed."""
    rules = url_filter.build_rule_table(spark, SITE_RULES + KEYWORD_RULES)
    return project(
        url_filter.classify_urls(read_table(spark, corpus_dir, "pages"), rules),
        "page_id",
        "host",
        "path",
        "if(priority >= 0, rule, NULL) AS rule",
        "verdict",
        "if(priority < 0, rule, NULL) AS keyword_rule",
    )


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute each document's log10 probability with a model fit on a 6/7 training split."""
    docs = select_id_and_text(read_table(spark, corpus_dir, "documents"))
    model = LanguageModel.fit(docs.filter(~held_out(7)))
    return model.score(docs).select(
        "doc_id",
        held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def predicted_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language with a model fit on a 3/4 training split."""
    docs = read_table(spark, corpus_dir, "documents")
    identifier = LanguageIdentifier.fit(docs.filter(~held_out(4)))
    return docs.select("doc_id", identifier.predict("text").alias("found")).select(
        "doc_id",
        held_out(4).alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.margin",
        "found.accepted",
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's main quality metrics and its base and web policy results."""
    ledger = materialize(
        quality_ledger.build_quality_ledger(read_table(spark, corpus_dir, "documents"))
    )
    return project(
        quality_ledger.apply_policy(ledger, quality_ledger.WEB_POLICY),
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"NOT {quality_ledger.BASE_POLICY.accepts} AS base_failed",
        "kept",
        "failure_bits",
        "policy_version",
    )


def sentence_piece_digests(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    tokenizer = SentencePieces.from_file(_tokenizer_path(tokenizer_dir, PIECE_MODEL))
    docs = read_table(spark, corpus_dir, "documents")
    return project(
        docs.select("doc_id", tokenizer.round_trip("text").alias("coded")),
        "doc_id",
        n_tokens="bigint(size(coded.ids))",
        ids_sha256="sha2(array_join(CAST(coded.ids AS array<string>), ' '), 256)",
        decoded_sha256="sha2(coded.decoded, 256)",
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model fit on training-split labels."""
    docs = read_table(spark, corpus_dir, "documents")
    model = ToxicityModel.fit(
        docs, read_table(spark, corpus_dir, "labels").filter(~held_out(4))
    )
    return model.score(docs).select(
        "doc_id",
        held_out(4).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and a 0.8 similarity threshold."""
    return NearDuplicateDetector(shingle_words=2).classify(
        read_table(spark, corpus_dir, "documents")
    )


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove lines shared by ten or more documents and return line counts and text digests."""
    docs = read_table(spark, corpus_dir, "documents")
    cleaned = LineIndex.empty(spark, min_documents=10).insert(docs).deduplicate(docs)
    return project(
        cleaned, "doc_id", "n_lines", "n_dropped", kept_sha256="sha2(text, 256)"
    )


def hard_negatives(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run `build_training_triplets` on the labelled embeddings in the corpus directory."""
    return build_training_triplets(read_table(spark, corpus_dir, "embeddings"))


def build_training_triplets(vectors: DataFrame) -> DataFrame:
    """Mine five positives, with three hard negatives each, per row whose id is divisible by 50."""
    score_range = {"least_percent": 50, "most_percent": 95}
    miner = HardNegativeMiner(scale=256, positives=5, negatives=3, **score_range)
    return miner.mine(vectors.filter("vec_id % 50 = 0"), vectors)


def highest_inner_products(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the exact top 20 matches, at scale 64, of each embedding whose id is divisible by 20."""
    vectors = read_table(spark, corpus_dir, "embeddings")
    return ApproximationFile.build(vectors, scale=64).search(
        vectors.filter("vec_id % 20 = 0"), k=20
    )


def repaired_conversations(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Repair conversations so turns alternate, reporting the issues found and edits applied."""
    return ConversationRepair().repair(read_table(spark, corpus_dir, "conversations"))


def _tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
