"""Queries that run the corpus operators on full snapshot tables with default settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2

from loanlens.functions.general import evaluate_once
from loanlens.llm.bpe import BpeTokenizer, count_tokens
from loanlens.llm.decontamination import build_contamination_report
from loanlens.llm.html_extraction import train_block_classifier
from loanlens.llm.language import train_language_model
from loanlens.llm.licenses import LicenseScanner
from loanlens.llm.near_duplicates import duplicate_groups
from loanlens.llm.quality import train_quality_model
from loanlens.llm.sharding import count_text_bytes, write_shards
from loanlens.llm.texts import with_struct_fields
from loanlens.sources.scratch import scratch_folder
from loanlens.sources.snapshot import read_table

# Minimum score for a document to be classified as high quality.
MIN_QUALITY = 0.3


def load_default_tokenizer(tokenizer_dir: str | None = None) -> BpeTokenizer:
    """Load the 50k byte-level BPE tokenizer from ``tokenizer_dir`` (default: $TOKENIZER_DIR)."""
    return BpeTokenizer.from_file(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def corpus_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to size-bounded shards and return each document's shard assignment."""
    sharded_df = write_shards(
        read_table(spark, data_dir, "documents"), scratch_folder(spark, "shards")
    )
    stats_cols = ["local_depth", "shard_documents", "shard_bytes", "oversized"]
    return sharded_df.select(
        "doc_id", "shard", count_text_bytes("text").alias("n_bytes"), *stats_cols
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds; the rest are ``held_out``."""
    docs_df = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(3) == 1
    )
    predictions_df = with_struct_fields(
        docs_df, train_language_model(docs_df.filter("NOT held_out")).identify("text")
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on four fifths; the rest are ``held_out``."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(5) == 0
    model = train_quality_model(
        docs_df, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    score = evaluate_once(model.score("text")).alias("score")
    scored_df = docs_df.select("doc_id", is_held_out.alias("held_out"), score)
    return scored_df.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains it."""
    return duplicate_groups(read_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses named or quoted in each document."""
    return LicenseScanner().scan(read_table(spark, data_dir, "documents"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages_df = read_table(spark, data_dir, "pages")
    text = evaluate_once(train_block_classifier(pages_df).main_text("html")).alias(
        "text"
    )
    return pages_df.select("page_id", "url", text).withColumn(
        "n_chars", length("text").cast("long")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning checksums of its token ids and decoded text."""
    docs_df = read_table(spark, data_dir, "documents")
    encoded_df = with_struct_fields(
        docs_df, load_default_tokenizer().round_trip("text")
    )
    return encoded_df.select(
        "doc_id",
        count_tokens("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether, and by how much, each document overlaps the benchmark."""
    docs_df = read_table(spark, data_dir, "documents")
    return build_contamination_report(docs_df, read_table(spark, data_dir, "benchmark"))
