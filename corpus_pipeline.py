"""Pipeline that filters, deduplicates, decontaminates and tokenizes raw documents for training.

Each stage takes a session, the previous stage's output, and the snapshot directory containing
``labels`` and ``benchmark``. All stages except the last filter rows without modifying them.
Every stage processes texts of any length without truncation, passes other columns through
regardless of their names, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions.general import evaluate_once
from loanlens.llm.bpe import count_tokens
from loanlens.llm.decontamination import drop_contaminated
from loanlens.llm.language import train_language_model
from loanlens.llm.near_duplicates import drop_near_duplicates
from loanlens.llm.quality import train_quality_model
from loanlens.llm.queries import MIN_QUALITY, load_default_tokenizer
from loanlens.sources.scratch import materialize
from loanlens.sources.snapshot import read_table

MIN_LANGUAGE_SCORE = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents.

    If no documents are labelled, all rows are kept. Scores depend only on the text (null is treated
    as empty), so duplicates are kept or dropped together. The threshold is inclusive.
    """
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") >= MIN_QUALITY)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, is empty, has no letters or matches no known language.

    The model is trained on rows with a non-null ``lang``; if there are none, all rows are kept.
    Scores depend only on the text, so duplicates are kept or dropped together. The threshold is
    inclusive.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs
    return docs.filter(model.identify("text")["score"] >= MIN_LANGUAGE_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per near-duplicate cluster.

    Rows with no id or no words are never treated as duplicates and are always kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts never match.

    Rows with the same id, including a null id, are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its packed ``token_ids`` and the token count, ``n_tokens``.

    All rows are kept, including duplicates. Null and empty texts produce no tokens. Existing
    ``token_ids`` and ``n_tokens`` columns are overwritten.
    """
    encoded_df = docs.withColumn(
        "token_ids", evaluate_once(load_default_tokenizer().encode("text"))
    )
    return encoded_df.withColumn("n_tokens", count_tokens("token_ids")).drop("text")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a snapshot's documents, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
