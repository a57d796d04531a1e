"""Text classifier based on supervised subword embeddings (Joulin et al., 2016).

Words, word bigrams and character n-grams are hashed into buckets, each with a learned embedding.
A document is represented by its mean embedding, which a softmax layer maps to label probabilities.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from loanlens.llm.sampling import sample_per_label
from loanlens.llm.texts import to_code_points, map_texts, sanitize_text, hash_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max())
    return weights / weights.sum()


@dataclass(frozen=True)
class SubwordHasher:
    """Hashes words, word bigrams and character n-grams (n = 2 to ``longest_gram``) into buckets."""

    bucket_bits: int = 18
    longest_gram: int = 4

    def buckets(self, text: str) -> np.ndarray:
        """Return the bucket id of every feature occurrence. An empty string still yields one."""
        word_hashes = hash_words(text.encode().split())
        # A bigram hash is the difference of its word hashes, so doubled words share one embedding.
        hashes = [word_hashes, word_hashes[1:] - word_hashes[:-1]]
        code_points = to_code_points(f" {text} ").astype(np.uint64)
        ngram_hashes = code_points * _HASH_MULTIPLIER
        for offset in range(1, self.longest_gram):
            ngram_hashes = (ngram_hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
            hashes.append(ngram_hashes)
        return (np.concatenate(hashes) >> np.uint64(64 - self.bucket_bits)).view(
            np.int64
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    At most 2 * ``docs_per_label`` * ``features_per_doc`` features are collected to the driver.

    Attributes:
        docs_per_label: Maximum number of documents to sample per label.
        features_per_doc: Maximum number of feature occurrences sampled from a training document's
            full text to estimate its mean embedding. Scoring always uses all of them.
        dimensions: Embedding size.
        steps: Number of SGD steps, one document per step.
        learning_rate: Initial learning rate, which decays linearly to zero.
        seed: Random seed for weight initialisation and sampling.
    """

    docs_per_label: int = 3000
    features_per_doc: int = 1024
    dimensions: int = 8
    steps: int = 24_000
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Binary classifier with an embedding per bucket and output weights and a bias per label."""

    subwords: SubwordHasher
    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, computed from the full text regardless of length.

        Null is scored as the empty string, which has its own learned embedding. Duplicate texts
        get the same score, other columns are ignored, and empty input produces empty output.
        """
        # The output layer is linear, so apply it to each embedding once, before averaging.
        margins = self.vectors @ (self.weights[1] - self.weights[0]) + np.diff(
            self.biases
        )
        bc_margins = SparkSession.active().sparkContext.broadcast(
            margins.astype(np.float32)
        )
        hasher = self.subwords

        def predict_probability(text: str) -> float:
            margin = bc_margins.value.take(hasher.buckets(text)).mean(dtype=np.float64)
            return 0.5 + 0.5 * np.tanh(margin / 2)

        return map_texts(text, predict_probability, "double")


def _run_sgd(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    n_buckets: int,
    training: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit embeddings, weights and biases by stochastic gradient descent on cross-entropy loss."""
    rng = np.random.default_rng(training.seed)
    embeddings = np.zeros((n_buckets, training.dimensions))
    weights = rng.normal(0, training.dimensions**-0.5, (2, training.dimensions))
    biases = np.zeros(2)
    example_indices = (
        rng.integers(len(examples), size=training.steps) if len(examples) else []
    )
    for step, index in enumerate(example_indices):
        lr = training.learning_rate * (1 - step / training.steps)
        bucket_ids, counts = np.unique(examples[index], return_counts=True)
        freqs = counts / len(examples[index])
        vectors = embeddings[bucket_ids]
        doc_embedding = freqs @ vectors
        error = _softmax(weights @ doc_embedding + biases)
        error[labels[index]] -= 1
        # Scale the update so it moves the mean embedding equally for long and short documents.
        embeddings[bucket_ids] = vectors - np.outer(
            freqs * (lr / (freqs @ freqs)), error @ weights
        )
        weights -= lr * np.outer(error, doc_embedding)
        biases -= lr * error
    return embeddings, weights, biases


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    hasher: SubwordHasher = SubwordHasher(),
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit a model on a bounded sample of documents whose ``quality`` in ``labels`` is 0 or 1.

    Other label values, null ids and labels without a matching document are ignored. Duplicate ids
    contribute one example per label, using the text that sorts first. With no training examples,
    every text scores 0.5. The result does not depend on input order or partitioning.
    """
    valid = labels.filter(col("quality").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    sample = sample_per_label(
        valid, "doc_id", "quality", training.docs_per_label, max_labels=2
    )

    def sample_features(text: str) -> np.ndarray:
        buckets = hasher.buckets(text).astype(np.int32)
        size = min(len(buckets), training.features_per_doc)
        return np.random.default_rng(training.seed).choice(buckets, size, replace=False)

    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sample.keys), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.min(sanitize_text("text")).alias("text"))
        .select(
            "doc_id",
            "quality",
            map_texts("text", sample_features, "array<int>").alias("seen"),
        )
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    )
    targets = examples["quality"].to_numpy().astype(int)
    features = [bucket_ids.values.to_numpy() for bucket_ids in examples["seen"]]
    embeddings, weights, biases = _run_sgd(
        features, targets, 2**hasher.bucket_bits, training
    )
    # Adjust the biases to correct for each label's sampling rate.
    totals = np.array([sample.totals.get(label, 0) for label in (0, 1)])
    biases += np.log((totals + 1) / (np.bincount(targets, minlength=2) + 1))
    return QualityModel(hasher, embeddings, weights, biases)
