"""Tests that the quality classifier is accurate on held-out text and scores every row."""

import random

import numpy as np
import pytest

from loanlens.llm.quality import TrainingConfig, train_quality_model
from loanlens.llm.queries import document_quality
from loanlens.operators.frames import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_sentence
from tests.support import evaluate

_LABELS_SCHEMA = "doc_id long, quality int"
_SHORT_TRAINING = TrainingConfig(steps=3000)


def _generate_examples(seed: int, num_pairs: int) -> list[tuple[str, int]]:
    """Generate synthetic texts (label 1) and copies corrupted in one of three ways (label 0)."""
    rng, examples = random.Random(seed), []
    for _ in range(num_pairs):
        clean_text = generate_sentence(
            rng, "ta ri mo ken sul va pe zor".split(), rng.randint(10, 80)
        )
        repetitive_text = " ".join(
            word for word in clean_text.split() for _ in range(4)
        )
        corrupted_text = rng.choice(
            [clean_text.upper(), clean_text.replace(" ", " | "), repetitive_text]
        )
        examples += [(clean_text, 1), (corrupted_text, 0)]
    return examples


@pytest.fixture(scope="module")
def tables(spark):
    texts, labels = zip(*_generate_examples(1, 100))
    doc_rows = [*enumerate(texts), (0, texts[0]), (None, "no id"), (900, None)]
    label_rows = [
        *enumerate(labels),
        (0, 1),
        (1, None),
        (2, 7),
        (None, 1),
        (900, 0),
        (901, 1),
    ]
    return documents(spark, doc_rows), create_local_df(
        spark, label_rows, _LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(tables):
    return train_quality_model(*tables, training=_SHORT_TRAINING)


def test_classifies_held_out_texts(spark, model):
    texts, labels = zip(*_generate_examples(2, 100))
    scores = evaluate(spark, model.score("value"), texts, "string")
    assert np.mean((np.array(scores) > 0.5) == labels) > 0.98


def test_edge_case_scores_match_softmax_of_mean_embedding(spark, model):
    expected = []
    for text in EDGE_CASE_TEXTS:
        mean_embedding = model.vectors[model.subwords.buckets(text or "")].mean(axis=0)
        exp_logits = np.exp(model.weights @ mean_embedding + model.biases)
        expected.append(exp_logits[1] / exp_logits.sum())
    actual = evaluate(spark, model.score("value"), EDGE_CASE_TEXTS, "string")
    assert actual == pytest.approx(expected, abs=1e-5)


def test_corrupted_text_after_long_clean_prefix_lowers_score(spark, model):
    clean_text = " ".join(text for text, label in _generate_examples(3, 100) if label)
    texts = [clean_text, clean_text + clean_text.upper() * 20]
    prefix_score, full_score = evaluate(spark, model.score("value"), texts, "string")
    assert full_score < 0.3 < prefix_score


def test_training_is_independent_of_partitioning(tables, model):
    retrained_model = train_quality_model(
        *(df.repartition(3) for df in tables), training=_SHORT_TRAINING
    )
    assert np.array_equal(retrained_model.vectors, model.vectors)


def test_empty_training_set_produces_neutral_scores(spark):
    untrained_model = train_quality_model(
        documents(spark, []), create_local_df(spark, [], _LABELS_SCHEMA)
    )
    assert evaluate(
        spark, untrained_model.score("value"), [None, "text"], "string"
    ) == [0.5, 0.5]


def test_held_out_accuracy_on_snapshot(spark, medium_snapshot):
    labels_df = spark.read.parquet(f"{medium_snapshot}/labels.parquet")
    scored_pdf = (
        document_quality(spark, medium_snapshot)
        .join(labels_df, "doc_id", "right")
        .toPandas()
    )
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    assert scored_pdf.score.between(0, 1).all()
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() > 0.9
