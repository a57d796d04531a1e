"""Test the suffix automaton against brute force, and language identification on held-out texts."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlens.llm.language import UNDETERMINED, train_language_model
from loanlens.llm.queries import document_languages
from loanlens.llm.sampling import sample_per_label
from loanlens.llm.suffix_automaton import SuffixAutomaton, transpose_bytes
from loanlens.operators.frames import create_local_df
from tests.llm.support import generate_sentence, with_conflicting_columns
from tests.support import evaluate

# Synthetic languages that share half of their syllables.
_SYLLABLES = {"aa": "ta ri mo ken sul va".split(), "bb": "ta ri mo pé zor ñu".split()}
_LABELLED_SCHEMA = "doc_id long, text string, lang string"


def _brute_force_phrases(text: bytes, reference: bytes) -> int:
    phrase_count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        phrase_count, start = phrase_count + 1, end
    return phrase_count


@settings(max_examples=200)
@given(st.text("abé ", max_size=60), st.lists(st.text("abcé ", min_size=1), min_size=1))
def test_phrase_counts_match_brute_force(reference, texts):
    encoded_texts = sorted((text.encode() for text in texts), key=len, reverse=True)
    counts = SuffixAutomaton.of(reference.encode()).count_phrases(
        transpose_bytes(encoded_texts)
    )
    assert counts.tolist() == [
        _brute_force_phrases(encoded, reference.encode()) for encoded in encoded_texts
    ]


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on data with a 50:1 class imbalance, duplicates and unusable rows."""
    rng = random.Random(1)
    labels = ["aa"] * 150 + ["bb"] * 3
    rows = [
        (doc_id, generate_sentence(rng, _SYLLABLES[lang], 60), lang)
        for doc_id, lang in enumerate(labels)
    ]
    rows += [rows[0]] * 50 + [(900, None, "cc"), (901, "123", "cc"), (902, "x", None)]
    return train_language_model(
        with_conflicting_columns(create_local_df(spark, rows, _LABELLED_SCHEMA))
    )


def test_identifies_held_out_texts_despite_class_imbalance(spark, model):
    rng, labels = random.Random(2), ["aa", "bb"] * 50
    texts = [generate_sentence(rng, _SYLLABLES[lang], 12) for lang in labels]
    predictions = evaluate(spark, model.identify("value"), texts, "string")
    assert (
        model.languages == ("aa", "bb")
        and [row.lang_pred for row in predictions] == labels
    )
    assert all(0.5 < row.score <= 1 for row in predictions)


def test_prediction_uses_full_text_and_is_independent_of_batch(model):
    rng = random.Random(3)
    text = generate_sentence(rng, _SYLLABLES["aa"], 20_000) + generate_sentence(
        rng, _SYLLABLES["bb"], 200_000
    )
    (prediction,) = model.predict([text])
    assert (
        prediction[0] == "bb" and model.predict(["", "ken", text, "1"])[2] == prediction
    )


def test_texts_without_letters_are_undetermined_and_unseen_languages_score_low(
    spark, model
):
    texts = [
        None,
        "",
        " \n",
        "12 + 3 🙂",
        "\N{COMBINING ACUTE ACCENT}",
        "совсем другой язык",
    ]
    *non_alphabetic, unseen_language = evaluate(
        spark, model.identify("value"), texts, "string"
    )
    assert non_alphabetic == [(UNDETERMINED, 0.0, None)] * 5
    assert unseen_language.lang_pred in model.languages and unseen_language.score < 0.01


def test_breaks_ties_alphabetically(spark):
    rows = [(1, "same words here", "zz"), (2, "same words here", "mm")]
    (prediction,) = train_language_model(
        create_local_df(spark, rows, _LABELLED_SCHEMA)
    ).predict(["same words here"])
    assert prediction[:2] == ("mm", pytest.approx(0.5))


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_model = train_language_model(create_local_df(spark, [], _LABELLED_SCHEMA))
    assert evaluate(spark, empty_model.identify("value"), ["ta"], "string") == [
        (UNDETERMINED, 0.0, None)
    ]
    assert evaluate(spark, empty_model.identify("value"), [], "string") == []


def test_sample_selects_smallest_hashes_per_label(spark):
    df = spark.range(5000).selectExpr("id", "if(id < 3, 'rare', 'common') AS label")
    sample = sample_per_label(df, "id", "label", size=5, max_labels=2)
    hashed_df = df.where("id >= 3").selectExpr(
        "id", "label", "xxhash64(id) & 9007199254740991 AS h"
    )
    expected = [*range(3), *(row.id for row in hashed_df.orderBy("h").take(5))]
    assert sorted(row.id for row in sample.keys.collect()) == sorted(expected)
    assert sample.totals == {"rare": 3, "common": 4997}
    with pytest.raises(ValueError):
        sample_per_label(df, "id", "label", size=5, max_labels=1)


def test_held_out_accuracy_on_snapshot(spark, medium_snapshot):
    labels = spark.read.parquet(f"{medium_snapshot}/documents.parquet").select(
        "doc_id", "lang"
    )
    results = (
        document_languages(spark, medium_snapshot)
        .join(labels, "doc_id", "right")
        .toPandas()
    )
    assert results.score.between(0, 1).all()
    assert (results.lang == results.lang_pred)[results.held_out].mean() > 0.98
