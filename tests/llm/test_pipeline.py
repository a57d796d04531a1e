"""Tests that each corpus pipeline stage filters out exactly the expected documents."""

import random
from itertools import count

import corpus_pipeline
from loanlens.llm.queries import load_default_tokenizer
from loanlens.operators.frames import create_local_df
from loanlens.sources.scratch import materialize
from tests.llm.support import generate_sentence, with_conflicting_columns
from tests.support import assert_rows_equal

_DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
_SYLLABLES = "ta ri mo ken sul va pe zor".split()


def _write(spark, data_dir, **tables) -> str:
    schemas = {
        "labels": "doc_id long, quality int",
        "benchmark": "item_id long, text string",
    }
    for name, rows in tables.items():
        df = create_local_df(spark, rows, schemas.get(name, _DOCUMENTS_SCHEMA))
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    # Synthetic prose with injected low-quality text, duplicates and benchmark contamination.
    rng = random.Random(1)
    clean_texts = [generate_sentence(rng, _SYLLABLES, 80) for _ in range(60)] + [
        generate_sentence(rng, _SYLLABLES, 50_000)
    ]
    benchmark_text = generate_sentence(rng, _SYLLABLES, 20)
    bad_texts = {
        "quality_classifier": [
            text.upper().replace(" ", "!! ") for text in clean_texts[:20]
        ],
        "language_id": [None, "", "12 345", "совсем другой язык"],
        "minhash_near_dedup": [clean_texts[0], clean_texts[1] + " tari"],
        "benchmark_decontamination": [
            f"{generate_sentence(rng, _SYLLABLES, 80)} {benchmark_text}"
        ],
    }
    id_counter = count(len(clean_texts))
    bad_ids = {
        name: [next(id_counter) for _ in texts] for name, texts in bad_texts.items()
    }
    rows = [(doc_id, text, "aa") for doc_id, text in enumerate(clean_texts)]
    rows += [
        (doc_id, text, None)
        for name in bad_texts
        for doc_id, text in zip(bad_ids[name], bad_texts[name])
    ]
    labels = [
        (row[0], int(row[0] not in bad_ids["quality_classifier"])) for row in rows
    ]
    data_dir = _write(spark, tmp_path, labels=labels, benchmark=[(1, benchmark_text)])

    docs_df = with_conflicting_columns(
        create_local_df(spark, [*rows, rows[5]], _DOCUMENTS_SCHEMA)
    )
    columns = docs_df.columns
    remaining_ids = {row[0] for row in rows}
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        remaining_ids -= set(bad_ids[name])
        assert (
            docs_df.columns == columns
            and {row.doc_id for row in docs_df.collect()} == remaining_ids
        )
    decoded_df = encode(spark, docs_df, data_dir).select(
        "doc_id", load_default_tokenizer().decode("token_ids")
    )
    assert_rows_equal(decoded_df, enumerate(clean_texts))


def test_empty_snapshot_produces_no_tokens(spark, tmp_path):
    data_dir = _write(spark, tmp_path, documents=[], labels=[], benchmark=[])
    tokens_df = corpus_pipeline.run(spark, data_dir)
    assert (
        tokens_df.columns == ["doc_id", "lang", "token_ids", "n_tokens"]
        and tokens_df.isEmpty()
    )
