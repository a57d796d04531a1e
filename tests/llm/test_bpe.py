"""Test that the automaton accepts exactly the BPE tokenizations and matches ``tokenizers``."""

import hashlib
import json
import os
import random
import struct
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanlens.llm.bpe import BpeTokenizer, unpack_token_ids
from loanlens.llm.bpe_automaton import START_STATE, TokenAutomaton
from loanlens.llm.queries import load_default_tokenizer, token_round_trip
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import assert_rows_equal, evaluate


@pytest.fixture(scope="module")
def tokenizer():
    return load_default_tokenizer()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _merge_in_order(tokens: list[int], merges) -> list[int]:
    for left, right, merged in merges:
        i = 0
        while i < len(tokens):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
            i += 1
    return tokens


@pytest.mark.parametrize("seed", range(30))
def test_automaton_accepts_exactly_canonical_tokenizations(seed):
    rng = random.Random(seed)
    vocab = [b"\0", b"\1"]
    merges = []
    while len(vocab) < 11:
        left, right = rng.choices(range(len(vocab)), k=2)
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    automaton = TokenAutomaton.compile(vocab, merges)
    for tokens in product(range(len(vocab)), repeat=3):
        word = b"".join(vocab[token] for token in tokens)
        state = START_STATE
        expected = _merge_in_order(list(word), merges)
        for token in tokens:
            state = None if state is None else automaton.step(state, token)
        assert automaton.path(word) == expected
        assert (state is not None) == (list(tokens) == expected)


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError):
        TokenAutomaton.compile([b"a", b"aa", b"aaa"], [(1, 0, 2), (0, 0, 1)])


_EDGE_CASE_FRAGMENTS = [
    "'s",
    "'LL",
    "'",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\xa0",
    "<|endoftext|>",
    "<|",
    "0",
    "=",
    "t",
]


@settings(max_examples=500)
@given(
    st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map("".join)
)
def test_token_ids_match_reference(tokenizer, library, text):
    assert tokenizer.encode_text(text) == _pack_ids(library.encode(text).ids)


def test_unicode_pre_tokenization_matches_reference(tokenizer, library):
    code_points = [*range(0xD800), *range(0xE000, 0x34000), 0xE0100, 0x10FFFF]
    text = "".join(
        f"a{chr(code_point)}1{chr(code_point)}!" for code_point in code_points
    )
    expected = [span for _, span in library.pre_tokenizer.pre_tokenize_str(text)]
    assert [word.span() for word in tokenizer.words.finditer(text)] == expected


def test_edge_case_texts_round_trip(spark, tokenizer, library):
    texts = [*EDGE_CASE_TEXTS, "a" * 100_001, "=" * 5000, "x<|endoftext|> y", "a"]
    ids = tokenizer.encode("value")
    actual = evaluate(
        spark, F.struct(unpack_token_ids(ids), tokenizer.decode(ids)), texts, "string"
    )
    assert actual == [(library.encode(text or "").ids, text or "") for text in texts]
    assert evaluate(spark, tokenizer.decode(ids), [], "string") == []


def test_decoding_invalid_id_sequences_matches_reference(spark, tokenizer, library):
    cases = [[127], [64, 99_999, 50_256], []]
    actual = evaluate(
        spark, tokenizer.decode("value"), [*map(_pack_ids, cases), None], "binary"
    )
    assert actual == [*library.decode_batch(cases, skip_special_tokens=False), ""]


def test_rejects_unsupported_tokenizer_type(tmp_path):
    path = tmp_path / "tokenizer.json"
    path.write_text(json.dumps({"model": {"type": "WordPiece"}, "added_tokens": []}))
    with pytest.raises(ValueError):
        BpeTokenizer.from_file(str(path))


def test_snapshot_checksums_match_reference(spark, small_snapshot, library):
    expected = []
    for row in spark.read.parquet(f"{small_snapshot}/documents.parquet").collect():
        ids = library.encode(row.text).ids
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (_pack_ids(ids), row.text.encode())
        )
        expected.append((row.doc_id, len(ids), *digests))
    assert_rows_equal(token_round_trip(spark, small_snapshot), expected)
