"""Test fingerprints against a reference Order MinHash, and similarity under edits and reordering."""

import random
import struct
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from loanlens.llm.fingerprints import CHARACTER_PATTERN, OrderMinHash
from loanlens.operators.frames import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, words
from tests.support import evaluate, get_physical_plan


def _spark_hash(*values: bytes) -> int:
    hash_value = 42
    for value in values:
        hash_value = xxh64_intdigest(value, hash_value)
    return hash_value


def _rehash_with_salt(hash_value: int, salt: int) -> int:
    return _spark_hash(
        struct.pack("<Q", hash_value >> 31 << 31), struct.pack("<i", salt)
    )


def _brute_force_fingerprint(tokens: list[str], minhash: OrderMinHash) -> str:
    """Compute a reference fingerprint by sorting all occurrence-numbered k-mers per coordinate."""
    starts = range(max(len(tokens) - minhash.k + 1, 1))
    counts = Counter()
    kmers = [_spark_hash(*map(str.encode, tokens[i : i + minhash.k])) for i in starts]
    occurrence_hashes = [
        _rehash_with_salt(kmer, counts.update([kmer]) or counts[kmer]) for kmer in kmers
    ]
    fingerprint = ""
    for coordinate in range(2**minhash.coordinate_bits):
        ranks = []
        for i, hash_value in enumerate(occurrence_hashes):
            in_other_bin = hash_value >> (64 - minhash.coordinate_bits) != coordinate
            key = (
                _rehash_with_salt(hash_value, coordinate)
                if in_other_bin
                else hash_value
            )
            ranks.append((in_other_bin, (key ^ 2**63) >> 31, i))
        selected_positions = sorted(
            i for _, _, i in sorted(ranks)[: minhash.tuple_size]
        )
        fingerprint += f"{_spark_hash(*(struct.pack('<Q', kmers[i]) for i in selected_positions)) >> 32:08x}"
    return fingerprint


@pytest.mark.parametrize(
    ("settings", "split"),
    [(OrderMinHash(), str.split), (OrderMinHash(3, 3, 4, CHARACTER_PATTERN), list)],
)
def test_fingerprints_match_brute_force(spark, settings, split):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices("abcé", k=size)) for size in (1, 2, 3, 10, 60, 60, 900)
    ]
    texts += [None, "", " \n", "\0"]
    expected = [_brute_force_fingerprint(split(text or ""), settings) for text in texts]
    assert evaluate(spark, settings.fingerprint("value"), texts, "string") == expected


def _compute_similarities(spark, pairs: list[tuple]) -> list[float]:
    minhash = OrderMinHash(coordinate_bits=8)
    similarities = create_local_df(spark, pairs, "a string, b string").select(
        minhash.likeness(minhash.fingerprint("a"), minhash.fingerprint("b"))
    )
    assert "Python" not in get_physical_plan(similarities)
    return [similarity for (similarity,) in similarities.collect()]


def test_similarity_decreases_with_edit_count(spark):
    rng = random.Random(2)
    text = words(rng, 3000)
    replacements = words(rng, 3000)
    variants = [
        text[: 3000 - count] + replacements[:count]
        for count in (0, 150, 750, 1500, 3000)
    ]
    scores = _compute_similarities(
        spark, [(" ".join(text), " ".join(variant)) for variant in variants]
    )
    assert scores == sorted(set(scores), reverse=True) and (scores[0], scores[-1]) == (
        1,
        0,
    )


def test_reordering_or_repeating_passages_lowers_similarity(spark):
    rng = random.Random(3)
    first, second = (" ".join(words(rng, 1500)) for _ in range(2))
    pairs = [(f"{first} {second}", f"{second} {first}"), (first, f"{first} {first}")]
    assert _compute_similarities(spark, pairs) == pytest.approx([0.5, 0.25], abs=0.1)


def test_self_similarity_handles_edge_case_texts_and_empty_input(spark):
    assert _compute_similarities(
        spark, [(text, text or "") for text in EDGE_CASE_TEXTS]
    ) == [1] * len(EDGE_CASE_TEXTS)
    assert _compute_similarities(spark, []) == []
