"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

A text is parsed into the longest phrases that occur in a language's training text. Encoding a
phrase costs the logarithm of the training text's length, which makes languages with different
amounts of training data comparable. The language with the lowest encoding cost is predicted.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, explode, xxhash64

from loanlens.llm.sampling import sample_per_label
from loanlens.llm.suffix_automaton import SuffixAutomaton, transpose_bytes
from loanlens.llm.texts import normalize_words, map_slices, map_texts, sanitize_text
from loanlens.operators.ordering import get_top_n_per_group

UNDETERMINED = "und"

# Texts are split into segments of this size and parsed as one batch. Phrases never span segments.
SEGMENT_BYTES = 512


def segments_of(text: str) -> list[bytes]:
    """Split a text's lowercased words into byte segments; return none if it has no letters."""
    words = normalize_words(text, "LM")
    data = words.encode() if any(map(str.isalpha, words)) else b""
    return [
        data[start : start + SEGMENT_BYTES]
        for start in range(0, len(data), SEGMENT_BYTES)
    ]


@dataclass(frozen=True)
class LanguageModel:
    """A suffix automaton and training size in bytes for each language, in alphabetical order."""

    languages: tuple[str, ...]
    automata: tuple[SuffixAutomaton, ...]
    learned_bytes: tuple[int, ...]

    def predict(self, texts: list[str]) -> list[tuple[str, float, float | None]]:
        """Return each text's language, score and bits per byte, as defined in ``identify``."""
        results = [(UNDETERMINED, 0.0, None)] * len(texts)
        pairs = [
            (segment, row)
            for row, text in enumerate(texts)
            for segment in segments_of(text)
        ]
        if not pairs or not self.languages:
            return results
        segments, row_ids = zip(*sorted(pairs, key=lambda pair: -len(pair[0])))
        columns = transpose_bytes(segments)
        n_phrases = [
            np.bincount(row_ids, dfa.count_phrases(columns)) for dfa in self.automata
        ]
        # A phrase is encoded as an offset into the training text or as one of 256 literal bytes.
        bits = np.transpose(n_phrases) * np.log2(np.add(self.learned_bytes, 256))
        sizes = np.bincount(row_ids, [len(segment) for segment in segments])
        # Include the uncompressed size as a baseline, so text no language compresses scores low.
        encoded_sizes = np.column_stack([bits / 8, sizes])
        weights = np.exp(encoded_sizes.min(axis=1, keepdims=True) - encoded_sizes)
        scores = weights[:, :-1].max(axis=1) / weights.sum(axis=1)
        for row, best in enumerate(bits.argmin(axis=1)):
            if sizes[row]:
                results[row] = (
                    self.languages[best],
                    scores[row],
                    bits[row, best] / sizes[row],
                )
        return results

    def identify(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred``, ``score`` and ``bits_per_byte`` for each text.

        The score (0 to 1) is the predicted language's softmax weight over all languages and an
        uncompressed baseline. It is low for ambiguous fragments and scripts not seen in training.
        Ties are broken alphabetically. Null texts, texts without letters and all texts under an
        empty model return ``und`` with score 0 and null bits. The full text is used regardless of
        length. Duplicate texts get the same result, other columns are ignored, and empty input
        produces empty output.
        """
        bc_model = SparkSession.active().sparkContext.broadcast(self)
        schema = "lang_pred string, score double, bits_per_byte double"
        return map_slices(
            sanitize_text(text), lambda texts: bc_model.value.predict(texts), schema
        )


def train_language_model(
    docs: DataFrame,
    docs_per_language: int = 500,
    segments_per_language: int = 256,
    max_languages: int = 200,
) -> LanguageModel:
    """Build an automaton for each non-null ``lang`` from a bounded sample of its documents.

    Rows with a null id or no letters are skipped, and duplicates count once. If no rows remain,
    the model is empty.

    Args:
        docs_per_language: Maximum number of documents to sample per language.
        segments_per_language: Maximum number of segments to sample from those documents, at any
            position. Each adds about 10 kB to the model, which is broadcast to every executor.
        max_languages: Maximum number of distinct labels. Exceeding it raises an error.
    """
    keys = sample_per_label(
        docs, "doc_id", "lang", docs_per_language, max_languages
    ).keys
    sample = docs.select("doc_id", "lang", "text").join(
        broadcast(keys), ["doc_id", "lang"]
    )
    segment = explode(map_texts("text", segments_of, "array<binary>")).alias("segment")
    segments = sample.select("lang", segment).distinct()
    order_by = [xxhash64("segment"), "segment"]
    top_segments = get_top_n_per_group(
        segments, ["lang"], order_by, segments_per_language, "rank"
    )
    corpora: dict[str, bytearray] = {}
    for language, _, segment in sorted(
        top_segments.select("lang", "rank", "segment").collect()
    ):
        corpora.setdefault(language, bytearray()).extend(segment)
    automata = tuple(map(SuffixAutomaton.of, corpora.values()))
    return LanguageModel(tuple(corpora), automata, tuple(map(len, corpora.values())))
