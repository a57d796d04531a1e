"""Byte-level BPE encoding and decoding of full texts using a tokenization automaton.

Token ids are packed into a binary column as little-endian unsigned 32-bit integers, the format that
training data loaders read. ``unpack_token_ids`` converts them to an array.
"""

import json
import re
import struct
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    lit,
    octet_length,
    sequence,
    transform,
)
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from loanlens.functions.general import bind
from loanlens.llm.bpe_automaton import TokenAutomaton
from loanlens.llm.texts import map_slices, map_texts, sanitize_text

ID_BYTES = 4

# Limits for the per-worker token id cache: number of words and characters per word.
_MAX_CACHED_WORDS = 250_000
_MAX_CACHED_WORD_LENGTH = 40

# Letters, numbers and whitespace occur only in the first four Unicode planes.
_LAST_PLANE_END = 0x40000


def _build_byte_decoder() -> dict[str, int]:
    """Build the mapping from vocabulary characters to byte values.

    Printable bytes represent themselves; the others are assigned code points starting at U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    remapped = {chr(256 + offset): byte for offset, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in printable} | remapped


def _build_char_run_pattern(members: str) -> str:
    """Build a regex for a run of a character class, using the Unicode tables of ``tokenizers``.

    Python uses a different Unicode version and would split newer characters differently.
    """
    # Surrogates cannot be passed to tokenizers and never occur in the input text.
    code_points = (
        0 if 0xD800 <= code_point < 0xE000 else code_point
        for code_point in range(_LAST_PLANE_END)
    )
    splitter = Split(Regex(f"[{members}]+"), "removed", invert=True)
    spans = [
        span for _, span in splitter.pre_tokenize_str("".join(map(chr, code_points)))
    ]
    ranges = [
        (start, 0x10FFFF if end == _LAST_PLANE_END else end - 1) for start, end in spans
    ]
    bmp_ranges = "".join(
        rf"\U{low:08x}-\U{high:08x}" for low, high in ranges if low <= 0xFFFF
    )
    non_bmp_ranges = "".join(
        rf"\U{low:08x}-\U{high:08x}" for low, high in ranges if low > 0xFFFF
    )
    # Non-BMP ranges are scanned linearly, so the lookahead skips them for BMP characters.
    return rf"(?:[{bmp_ranges}]+|(?=[\U00010000-\U0010ffff])[{non_bmp_ranges}])++"


@cache
def _build_pretokenizer_pattern() -> re.Pattern:
    """Build the byte-level pre-tokenizer regex: contractions, same-class runs and whitespace."""
    char_runs = "|".join(
        map(_build_char_run_pattern, (r"\p{L}", r"\p{N}", r"^\s\p{L}\p{N}"))
    )
    # List the four ASCII separator controls explicitly, since Python treats them as whitespace.
    non_space = r"\S\x1c-\x1f"
    return re.compile(
        rf"'(?:s|t|re|ve|m|ll|d)| ?(?:{char_runs})|[^{non_space}]+(?![{non_space}])|[^{non_space}]+"
    )


class _TokenIdCache(dict):
    """Bounded cache of packed token ids for recently seen words."""

    def __init__(self, automaton: TokenAutomaton):
        self._automaton = automaton

    def __missing__(self, word: str) -> bytes:
        token_ids = self._automaton.path(word.encode())
        packed_ids = struct.pack(f"<{len(token_ids)}I", *token_ids)
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = packed_ids
        return packed_ids


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token.get(flag)
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "Only byte-level BPE without normaliser or further options is supported"
        )


@dataclass(frozen=True)
class BpeTokenizer:
    """A compiled byte-level BPE tokenizer whose size is independent of the corpus.

    Attributes:
        automaton: Automaton that tokenizes each word.
        words: Pre-tokenizer regex that splits text into words.
        special_ids: Mapping from special token to id. Special tokens match anywhere in the text.
    """

    automaton: TokenAutomaton
    words: re.Pattern
    special_ids: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> "BpeTokenizer":
        """Compile a ``tokenizer.json`` file. Executors do not need to see it.

        Raises:
            ValueError: If it describes anything but plain byte-level BPE over all 256 bytes.
        """
        config = json.loads(Path(path).read_text("utf-8"))
        _validate_byte_level_config(config)
        vocab = config["model"]["vocab"]
        byte_decoder = _build_byte_decoder()
        if not byte_decoder.keys() <= vocab.keys():
            raise ValueError("The vocabulary lacks some of the 256 bytes")
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        token_bytes = [b""] * (max((vocab | special_ids).values()) + 1)
        for token, token_id in (vocab | special_ids).items():
            is_byte_level = byte_decoder.keys() >= set(token)
            token_bytes[token_id] = (
                bytes(map(byte_decoder.get, token)) if is_byte_level else token.encode()
            )
        merge_pairs = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        merges = [
            (vocab[left], vocab[right], vocab[left + right])
            for left, right in merge_pairs
        ]
        return cls(
            TokenAutomaton.compile(token_bytes, merges),
            _build_pretokenizer_pattern(),
            special_ids,
        )

    @cached_property
    def _word_ids(self) -> _TokenIdCache:
        return _TokenIdCache(self.automaton)

    @cached_property
    def _specials(self) -> re.Pattern:
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    def encode_text(self, text: str) -> bytes:
        """Encode a single string as packed token ids."""
        packed_chunks = []
        for index, segment in enumerate(self._specials.split(text)):
            if index % 2:
                packed_chunks.append(struct.pack("<I", self.special_ids[segment]))
            else:
                packed_chunks.extend(
                    map(self._word_ids.__getitem__, self.words.findall(segment))
                )
        return b"".join(packed_chunks)

    @cached_property
    def _labels(self) -> pa.Array:
        return pa.array([*self.automaton.labels, b""], pa.binary())

    def decode_ids(self, packed_rows: Sequence[bytes]) -> list[str]:
        """Decode each row of packed token ids by concatenating the automaton's arc labels."""
        token_ids = np.frombuffer(b"".join(packed_rows), "<u4")
        token_bytes = self._labels.take(np.minimum(token_ids, len(self._labels) - 1))
        offsets = pa.array(
            np.cumsum([0, *map(len, packed_rows)]) // ID_BYTES, pa.int32()
        )
        row_bytes = pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")
        return [row.decode(errors="replace") for row in row_bytes.to_pylist()]

    def _shared(self) -> Broadcast:
        return SparkSession.active().sparkContext.broadcast(self)

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as packed token ids, without adding tokens or truncating.

        Null and empty texts produce no tokens. If occurrences of a merge overlap, the leftmost is
        applied. Duplicate texts get identical ids, other columns are ignored, and empty input
        produces empty output.
        """
        tokenizer_bc = self._shared()
        return map_texts(
            text, lambda doc_text: tokenizer_bc.value.encode_text(doc_text), "binary"
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode packed token ids to text, including special tokens. Null gives an empty string.

        Unknown ids are skipped, and invalid UTF-8 bytes become replacement characters.
        """
        tokenizer_bc = self._shared()
        packed_ids = coalesce(token_ids, lit(b""))
        return map_slices(
            packed_ids, lambda rows: tokenizer_bc.value.decode_ids(rows), "string"
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text on one worker, returning a struct of ``ids`` and ``decoded``."""
        tokenizer_bc = self._shared()

        def encode_and_decode(texts: list[str]) -> list[tuple[bytes, str]]:
            packed_rows = [
                tokenizer_bc.value.encode_text(doc_text) for doc_text in texts
            ]
            return list(zip(packed_rows, tokenizer_bc.value.decode_ids(packed_rows)))

        return map_slices(
            sanitize_text(text), encode_and_decode, "ids binary, decoded string"
        )


def count_tokens(token_ids: Column | str) -> Column:
    """Return the number of token ids in a packed binary value."""
    return (octet_length(token_ids) / ID_BYTES).cast("long")


def unpack_token_ids(token_ids: Column) -> Column:
    """Unpack binary token ids into an array of longs."""

    def unpack(packed_ids: Column) -> Column:
        def read_token_id(start: Column) -> Column:
            big_endian_bytes = [
                packed_ids.substr(start + offset, lit(1))
                for offset in reversed(range(ID_BYTES))
            ]
            return conv(F.hex(concat(*big_endian_bytes)), 16, 10).cast("long")

        start_positions = sequence(lit(1), octet_length(packed_ids) + 1, lit(ID_BYTES))
        return transform(
            F.slice(start_positions, 1, count_tokens(packed_ids).cast("int")),
            read_token_id,
        )

    return bind(token_ids, unpack)
