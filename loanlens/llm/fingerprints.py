"""Order MinHash fingerprints (Marçais et al., 2019), a locality-sensitive hash for edit distance.

Duplicate k-mers are numbered by occurrence, so repeating a passage changes the fingerprint. Each
coordinate selects the smallest numbered k-mers under its own random permutation, sorts them by
position in the text and hashes the resulting tuple, so moving a passage also changes the
fingerprint. Only built-in, row-level Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    concat,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from loanlens.functions.general import bind

# Scripts without spaces between words: Thai, Lao and the blocks from CJK radicals to ideographs.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{2E80}-\x{9FFF}"

WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"
CHARACTER_PATTERN = r"(?s)."

# Each k-mer is packed into one long, with its hash in the high bits and its position in the low
# bits, so k-mers can be sorted without a custom comparator.
_POSITION_MASK = 2**31 - 1
_HASH_MASK = ~_POSITION_MASK

_HEX_DIGITS = 8


def _pack_kmer(kmer_hash: Column, position: Column) -> Column:
    return kmer_hash.bitwiseAND(_HASH_MASK).bitwiseOR(position)


def _rehash_kmer(kmer: Column, salt: Column) -> Column:
    return _pack_kmer(
        xxhash64(kmer.bitwiseAND(_HASH_MASK), salt), kmer.bitwiseAND(_POSITION_MASK)
    )


def _number_occurrences(kmers: Column) -> Column:
    """Number the elements of each run of equal k-mers in a sorted array, starting from 1."""

    def is_run_start(i: Column) -> Column:
        hash_diff = get(kmers, i).bitwiseXOR(get(kmers, i - 1)).bitwiseAND(_HASH_MASK)
        return ~hash_diff.eqNullSafe(0)

    def number_within_runs(starts: Column) -> Column:
        ends = F.slice(starts, 2, size(starts))
        return flatten(
            transform(ends, lambda end, i: sequence(lit(1), end - starts[i]))
        )

    return bind(
        F.filter(sequence(lit(0), size(kmers)), is_run_start), number_within_runs
    )


@dataclass(frozen=True)
class OrderMinHash:
    """Fingerprint settings. Fingerprints are comparable only if built with the same settings.

    Attributes:
        coordinate_bits: The base-2 logarithm of the number of coordinates.
        tuple_size: The number of k-mers per coordinate. Larger values are more order-sensitive.
        k: The number of tokens per k-mer.
        tokens: A Java regex matching one token (the unit of an edit), such as ``WORD_PATTERN``
            or ``CHARACTER_PATTERN``.
    """

    coordinate_bits: int = 5
    tuple_size: int = 2
    k: int = 2
    tokens: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if not 1 <= self.coordinate_bits <= 10 or min(self.tuple_size, self.k) < 1:
            raise ValueError(
                "coordinate_bits must be 1 to 10, and tuple_size and k positive"
            )

    @property
    def _coordinates(self) -> Column:
        return sequence(lit(0), lit(2**self.coordinate_bits - 1))

    def _kmer_hash(self, tokens: Column, position: Column) -> Column:
        return xxhash64(*(get(tokens, position + offset) for offset in range(self.k)))

    def _numbered_kmers(self, tokens: Column) -> Column:
        """Return all k-mers, packed and sorted by a hash of their tokens and occurrence number."""
        positions = sequence(lit(0), greatest(size(tokens) - self.k, lit(0)))
        kmers = transform(
            positions, lambda pos: _pack_kmer(self._kmer_hash(tokens, pos), pos)
        )
        return bind(
            sort_array(kmers),
            lambda runs: sort_array(
                zip_with(runs, _number_occurrences(runs), _rehash_kmer)
            ),
        )

    def _least_kmers(self, kmers: Column) -> Column:
        """Select the smallest k-mers under each coordinate's permutation.

        K-mers are bucketed by hash prefix. Each coordinate ranks its own bucket first, then all
        other k-mers by a second hash, so a single sort covers every coordinate of a long text.
        """

        def get_bucket(kmer: Column) -> Column:
            return shiftrightunsigned(kmer, 64 - self.coordinate_bits).cast("int")

        def take_smallest(coordinate: Column, buckets: Column) -> Column:
            def fill_tuple(selected: Column) -> Column:
                others = F.filter(kmers, lambda _, i: buckets[i] != coordinate)
                ranked = sort_array(
                    transform(others, lambda x: _rehash_kmer(x, coordinate))
                )
                num_missing = self.tuple_size - size(selected)
                filled = concat(selected, F.slice(ranked, 1, num_missing))
                return when(num_missing == 0, selected).otherwise(filled)

            bucket_start = greatest(array_position(buckets, coordinate), lit(1)).cast(
                "int"
            )
            candidates = F.slice(kmers, bucket_start, self.tuple_size)
            return bind(
                F.filter(candidates, lambda x: get_bucket(x) == coordinate), fill_tuple
            )

        return bind(
            transform(kmers, get_bucket),
            lambda buckets: transform(
                self._coordinates, lambda c: take_smallest(c, buckets)
            ),
        )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute a text's fingerprint, encoded as eight hexadecimal digits per coordinate.

        Identical texts have identical fingerprints, and k-mer hash ties are broken by earliest
        position. A text with fewer than ``k`` tokens forms a single k-mer, and null is treated as
        an empty string. Long texts are not truncated, other columns are ignored, and empty input
        returns no rows.
        """

        def fingerprint_tokens(tokens: Column) -> Column:
            def hash_tuple(packed: Column) -> Column:
                positions = transform(
                    packed, lambda x: x.bitwiseAND(_POSITION_MASK).cast("int")
                )
                kmers = transform(
                    sort_array(positions), lambda i: self._kmer_hash(tokens, i)
                )
                digits = F.hex(
                    shiftrightunsigned(xxhash64(kmers), 64 - 4 * _HEX_DIGITS)
                )
                return lpad(digits, _HEX_DIGITS, "0")

            kmer_tuples = bind(self._numbered_kmers(tokens), self._least_kmers)
            return lower(array_join(transform(kmer_tuples, hash_tuple), ""))

        non_null_text = coalesce(text, lit(""))
        return bind(
            regexp_extract_all(non_null_text, lit(self.tokens), 0), fingerprint_tokens
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the fraction of matching coordinates in two fingerprints (1 for equal texts)."""
        pattern = lit(f".{{{_HEX_DIGITS}}}")
        left_coords, right_coords = (
            regexp_extract_all(col, pattern, 0) for col in (left, right)
        )
        matches = array_remove(
            zip_with(left_coords, right_coords, lambda a, b: a == b), False
        )
        return size(matches) / 2**self.coordinate_bits
