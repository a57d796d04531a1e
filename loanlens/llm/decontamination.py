"""Detect benchmark contamination in training text with spaced seeds (Ma, Tromp and Li, 2002).

A seed hashes only some of the words in a window, so it tolerates substitutions in the others.
Document seeds are joined with benchmark seeds, and each hit is verified by comparing the
surrounding words. A size-capped Bloom filter drops nearly all seeds during the scan, so the texts
are read once and never shuffled.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    col,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    transform,
    when,
    zip_with,
)

from loanlens.functions.general import bind
from loanlens.llm.texts import (
    normalize_words,
    map_texts,
    hash_windows,
    with_struct_fields,
    hash_words,
)
from loanlens.operators.joins import broadcast_if_small
from loanlens.sources.scratch import materialize, temporary_tables

# Hits are grouped into spans of this many start positions and emitted with the surrounding words.
_SPAN_WORDS = 64

# The Bloom filter probes three bits per seed and is capped at 32 MiB. A saturated filter affects
# only performance, not correctness.
_PROBE_SHIFTS = (36, 18, 0)
_BITS_PER_SEED = 256
_MAX_FILTER_BITS = 2**28

_SEED_FIELDS = "words: array<long>, seeds: array<long>, places: array<long>"


@dataclass(frozen=True)
class _SeedFilter:
    """A Bloom filter of seeds, with no false negatives."""

    bits: np.ndarray

    @classmethod
    def of(cls, seeds: DataFrame) -> "_SeedFilter":
        num_bits = min(
            2 ** (_BITS_PER_SEED * (seeds.count() + 1)).bit_length(), _MAX_FILTER_BITS
        )
        probes = [
            shiftrightunsigned("seed", n).bitwiseAND(num_bits - 1)
            for n in _PROBE_SHIFTS
        ]
        bit_indexes = seeds.select(explode(array(*probes)).alias("bit"))
        by_cell = bit_indexes.groupBy(shiftright("bit", 6).alias("cell"))
        bitmasks = by_cell.agg(
            expr("bit_or(shiftleft(1L, int(bit & 63))) AS bits")
        ).toArrow()
        bitset = np.zeros(num_bits // 64, "<i8")
        bitset[bitmasks["cell"].to_numpy()] = bitmasks["bits"].to_numpy()
        return cls(bitset.view(np.uint8))

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indexes of the seeds that the filter might contain."""
        indexes = np.arange(len(seeds))
        for shift in _PROBE_SHIFTS:
            bit = (seeds[indexes] >> shift) & (8 * len(self.bits) - 1)
            indexes = indexes[(self.bits[bit >> 3] >> (bit & 7)) & 1 == 1]
        return indexes


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria, and seed masks guaranteed to detect every such overlap.

    Words are runs of letters and digits; case, punctuation and whitespace are ignored.

    Attributes:
        window: The number of consecutive benchmark item words that count as an overlap when
            found in a document.
        substitutions: The maximum number of substituted words within a window.
        min_words: The minimum item length. Shorter items are too common to indicate contamination
            and never match. Other items shorter than the window must match exactly and in full.
        masks: The seed patterns, with 1 for a hashed word and 0 for an ignored one.

    Raises:
        ValueError: If the masks could miss an overlap.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")

    def __post_init__(self) -> None:
        mask_placements = [
            {start + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(
                positions.isdisjoint(substituted) for positions in mask_placements
            ):
                raise ValueError(f"No mask survives substitutions at {substituted}")
        if min(map(len, self.masks)) > self.min_words:
            raise ValueError("No mask fits into the shortest item")

    def seeded(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a text's word hashes, its seeds, and the starting word position of each seed."""
        word_hashes = hash_words(normalize_words(text, "LMN").encode().split())
        seeds = [hash_windows(word_hashes, mask) for mask in self.masks]
        positions = np.concatenate([np.arange(len(mask_seeds)) for mask_seeds in seeds])
        return (
            word_hashes.view(np.int64),
            np.concatenate(seeds).view(np.int64),
            positions,
        )

    def stretches(self, text: str, known: _SeedFilter) -> list[tuple]:
        """Return (start, word hashes, seeds, positions) for each span around Bloom filter hits."""
        word_hashes, seeds, positions = self.seeded(text)
        hits_by_span: dict[int, list[int]] = {}
        hits = known.passing(seeds)
        for hit, span_id in zip(
            hits.tolist(), (positions[hits] // _SPAN_WORDS).tolist()
        ):
            hits_by_span.setdefault(span_id, []).append(hit)
        spans = []
        for idx in hits_by_span.values():
            start = max(positions[idx].min() - self.window, 0)
            end = positions[idx].max() + self.window
            spans.append((start, word_hashes[start:end], seeds[idx], positions[idx]))
        return spans

    def confirmed(self, match_flags: Column, item_length: Column) -> Column:
        """Return the positions in an alignment where the words match and are part of an overlap."""
        width = least(item_length, lit(self.window))
        min_matches = when(item_length < self.window, width).otherwise(
            width - self.substitutions
        )

        def match_window(start: Column) -> Column:
            positions = F.filter(
                sequence(start, start + width - 1), lambda i: match_flags[i]
            )
            return bind(
                positions, lambda matches: when(size(matches) >= min_matches, matches)
            )

        last_start = size(match_flags) - width
        starts = when(last_start >= 0, sequence(lit(0), last_start))
        return array_distinct(flatten(array_compact(transform(starts, match_window))))


def _prepare_benchmark_items(benchmark: DataFrame, config: SpacedSeeds) -> DataFrame:
    deduped = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    items = with_struct_fields(
        deduped, map_texts("text", config.seeded, f"struct<{_SEED_FIELDS}>")
    )
    eligible_items = items.filter(size("words") >= config.min_words).drop("text")
    return eligible_items.withColumn("item", monotonically_increasing_id())


def _explode_seeds(df: DataFrame, key: str, pos_col: str) -> DataFrame:
    return df.select(key, inline(arrays_zip("seeds", "places"))).toDF(
        key, "seed", pos_col
    )


def _verify_alignments(alignments: DataFrame, config: SpacedSeeds) -> DataFrame:
    """Return one row per verified ``word`` in a span. The item starts at word offset ``shift``."""
    start = col("start")
    shift = col("shift")
    item_length = size("item_text")
    first_pos = greatest(start, shift)
    length = (least(start + size("words"), shift + item_length) - first_pos).cast("int")
    match_flags = zip_with(
        F.slice("words", (first_pos - start + 1).cast("int"), length),
        F.slice("item_text", (first_pos - shift + 1).cast("int"), length),
        lambda doc_word, item_word: doc_word == item_word,
    )
    positions = explode(
        bind(match_flags, lambda flags: config.confirmed(flags, item_length))
    )
    keys = [
        "doc_id",
        "item",
        "item_id",
        "shift",
        item_length.cast("long").alias("item_words"),
    ]
    verified = alignments.select(
        *keys, first_pos.alias("first"), positions.alias("place")
    )
    return verified.withColumn("word", col("first") + col("place"))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per overlap between a document and a benchmark item (``item_id``, ``text``).

    The output columns are ``doc_id``, ``item_id``, ``item_words``, ``first_word`` and ``last_word``
    (zero-based positions in the document), and ``matched_words``. Null and empty texts never
    match. Items are deduplicated by text and reported under the lowest id. Rows with the same
    ``doc_id``, including null, count as one document. Long texts are searched in full and other
    columns are ignored. The result is empty if either input is empty.
    """
    spark = docs.sparkSession
    with temporary_tables(spark) as save_temp:
        items = save_temp(_prepare_benchmark_items(benchmark, config))
        item_seeds = _explode_seeds(items, "item", "item_place")
        bloom_bc = spark.sparkContext.broadcast(_SeedFilter.of(item_seeds))
        schema = f"array<struct<start: long, {_SEED_FIELDS}>>"
        spans_col = map_texts(
            "text", lambda text: config.stretches(text, bloom_bc.value), schema
        )
        spans = docs.select("doc_id", inline(spans_col))
        spans = save_temp(spans.withColumn("stretch", monotonically_increasing_id()))
        alignments = (
            _explode_seeds(spans, "stretch", "place")
            .join(broadcast_if_small(item_seeds), "seed")
            .select(
                "stretch", "item", (col("place") - col("item_place")).alias("shift")
            )
            .distinct()
            .join(spans.select("stretch", "doc_id", "start", "words"), "stretch")
            .join(
                items.select("item", "item_id", col("words").alias("item_text")), "item"
            )
        )
        overlaps = (
            _verify_alignments(alignments, config)
            .groupBy("doc_id", "item_id", "item_words", "item", "shift")
            .agg(
                F.min("word").alias("first_word"),
                F.max("word").alias("last_word"),
                count_distinct("word").alias("matched_words"),
            )
        )
        return materialize(overlaps.drop("item", "shift"), "overlaps")


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per input row, summarizing the ``find_overlaps`` results for its ``doc_id``.

    The metrics are ``contaminated``, ``n_overlaps``, total ``matched_words`` and the maximum
    ``item_share`` (the fraction of an item's words matched by a single overlap). Numeric metrics
    are zero for uncontaminated rows.
    """
    doc_stats = (
        find_overlaps(docs, benchmark, config)
        .groupBy(col("doc_id").alias("found_id"))
        .agg(
            count("*").alias("n_overlaps"),
            F.sum("matched_words").alias("matched_words"),
            F.max(col("matched_words") / col("item_words")).alias("item_share"),
        )
    )
    metric_cols = doc_stats.columns[1:]
    joined = docs.select("doc_id").join(doc_stats, expr("doc_id <=> found_id"), "left")
    is_contaminated = col("n_overlaps").isNotNull().alias("contaminated")
    return joined.select("doc_id", is_contaminated, *metric_cols).fillna(0, metric_cols)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop rows whose ``doc_id`` has any benchmark overlap, preserving all columns."""
    ids = find_overlaps(docs, benchmark, config).select("doc_id")
    return docs.join(
        broadcast_if_small(ids), docs["doc_id"].eqNullSafe(ids["doc_id"]), "anti"
    )
