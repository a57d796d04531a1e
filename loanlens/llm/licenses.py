"""License notice detection using an exact set-similarity join (Xiao et al., 2008).

Texts are split into overlapping blocks of words. A block matches a template if it contains enough
of the template's distinct words, so a notice is detected even if it was wrapped, reordered or
slightly reworded. Words are sorted by ascending corpus frequency, and prefix, length and positional
filters prune nearly all blocks without false negatives. Only built-in Spark functions are used,
and the texts are read once and never shuffled.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_position,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exists,
    explode,
    flatten,
    forall,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    nvl,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from loanlens.functions.general import bind, evaluate_once, constant
from loanlens.llm.license_notices import PHRASES, TEMPLATES
from loanlens.sources.scratch import materialize

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _tokenize_notice(notice: str) -> list[str]:
    return re.findall(_WORD_PATTERN, notice.encode().lower().decode())


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


@dataclass(frozen=True)
class LicenseScanner:
    """Detects licenses by exact phrase matching and fuzzy template matching.

    Attributes:
        templates: Mapping from notice template to license label.
        phrases: Mapping from exact-match phrase to license label.
        min_percent: Minimum percentage of a template's distinct words that a block must contain.
        stride: Number of words between block starts. Blocks are twice this long, so any passage of
            up to ``stride`` + 1 words fits within one block. Templates must not exceed that length.
    """

    templates: Mapping[str, str] = field(default_factory=TEMPLATES.copy)
    phrases: Mapping[str, str] = field(default_factory=PHRASES.copy)
    min_percent: int = 90
    stride: int = 24

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be 1 to 100")
        if not all(map(_tokenize_notice, [*self.templates, *self.phrases])):
            raise ValueError("Every template and phrase needs a word")
        if any(
            len(_tokenize_notice(notice)) > self.stride + 1 for notice in self.templates
        ):
            raise ValueError("A template is longer than the stride allows")

    @property
    def _vocabulary(self) -> list[str]:
        return sorted(
            {word for notice in self.templates for word in _tokenize_notice(notice)}
        )

    def _places(self, words: Column) -> Column:
        """Return the ``start`` offset and ``label`` of every phrase match."""
        records = [
            {"words": _tokenize_notice(text), "label": label}
            for text, label in self.phrases.items()
        ]
        phrases = constant(
            records, "array<struct<words: array<string>, label: string>>"
        )

        def has_all_words(phrase: Column) -> Column:
            return forall(phrase["words"], lambda word: array_contains(words, word))

        def find_occurrences(phrase: Column) -> Column:
            starts = F.filter(
                sequence(lit(0), F.size(words) - 1),
                lambda pos: F.slice(words, pos + 1, F.size(phrase["words"]))
                == phrase["words"],
            )
            label = phrase["label"].alias("label")
            return transform(
                starts, lambda pos: struct(pos.cast("long").alias("start"), label)
            )

        return flatten(transform(F.filter(phrases, has_all_words), find_occurrences))

    def _blocks(self, words: Column) -> Column:
        """Split words into overlapping blocks, each reduced to its distinct vocabulary words."""

        def get_vocabulary_words(start: Column) -> Column:
            half = F.slice(words, start, self.stride)
            return F.filter(half, lambda word: word.isin(self._vocabulary))

        def merge_adjacent(halves: Column) -> Column:
            first_halves = F.slice(halves, 1, greatest(F.size(halves) - 1, lit(1)))
            return transform(
                first_halves,
                lambda half, i: array_union(half, nvl(get(halves, i + 1), half)),
            )

        starts = sequence(lit(1), greatest(F.size(words), lit(1)), lit(self.stride))
        return bind(transform(starts, get_vocabulary_words), merge_adjacent)

    def _digest(self, docs: DataFrame) -> DataFrame:
        """Materialize each document's word count, phrase matches, blocks and unique ``row`` id."""
        lowered = translate(coalesce("text", lit("")), ascii_uppercase, ascii_lowercase)
        tokens = evaluate_once(
            regexp_extract_all(lowered, lit(_WORD_PATTERN), 0)
        ).alias("words")
        words = col("words")
        doc_features = docs.select("doc_id", tokens).select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            F.size(words).cast("long").alias("n_words"),
            self._places(words).alias("places"),
            self._blocks(words).alias("blocks"),
        )
        return materialize(doc_features, "license-blocks")

    def _rarest_first(self, blocks: DataFrame) -> list[str]:
        """Sort template words by ascending block frequency. Only their counts are collected."""
        counts = dict(blocks.select(explode("words")).groupBy("col").count().collect())
        return sorted(self._vocabulary, key=lambda word: counts.get(word, 0))

    def _prefix_index(self, sorted_words: list[str]) -> list[dict]:
        """Index each template by its rarest words; any match must contain at least one of them."""
        rank_by_word = {word: rank for rank, word in enumerate(sorted_words, 1)}
        entries = []
        for notice, label in self.templates.items():
            ranks = sorted({rank_by_word[word] for word in _tokenize_notice(notice)})
            min_overlap = -(-len(ranks) * self.min_percent // 100)
            entry = {
                "template": notice,
                "label": label,
                "wanted": ranks,
                "needed": min_overlap,
            }
            entries += [
                entry | {"rank": rank} for rank in ranks[: len(ranks) - min_overlap + 1]
            ]
        return entries

    def _join(self, doc_features: DataFrame) -> DataFrame:
        blocks = doc_features.select(
            "row", "doc_id", posexplode("blocks").alias("block", "words")
        )
        sorted_words = self._rarest_first(blocks)
        entries = self._prefix_index(sorted_words)
        fields = "template: string, label: string, wanted: array<long>, needed: int, rank: long"
        index_rows = inline(constant(entries, f"array<struct<{fields}>>"))
        index = doc_features.sparkSession.range(1, numPartitions=1).select(index_rows)

        prefix_words = sorted({sorted_words[entry["rank"] - 1] for entry in entries})
        vocabulary = constant(sorted_words, "array<string>")
        ranks = sort_array(
            transform("words", lambda word: array_position(vocabulary, word))
        )
        probes = (
            blocks.filter(exists("words", lambda word: word.isin(prefix_words)))
            .select("row", "doc_id", "block", evaluate_once(ranks).alias("ranks"))
            .select("*", posexplode("ranks").alias("position", "rank"))
        )
        size = F.size("ranks")
        min_overlap = col("needed")
        # A template has min_overlap - 1 words after its prefix, all ranked after the last hit.
        max_overlap = col("hits") + least(size - col("last_hit") - 1, min_overlap - 1)
        return (
            probes.join(broadcast(index), "rank")
            .filter(size >= min_overlap)
            .groupBy(
                "row",
                "doc_id",
                "block",
                "ranks",
                "template",
                "label",
                "wanted",
                "needed",
            )
            .agg(count("*").alias("hits"), F.max("position").alias("last_hit"))
            .filter(max_overlap >= min_overlap)
            .withColumn("shared", array_intersect("ranks", "wanted"))
            .filter(F.size("shared") >= min_overlap)
            .withColumn("containment", F.size("shared") / F.size("wanted"))
        )

    def matches(self, docs: DataFrame) -> DataFrame:
        """Return every (block, template) pair that meets the containment threshold.

        The output columns are ``doc_id``, ``block_start`` (0-based word offset), ``template``,
        ``label`` and ``containment``. Duplicate input rows produce duplicate matches.
        """
        start = (col("block").cast("long") * self.stride).alias("block_start")
        template_matches = self._join(self._digest(docs))
        return template_matches.select(
            "doc_id", start, "template", "label", "containment"
        )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return one row of detected licenses per input row, including null and duplicate ids.

        ``n_base`` is the number of phrase matches, ``first_word`` and ``last_word`` are their
        minimum and maximum start offsets, and ``base_labels`` lists their labels. ``labels`` also
        includes template labels, unless the same block matches a more specific template (e.g. the
        Lesser GPL supersedes the GPL). ``score`` is the highest containment, or 1 for a phrase
        match. Texts with no matches, including null and empty texts, have empty labels, null
        offsets and score 0. Long texts are scanned in full, tied templates are all reported, other
        columns are ignored, and empty input produces empty output.
        """
        doc_features = self._digest(docs)
        shared = col("shared")

        def is_more_specific(other: Column) -> Column:
            return (F.size(other) > F.size(shared)) & (
                F.size(array_except(shared, other)) == 0
            )

        template_matches = (
            self._join(doc_features)
            .withColumn(
                "rivals", collect_list(shared).over(Window.partitionBy("row", "block"))
            )
            .filter(~exists("rivals", is_more_specific))
            .groupBy("row")
            .agg(
                collect_set("label").alias("found"), F.max("containment").alias("best")
            )
        )
        phrase_labels = col("places.label")
        return doc_features.join(template_matches, "row", "left").select(
            "doc_id",
            "n_words",
            F.size("places").cast("long").alias("n_base"),
            array_min("places.start").alias("first_word"),
            array_max("places.start").alias("last_word"),
            _format_labels(phrase_labels).alias("base_labels"),
            _format_labels(
                concat(phrase_labels, coalesce("found", phrase_labels))
            ).alias("labels"),
            when(F.size("places") > 0, 1.0)
            .otherwise(nvl("best", lit(0.0)))
            .alias("score"),
        )
