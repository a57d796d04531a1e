"""Infer a regex validation rule for each string column.

Values are reduced to masks, in which ``A``, ``a`` and ``9`` stand for any ASCII upper-case letter,
lower-case letter and digit: ``Mar-2021`` has the mask ``Aaa-9999`` and, with runs collapsed, the
shape ``Aa-9``. A column covered by its common shapes gets an alternation of those shapes, with the
typical length of each run. Any other column, such as an ID or free text, gets a regex built from
its frequent characters and its common literal prefix and suffix.

The tables are scanned twice and no long strings are shuffled. The first pass counts shape hashes.
The second reduces each value to a short signature (a mask or a sample) that matches any learnable
pattern exactly when the original value does.
"""

import string
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from itertools import groupby, takewhile

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    inline,
    least,
    left,
    length,
    lit,
    rand,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    right,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
)

from loanlens.functions.general import bind, sum_or_zero
from loanlens.functions.patterns import to_java_regex
from loanlens.operators.cells import Cells
from loanlens.operators.frames import create_local_df
from loanlens.operators.profiling import select_text_columns
from loanlens.operators.rules import MATCH, PLAIN_TEXT_PATTERN
from loanlens.sources.scratch import materialize

# Use a shape-based pattern if the common shapes cover at least this share of the cells.
MIN_COVERAGE = 0.95

# Minimum frequencies for shapes and leading characters, and for run lengths and other characters,
# respectively. Anything rarer counts as a data entry error, so at most 100 shapes per column are
# collected to the driver.
MIN_SHAPE_SHARE = 0.01
MIN_DETAIL_SHARE = 0.002

# A prefix or suffix position is literal if at most this many characters cover this share of cells.
MAX_LITERALS_PER_POSITION = 2
MIN_LITERAL_COVERAGE = 0.98

HOLDOUT_FRACTION = 0.2

_CHAR_CLASSES = {"A": "A-Z", "a": "a-z", "9": "0-9"}
_MASK_SOURCE_CHARS = string.ascii_uppercase + string.ascii_lowercase + string.digits
_MASK_TARGET_CHARS = "A" * 26 + "a" * 26 + "9" * 10
_REGEX_METACHARS = set(r"\^$.|?*+-()[]{}")
_RUN_PATTERN = r"(?s)A++|a++|9++|."
_ASCII_SYMBOLS = {chr(code) for code in range(128) if not chr(code).isalnum()} | set(
    _CHAR_CLASSES
)
_NON_ASCII = "\x80"

# Cell counts for one position (or shape and position), keyed by observed character or run length.
Counts = dict[object, int]
_ANY_POSITION = 0


def _shape(text: Column) -> Column:
    for symbol, char_range in _CHAR_CLASSES.items():
        text = regexp_replace(text, f"[{char_range}]++", symbol)
    return text


def _shape_hash() -> Column:
    return xxhash64("column_id", _shape(col("text")))


def _distinct_mask_chars(text: Column) -> Column:
    """Return a string's distinct mask characters, mapping all non-ASCII to one placeholder."""
    masked = translate(
        regexp_replace(text, r"\P{ASCII}", _NON_ASCII),
        _MASK_SOURCE_CHARS,
        _MASK_TARGET_CHARS,
    )
    return sort_array(array_distinct(split(masked, "")))


def _find_common_shapes(cells_df: DataFrame, max_runs: int) -> dict[int, list[int]]:
    """Return the common shape hashes per column, omitting low-coverage and free-text columns."""
    run_count = length(_shape(col("text"))).alias("runs")
    shapes_df = cells_df.groupBy(
        "column_id", _shape_hash().alias("digest"), run_count
    ).count()
    totals_df = shapes_df.groupBy("column_id").agg(F.sum("count").alias("total"))
    share = col("count") / col("total")
    common_df = shapes_df.join(broadcast(totals_df), "column_id").filter(
        share >= MIN_SHAPE_SHARE
    )
    meets_thresholds = (F.sum(share) >= MIN_COVERAGE) & (F.max("runs") <= max_runs)
    rows = (
        common_df.groupBy("column_id")
        .agg(collect_list("digest"), meets_thresholds)
        .collect()
    )
    return {column_id: hashes for column_id, hashes, is_eligible in rows if is_eligible}


def _count_masks_and_samples(
    cells_df: DataFrame, affix_chars: int, max_runs: int, seed: int
) -> DataFrame:
    """Count cells by ``mask``, or else by a ``sample`` of their prefix, mask characters and suffix.

    Both are null for a rare shape in a shape-based column, since no pattern will match that cell.
    """
    common_shapes = _find_common_shapes(cells_df, max_runs)
    text = col("text")
    common_hashes = [
        shape_hash for hashes in common_shapes.values() for shape_hash in hashes
    ]
    has_shapes = col("column_id").isin(*common_shapes)
    affix_len = lit(affix_chars)
    shortened = concat(
        left(text, affix_len),
        array_join(_distinct_mask_chars(text), ""),
        right(text, affix_len),
    )
    sample = when(length(text) > 2 * affix_chars, shortened).otherwise(text)
    is_common = has_shapes & _shape_hash().isin(common_hashes)
    signature_cols = {
        "mask": when(
            is_common, translate(text, _MASK_SOURCE_CHARS, _MASK_TARGET_CHARS)
        ),
        "sample": when(~has_shapes, sample),
        "is_plain": text.rlike(to_java_regex(PLAIN_TEXT_PATTERN)),
    }
    signatures_df = cells_df.withColumns(
        {**signature_cols, "held_out": rand(seed) < HOLDOUT_FRACTION}
    )
    return signatures_df.groupBy("column_id", *signature_cols).agg(
        count_if(~col("held_out")).alias("learned"), F.count("*").alias("total")
    )


def _collect_pattern_stats(signatures_df: DataFrame, affix_chars: int) -> list[Row]:
    """Collect cell counts by run length within each shape, or by character at each position.

    Character positions (``place``) count from 1 at the start and from -1 at the end. A null
    position holds the total cell count.
    """

    def build_feature(pos: Column, value: Column) -> Column:
        return struct(
            pos.cast("int").alias("place"), value.cast("string").alias("found")
        )

    def extract_char_features(sample: Column) -> Column:
        affix_len = least(length(sample), lit(affix_chars))
        positions = array_remove(sequence(-affix_len, affix_len), _ANY_POSITION)
        return concat(
            transform(
                positions, lambda pos: build_feature(pos, sample.substr(pos, lit(1)))
            ),
            transform(
                _distinct_mask_chars(sample),
                lambda symbol: build_feature(lit(_ANY_POSITION), symbol),
            ),
        )

    runs = regexp_extract_all("mask", lit(_RUN_PATTERN), 0)
    length_features = transform(runs, lambda run, pos: build_feature(pos, length(run)))
    char_features = bind(
        regexp_replace("sample", r"\P{ASCII}", _NON_ASCII), extract_char_features
    )
    total_marker = build_feature(lit(None), lit(None))
    features = array_append(
        coalesce(length_features, char_features, array()), total_marker
    )
    shapes_df = signatures_df.withColumn("shape", _shape(col("mask")))
    features_df = shapes_df.select(
        "column_id", "shape", "learned", "total", inline(features)
    )
    sums = [F.sum(name).alias(name) for name in ("learned", "total")]
    return (
        features_df.groupBy("column_id", "shape", "place", "found").agg(*sums).collect()
    )


def _escape_literal(character: str) -> str:
    if character < " " or character == "\x7f":
        return f"\\x{ord(character):02x}"
    return "\\" + character if character in _REGEX_METACHARS else character


def _members(symbols: Collection[str]) -> str:
    """Build a character class body, collapsing long runs of consecutive characters into ranges."""
    literals = sorted(set(symbols) - set(_CHAR_CLASSES))
    parts = [
        char_range for symbol, char_range in _CHAR_CLASSES.items() if symbol in symbols
    ]
    for _, run in groupby(enumerate(literals), lambda pair: ord(pair[1]) - pair[0]):
        escaped = [_escape_literal(character) for _, character in run]
        parts += [escaped[0], "-", escaped[-1]] if len(escaped) > 3 else escaped
    return "".join(parts)


def _build_char_class(symbols: Collection[str]) -> str:
    if _NON_ASCII not in symbols:
        return f"[{_members(symbols)}]"
    excluded = _members(_ASCII_SYMBOLS.difference(symbols))
    return f"[^{excluded}]" if excluded else r"[\s\S]"


def _filter_frequent(counts: Counts, min_count: float) -> list:
    return sorted(value for value, count in counts.items() if count >= min_count)


def _build_shapes_pattern(shapes: Mapping[str, Mapping[int | None, Counts]]) -> str:
    def iter_regex_tokens(shape: str) -> Iterable[str]:
        for pos, symbol in enumerate(shape):
            counts = shapes[shape][pos]
            lengths = [
                *map(
                    int,
                    _filter_frequent(counts, sum(counts.values()) * MIN_DETAIL_SHARE)
                    or counts,
                )
            ]
            quantifier = ",".join(map(str, sorted({min(lengths), max(lengths)})))
            atom = (
                f"[{_CHAR_CLASSES[symbol]}]"
                if symbol in _CHAR_CLASSES
                else _escape_literal(symbol)
            )
            yield atom if quantifier == "1" else f"{atom}{{{quantifier}}}"

    shapes_by_frequency = sorted(
        shapes, key=lambda shape: (-shapes[shape][None][None], shape)
    )
    return f"^(?:{'|'.join(''.join(iter_regex_tokens(shape)) for shape in shapes_by_frequency)})$"


def _infer_affix(position_counts: Sequence[Counts], cell_count: int) -> list[str]:
    """Infer a prefix or suffix's literal tokens, outermost first, or else one character class."""

    def build_literal_token(counts: Counts) -> str:
        frequent_chars = _filter_frequent(counts, cell_count * MIN_SHAPE_SHARE / 2)
        is_candidate = (
            len(frequent_chars) <= MAX_LITERALS_PER_POSITION
            and _NON_ASCII not in frequent_chars
        )
        if (
            not is_candidate
            or sum(map(counts.get, frequent_chars)) < cell_count * MIN_LITERAL_COVERAGE
        ):
            return ""
        escaped = "".join(map(_escape_literal, frequent_chars))
        return escaped if len(frequent_chars) == 1 else f"[{escaped}]"

    class_counts: Counts = defaultdict(int)
    for character, count in position_counts[0].items():
        class_counts[
            character.translate(str.maketrans(_MASK_SOURCE_CHARS, _MASK_TARGET_CHARS))
        ] += count
    fallback_class = _build_char_class(
        _filter_frequent(class_counts, cell_count * MIN_SHAPE_SHARE)
    )
    return [*takewhile(bool, map(build_literal_token, position_counts))] or [
        fallback_class
    ]


def _build_alphabet_pattern(position_counts: Mapping[int | None, Counts]) -> str:
    cell_count = position_counts[None][None]
    positions = range(1, max(filter(None, position_counts)) + 1)
    prefix = _infer_affix([position_counts[pos] for pos in positions], cell_count)
    suffix = _infer_affix([position_counts[-pos] for pos in positions], cell_count)
    char_class = _build_char_class(
        _filter_frequent(position_counts[_ANY_POSITION], cell_count * MIN_DETAIL_SHARE)
    )
    # Use a lookahead so that the prefix and suffix can overlap in short values.
    return f"^(?={''.join(prefix)}){char_class}*{''.join(reversed(suffix))}$"


def _fit_patterns(stats: Sequence[Row], weight_col: str) -> dict[int, tuple[str, str]]:
    """Return each column's method and regex, fitted to the cell counts in ``weight_col``."""
    stats_by_column = defaultdict(lambda: defaultdict(lambda: defaultdict(dict)))
    for row in stats:
        if row[weight_col]:
            stats_by_column[row.column_id][row.shape][row.place][row.found] = row[
                weight_col
            ]
    patterns = {}
    for column_id, shapes in stats_by_column.items():
        char_stats = shapes.pop(None, {})
        if shapes:
            patterns[column_id] = "shapes", _build_shapes_pattern(shapes)
        elif _ANY_POSITION in char_stats:
            patterns[column_id] = "alphabet", _build_alphabet_pattern(char_stats)
    return patterns


def learn_patterns(
    tables: Mapping[str, DataFrame],
    affix_chars: int = 8,
    max_runs: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Propose one regex rule for each raw string column that has non-missing values.

    The ``regex`` is fitted to all cells. To measure how well it generalises, the fit is repeated
    with a random 20% held out. ``match_rate`` is the share of the holdout set that the refitted
    pattern matches, and ``plain_match_rate`` the share that the plain-text pattern matches.

    Args:
        tables: The raw tables by dataset name.
        affix_chars: The maximum length of a literal prefix or suffix in a pattern.
        max_runs: The maximum number of runs in a common shape. A column that exceeds it is treated
            as free text and gets a character-based pattern, since matching such a long shape
            could overflow the stack.
        seed: The random seed for the holdout split.
    """
    cells = Cells(select_text_columns(tables))
    signatures_df = materialize(
        _count_masks_and_samples(cells.present(), affix_chars, max_runs, seed),
        "stand-ins",
    )
    stats = _collect_pattern_stats(signatures_df, affix_chars)
    train_regexes = {
        column_id: to_java_regex(fit[1])
        for column_id, fit in _fit_patterns(stats, "learned").items()
    }
    patterns_df = create_local_df(
        signatures_df.sparkSession,
        [
            (column_id, *fit, train_regexes.get(column_id))
            for column_id, fit in _fit_patterns(stats, "total").items()
        ],
        "column_id int, method string, regex string, trial string",
    )
    holdout_count = col("total") - col("learned")

    def compute_match_rate(is_match: Column) -> Column:
        return try_divide(
            sum_or_zero(when(is_match, holdout_count)), F.sum(holdout_count)
        )

    scored_df = (
        signatures_df.join(broadcast(patterns_df), "column_id")
        .groupBy("column_id", lit(MATCH).alias("rule"), "regex", "method")
        .agg(
            F.sum("learned").alias("learned_count"),
            F.sum(holdout_count).alias("held_out_count"),
            compute_match_rate(regexp_like(coalesce("mask", "sample"), "trial")).alias(
                "match_rate"
            ),
            compute_match_rate(col("is_plain")).alias("plain_match_rate"),
        )
    )
    return cells.labelled(scored_df).drop("stored_type")
