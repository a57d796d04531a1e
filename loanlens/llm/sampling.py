"""Deterministic, size-bounded stratified sampling for classifier training."""

from collections.abc import Hashable
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    create_map,
    lit,
    pmod,
    xxhash64,
)

from loanlens.operators.frames import collect_if_small
from loanlens.operators.ordering import get_top_n_per_group

_DRAWS = 2**53


class LabelSample(NamedTuple):
    """Sampled keys with their labels, plus the row count per label in the full table."""

    keys: DataFrame
    totals: dict[Hashable, int]


def sample_per_label(
    df: DataFrame, key_col: str, label_col: str, size: int, max_labels: int
) -> LabelSample:
    """Sample the ``size`` distinct keys with the smallest hashes per label, ignoring nulls.

    The first pass computes counts per label so that the second can filter down to about twice the
    sample size before shuffling, regardless of label frequency.

    Raises:
        ValueError: If there are more than ``max_labels`` labels.
    """
    labelled_df = df.select(key_col, label_col).dropna()
    counts_df = labelled_df.groupBy(label_col).agg(
        count("*"), approx_count_distinct(key_col)
    )
    label_counts = collect_if_small(counts_df, max_labels)
    if label_counts is None:
        raise ValueError(f"{label_col} has more than {max_labels} different values")
    if not label_counts:
        return LabelSample(labelled_df, {})
    fractions = [
        (lit(label), lit((2 * size + 100) / num_keys))
        for label, _, num_keys in label_counts
    ]
    uniform_hash = pmod(xxhash64(key_col), lit(_DRAWS)) / _DRAWS
    candidates_df = labelled_df.filter(
        uniform_hash < create_map(*chain(*fractions))[col(label_col)]
    ).distinct()
    sampled_df = get_top_n_per_group(
        candidates_df, [label_col], [uniform_hash, key_col], size, "_rank"
    ).drop("_rank")
    return LabelSample(sampled_df, {label: total for label, total, _ in label_counts})
