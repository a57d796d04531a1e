"""Near-duplicate clustering using circulant MinHash, LSH banding and exact Jaccard verification.

Buckets are never capped or expanded into all pairs:

1. Exact duplicates are linked to one canonical row, and only that row is bucketed.
2. Each text in a bucket is verified against the bucket's hub, its most representative member.
3. If a bucket still spans multiple components, its texts go through an exact prefix filter, which
   generates only the cross-component candidate pairs that can still meet the threshold.

As a result, two similar texts end up in the same component whenever they share a band.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    min_by,
    monotonically_increasing_id,
    row_number,
    sha2,
    struct,
    unhex,
)

from loanlens.llm.shingles import CirculantMinHash
from loanlens.llm.texts import map_texts, sanitize_text, with_struct_fields
from loanlens.operators.components import connected_components
from loanlens.operators.joins import broadcast_if_small, with_group_aggregates
from loanlens.sources.scratch import materialize, temporary_tables

Store = Callable[[DataFrame], DataFrame]


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return each duplicate's ``row`` and ``doc_id``, with the first copy's id as ``other_id``."""
    first = F.min(struct("doc_id", "row")).alias("first")
    grouped = with_group_aggregates(
        sketches.select("row", "doc_id", "digest"), ["digest"], first
    )
    duplicates = grouped.filter(col("row") != col("first.row"))
    return duplicates.select("row", "doc_id", col("first.doc_id").alias("other_id"))


def _find_shared_buckets(sketches: DataFrame, store: Store) -> DataFrame:
    """Return ``row``, ``bucket``, ``size`` and ``hub`` for buckets with at least two texts.

    The hub is the member with the largest total bucket size. Among edited copies this is the least
    edited one; among texts that share a passage it is the one with the least other content.
    """
    members = sketches.select("row", explode("buckets").alias("bucket"))
    sizes = store(
        members.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    total_size = F.sum("size").over(Window.partitionBy("row")).alias("company")
    shared = store(
        members.join(broadcast_if_small(sizes), "bucket").select("*", total_size)
    )
    hub = F.max(struct("company", "row"))["row"].alias("hub")
    return store(with_group_aggregates(shared, ["bucket"], hub).drop("company"))


def _verified(
    pairs: DataFrame, suspects: DataFrame, minhash: CirculantMinHash
) -> DataFrame:
    """Return ``doc_id`` and ``other_id`` for candidate pairs that pass the exact Jaccard check."""

    def filter_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(maxsize=2)(minhash.shingles)
        for batch in batches:
            is_similar = [
                minhash.are_similar(
                    get_shingles(text.as_py()), get_shingles(other_text.as_py())
                )
                for text, other_text in zip(batch["text"], batch["other_text"])
            ]
            yield batch.select(["doc_id", "other_id"]).filter(
                pa.array(is_similar, pa.bool_())
            )

    distinct_pairs = pairs.toDF("row", "other_row").distinct()
    other_texts = suspects.toDF("other_row", "other_id", "other_text")
    text_pairs = distinct_pairs.join(suspects, "row").join(other_texts, "other_row")
    return text_pairs.mapInArrow(
        filter_similar, text_pairs.select("doc_id", "other_id").schema
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return labelled.withColumn("component", coalesce("component", "doc_id"))


def _find_unresolved_bucket_members(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``row`` and ``component`` for multi-component buckets that have unverified pairs."""
    # A bucket of two has only one pair, which the hub comparison already verified.
    members = (
        buckets.filter("size > 2")
        .join(labels, "row")
        .select("row", "bucket", "component")
    )
    spans_components = (F.min("component") != F.max("component")).alias("divided")
    flagged = with_group_aggregates(members, ["bucket"], spans_components)
    return flagged.filter("divided").select("row", "component").distinct()


def _build_prefix_index(
    texts: DataFrame, minhash: CirculantMinHash, store: Store
) -> DataFrame:
    """Index each text by its rarest shingles; any similar text must share at least one of them.

    Shingles that occur only once are omitted. ``remaining`` is the number of the text's shingles
    from the current one onwards, in ascending frequency order.
    """
    hashes = map_texts(
        "text", lambda t: minhash.shingle_hashes(t).view(np.int64), "array<long>"
    )
    shingle_sets = store(texts.select("row", "component", hashes.alias("hashes")))
    size = F.size("hashes").cast("long").alias("size")
    shingles = shingle_sets.select(
        "row", "component", size, explode("hashes").alias("shingle")
    )
    shared_shingles = store(shingles.groupBy("shingle").count().filter("count > 1"))
    frequency_window = Window.partitionBy("row").orderBy(desc("count"), "shingle")
    return (
        shingles.join(broadcast_if_small(shared_shingles), "shingle")
        .withColumn("remaining", row_number().over(frequency_window).cast("long"))
        .filter(100 * col("remaining") >= minhash.min_percent * col("size"))
        .drop("count")
    )


def _find_cross_group_candidates(
    prefixes: DataFrame, min_percent: int, store: Store
) -> DataFrame:
    """Return cross-component row pairs that pass the prefix and positional filters.

    For each shingle, ``host`` is the component with the most texts. It is excluded from the probe
    side of the self-join, so members of a large component are never paired with each other.
    """

    def can_meet_threshold(overlap: Column, other_size: Column) -> Column:
        return (100 + min_percent) * overlap >= min_percent * (col("size") + other_size)

    component_stats = prefixes.groupBy("shingle", "component").agg(
        count("*").alias("texts"), F.min("size").alias("least_size")
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.max(struct("texts", "component"))["component"].alias("host"),
        F.min("least_size").alias("least_size"),
        count("*").alias("groups"),
    )
    entry_cols = ["row", "component", "size", "remaining"]
    entries = store(
        prefixes.join(store(shingle_stats.filter("groups > 1")), "shingle")
        .filter(can_meet_threshold(col("remaining"), col("least_size")))
        .select("shingle", "host", *entry_cols)
    )
    group = col("component")
    other_group = col("to.component")
    largest_group = col("host")
    return (
        entries.filter(group != largest_group)
        .join(entries.select("shingle", struct(*entry_cols).alias("to")), "shingle")
        .filter((other_group == largest_group) | (group < other_group))
        .filter(can_meet_threshold(least("remaining", "to.remaining"), col("to.size")))
        .select("row", col("to.row").alias("other_row"))
    )


def duplicate_groups(
    docs: DataFrame, minhash: CirculantMinHash = CirculantMinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the minimum id reachable through similar pairs, and only the document with
    that id is kept. Null texts and texts without words are never linked. Rows with a null id are
    not linked either; they have a null component and are kept. Rows that share an id are treated
    as one document, linked through any of its texts. Long texts are compared in full, the
    threshold is inclusive, other columns are ignored, and empty input produces empty output.
    """
    text = sanitize_text("text")
    texts = docs.select(
        "doc_id", text.alias("text"), unhex(sha2(text, 256)).alias("digest")
    )
    sketch = map_texts("text", minhash.sketch, "n_shingles long, buckets array<long>")
    with temporary_tables(docs.sparkSession) as store:
        sketched = with_struct_fields(texts, sketch).drop("text")
        sketches = store(sketched.withColumn("row", monotonically_increasing_id()))
        eligible = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        exact_duplicates = store(_find_exact_duplicates(eligible))
        deduped = eligible.join(
            broadcast_if_small(exact_duplicates.select("row")), "row", "anti"
        )
        buckets = _find_shared_buckets(deduped, store)

        keys = store(
            eligible.select("row", "doc_id", "digest").join(buckets, "row", "semi")
        )
        candidate_texts = texts.join(broadcast_if_small(keys), ["doc_id", "digest"])
        candidates = store(candidate_texts.select("row", "doc_id", "text").distinct())
        hub_pairs = buckets.filter("row != hub").select("row", "hub")
        edges = _verified(hub_pairs, candidates, minhash).union(
            exact_duplicates.drop("row")
        )
        components = connected_components(edges)

        labels = _with_component(candidates.drop("text"), components)
        unresolved = store(_find_unresolved_bucket_members(buckets, labels))
        if not unresolved.isEmpty():
            unresolved_texts = candidates.join(broadcast_if_small(unresolved), "row")
            prefixes = store(_build_prefix_index(unresolved_texts, minhash, store))
            pairs = _find_cross_group_candidates(prefixes, minhash.min_percent, store)
            edges = store(_verified(pairs, candidates, minhash))
            if not edges.isEmpty():
                components = connected_components(edges.union(components))

        grouped = _with_component(sketches.select("doc_id", "n_shingles"), components)
        is_kept = col("doc_id").eqNullSafe(col("component")).alias("kept")
        columns = [
            "doc_id",
            "n_shingles",
            col("component").alias("component_id"),
            is_kept,
        ]
        return materialize(grouped.select(*columns), "duplicate-groups")


def drop_near_duplicates(
    docs: DataFrame, minhash: CirculantMinHash = CirculantMinHash()
) -> DataFrame:
    """Return the documents that ``duplicate_groups`` marks as kept, with all their columns.

    Rows that share a kept id are deduplicated to the one whose text sorts first.
    """
    groups = duplicate_groups(docs, minhash).filter("doc_id IS NOT NULL")
    id_counts = groups.groupBy("doc_id", "kept").count()
    duplicate_ids = materialize(
        id_counts.filter("NOT kept OR count > 1"), "duplicate-ids"
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(broadcast_if_small(ids), docs["doc_id"] == ids["doc_id"], how)

    unique_docs = filter_by_ids(duplicate_ids, "anti")
    repeated_ids = duplicate_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    rows = filter_by_ids(repeated_ids, "semi").select(struct("*").alias("whole"))
    first_row = min_by("whole", struct("whole.text")).alias("whole")
    return unique_docs.union(
        rows.groupBy("whole.doc_id").agg(first_row).select("whole.*")
    )
