"""Atomic updates of Parquet data, with a cost that scales with the change rather than the table.

Each update is written to its own folder and becomes visible once an empty commit marker is created
for it. A failed update leaves no marker, so readers keep seeing the previous data. A single writer
is assumed. Nothing is deleted here; ``superseded`` lists the paths a retention job can remove.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from loanlens.operators.frames import create_local_df, union_by_name
from loanlens.operators.joins import lookup_join, with_group_aggregates
from loanlens.sources.files import Folder

_COMMIT_MARKER_DIR = "_committed"

# Updates per commit marker subfolder. Paging keeps listings small when finding the latest version.
_PAGE = 256

# Once a table has this many live versions, some are compacted before the next is added.
MAX_VERSIONS = 16

_BUCKET_COLUMN = "key_bucket"

Summary = Callable[[DataFrame], DataFrame]


class Version(NamedTuple):
    """A version covering the updates from ``first`` to ``number``, inclusive.

    ``buckets`` is the number of key hash buckets, or 0 if the data is not bucketed.
    """

    number: int
    first: int
    buckets: int
    path: str


class VersionedFolder:
    """Tracks the committed versions in a folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def _pages(self) -> list[int]:
        return [
            int(name)
            for name in self._folder.names(_COMMIT_MARKER_DIR)
            if name.isdigit()
        ]

    def _on_page(self, page: int) -> list[Version]:
        return [
            Version(*map(int, name.split("-")[:3]), f"{self._folder.path}/{name}")
            for name in self._folder.names(f"{_COMMIT_MARKER_DIR}/{page:08d}")
            if name[0].isdigit()
        ]

    def latest(self) -> Version | None:
        """Return the version written by the latest update, ignoring compactions, or None."""
        pages = filter(None, map(self._on_page, reversed(self._pages())))
        return max(next(pages, []), default=None)

    def live(self) -> list[Version]:
        """Return the minimal set of versions that covers all updates, oldest first."""
        list_page, versions = cache(self._on_page), []
        number = self.next_number() - 1
        while number >= 0:
            versions.append(
                min(v for v in list_page(number // _PAGE) if v.number == number)
            )
            number = versions[-1].first - 1
        return versions[::-1]

    def superseded(self) -> list[str]:
        """Return the paths of versions that new readers no longer need."""
        needed = {*self.live(), self.latest()}
        committed = (v for page in self._pages() for v in self._on_page(page))
        return [v.path for v in committed if v not in needed]

    def next_number(self) -> int:
        """Return the version number for the next update, starting at 0."""
        latest = self.latest()
        return latest.number + 1 if latest else 0

    @contextmanager
    def write(self, number: int, first: int, buckets: int = 0) -> Iterator[Version]:
        """Yield a new version, which is committed unless the block raises."""
        name = f"{number:010d}-{first:010d}-{buckets}-{uuid.uuid4().hex}"
        yield Version(number, first, buckets, f"{self._folder.path}/{name}")
        self._folder.touch(f"{_COMMIT_MARKER_DIR}/{number // _PAGE:08d}/{name}")

    @contextmanager
    def commit(self) -> Iterator[str]:
        """Yield the path of a new version that supersedes all earlier ones."""
        with self.write(self.next_number(), first=0) as version:
            yield version.path


class VersionedTable:
    """An initially empty table that supports atomic overwrites, appends and upserts.

    Overwrites and compactions are bucketed by key, with one bucket per shuffle partition, and
    sorted within each bucket. An update may store a summary in the same commit: a small table
    derived from the rows it has just written.

    Args:
        spark: The session used to read the table.
        path: The table's root folder.
        schema: The table schema.
        key: The non-null key columns used by ``lookup``.
        upsert: Whether ``add`` replaces existing rows with matching keys instead of appending.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        upsert: bool = True,
    ):
        self.path = path
        self.versions = VersionedFolder(spark, path)
        self._spark = spark
        self._schema = schema
        self._key = list(key)
        self._upserts = upsert and bool(key)

    def _bucket(self, num_buckets: int) -> Column:
        key_columns = [
            col(name).cast(self._schema[name].dataType) for name in self._key
        ]
        return pmod(xxhash64(*key_columns), lit(num_buckets)).cast("int")

    def _load(
        self, version: Version | None, bucket_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Read a version's rows, pruning to ``bucket_ids`` if given."""
        paths = [f"{version.path}/rows"] if version else []
        if version and version.buckets and bucket_ids is not None:
            rows_dir = Folder(self._spark, paths[0])
            partitions = {f"{_BUCKET_COLUMN}={bucket_id}" for bucket_id in bucket_ids}
            paths = [
                f"{rows_dir.path}/{name}"
                for name in rows_dir.names()
                if name in partitions
            ]
        if not paths:
            return create_local_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _combined(self, version_dfs: Sequence[DataFrame]) -> DataFrame:
        """Merge the rows of consecutive versions, applying upserts if enabled."""
        if len(version_dfs) <= 1 or not self._upserts:
            return union_by_name(version_dfs or [self._load(None)])
        base, *deltas = version_dfs
        changes = union_by_name(
            df.withColumn("_version", lit(i)) for i, df in enumerate(deltas)
        )
        # Join on a different expression from the grouping key to force a new shuffle.
        # Without it, adaptive query execution cannot split the base rows of a skewed key.
        join_key = struct(*self._key)
        changed_keys = (
            changes.select(self._key).distinct().select(join_key.alias("_changed"))
        )
        unchanged = base.join(changed_keys, join_key == col("_changed"), "left_anti")
        if len(deltas) > 1:
            with_max_version = with_group_aggregates(
                changes, self._key, F.max("_version").alias("_newest")
            )
            changes = with_max_version.filter(col("_version") == col("_newest"))
        return unchanged.unionByName(changes.drop("_version", "_newest"))

    def read(self) -> DataFrame:
        """Return a snapshot of the table, unaffected by later updates, without triggering a job."""
        return self._combined([self._load(v) for v in self.versions.live()])

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``keys_df``, reading only the matching buckets.

        ``keys_df`` should be materialized. Within a bucket, a range filter on the first key column
        lets the scan skip row groups.
        """
        versions = self.versions.live()
        leading_key = self._key[0]
        bucket_counts = sorted({v.buckets for v in versions} - {0})
        bucket_aggs = [
            collect_set(self._bucket(num_buckets)) for num_buckets in bucket_counts
        ]
        min_key, max_key, *bucket_ids = keys_df.agg(
            F.min(leading_key), F.max(leading_key), *bucket_aggs
        ).first()
        buckets_to_read = dict(zip(bucket_counts, bucket_ids))
        df = self._combined(
            [self._load(v, buckets_to_read.get(v.buckets)) for v in versions]
        )
        in_range_df = df.filter(col(leading_key).between(min_key, max_key))
        return lookup_join(
            in_range_df, keys_df.select(self._key), self._key, "left_semi"
        )

    def read_last(self) -> DataFrame:
        """Read the rows written by the latest update."""
        return self._load(self.versions.latest())

    def summary(self) -> DataFrame:
        """Read the summary stored by the latest update."""
        return self._spark.read.parquet(f"{self.versions.latest().path}/summary")

    def _write(
        self, df: DataFrame, version: Version, summarize: Summary | None = None
    ) -> None:
        writer = df.write
        if version.buckets:
            bucketed_df = df.withColumn(_BUCKET_COLUMN, self._bucket(version.buckets))
            # Unlike a repartition, a rebalance splits a skewed bucket across several tasks.
            sorted_df = bucketed_df.hint(
                "rebalance", _BUCKET_COLUMN
            ).sortWithinPartitions(_BUCKET_COLUMN, *self._key)
            writer = sorted_df.write.partitionBy(_BUCKET_COLUMN)
        writer.parquet(f"{version.path}/rows")
        if summarize:
            summarize(self._load(version)).write.parquet(f"{version.path}/summary")

    def _bucket_count(self) -> int:
        return (
            int(self._spark.conf.get("spark.sql.shuffle.partitions"))
            if self._key
            else 0
        )

    def replace(self, df: DataFrame, summarize: Summary | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from this table."""
        with self.versions.write(
            self.versions.next_number(), 0, self._bucket_count()
        ) as version:
            self._write(df, version, summarize)

    def _merge_small_versions(self) -> None:
        """Compact versions, starting at the oldest that is no larger than all later ones combined.

        This avoids rewriting a large version until its accumulated changes have reached its size.
        """
        versions = self.versions.live()
        if len(versions) < MAX_VERSIONS:
            return
        sizes = [Folder(self._spark, v.path).size("rows") for v in versions]
        start_indices = (
            i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])
        )
        to_merge = versions[next(start_indices, len(versions) - 2) :]
        with self.versions.write(
            to_merge[-1].number, to_merge[0].first, self._bucket_count()
        ) as target:
            self._write(self._combined([self._load(v) for v in to_merge]), target)

    def add(self, df: DataFrame, summarize: Summary | None = None) -> None:
        """Append or upsert ``df``. Only its rows are written, apart from occasional compaction."""
        self._merge_small_versions()
        number = self.versions.next_number()
        with self.versions.write(number, first=number) as version:
            self._write(df, version, summarize)


def get_or_create_table(path: str, df: DataFrame, key: Sequence[str]) -> VersionedTable:
    """Return the table at ``path``, creating it from ``df`` if it does not exist yet."""
    table = VersionedTable(df.sparkSession, path, df.schema, key)
    if not table.versions.latest():
        table.replace(df)
    return table
