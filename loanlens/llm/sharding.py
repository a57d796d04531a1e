"""Corpus sharding with extendible hashing (Fagin et al., 1979).

Each shard holds the documents that share a hash prefix. Only shards that exceed the byte limit
are split, using the next hash bit. As the corpus grows, shards that stay within the limit
therefore keep their names and documents.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    conv,
    count,
    explode,
    lit,
    lpad,
    octet_length,
    rpad,
    shiftright,
    shiftrightunsigned,
    substr,
    xxhash64,
)

from loanlens.functions.general import sum_or_zero
from loanlens.operators.frames import union_by_name
from loanlens.operators.joins import broadcast_if_small
from loanlens.sources.scratch import materialize, temporary_tables

DEFAULT_SHARD_BYTES = 32 * 2**20

HASH_BITS = 63

# Number of split levels resolved per pass over the document sizes.
_BITS_PER_PASS = 4

_SHARD_COLUMNS = ("shard", "local_depth", "shard_documents", "shard_bytes", "oversized")


def compute_routing_hash(doc_id: Column | str, text: Column | str) -> Column:
    """Hash both id and text to ``HASH_BITS`` bits, so duplicates in either one avoid skew."""
    return shiftrightunsigned(xxhash64(doc_id, text), 64 - HASH_BITS)


def count_text_bytes(text: Column | str) -> Column:
    """Return the UTF-8 byte length counted toward the shard limit, or 0 for null."""
    return coalesce(octet_length(text), lit(0)).cast("long")


def _get_hash_prefix(hash_col: Column | str, depth: Column | int) -> Column:
    return call_function("shiftright", hash_col, HASH_BITS - lit(depth))


def _compute_buckets(sizes_df: DataFrame, depths: range, max_bytes: int) -> DataFrame:
    """Aggregate non-empty buckets at each depth, flagging whether they and their parents split."""
    deepest_buckets_df = sizes_df.groupBy(_get_hash_prefix("hash", depths[-1])).agg(
        count("*").alias("shard_documents"),
        F.sum("n_bytes").alias("shard_bytes"),
        F.min("hash").alias("least"),
        F.max("hash").alias("greatest"),
    )
    buckets_df = (
        deepest_buckets_df.withColumn("local_depth", explode(lit(list(depths))))
        .groupBy(
            "local_depth", _get_hash_prefix("least", col("local_depth")).alias("prefix")
        )
        .agg(
            F.sum("shard_documents").alias("shard_documents"),
            F.sum("shard_bytes").alias("shard_bytes"),
            F.min("least").alias("least"),
            F.max("greatest").alias("greatest"),
        )
    )
    sibling_window = Window.partitionBy("local_depth", shiftright("prefix", 1))
    parent_splits = (F.sum("shard_bytes").over(sibling_window) > max_bytes) & (
        F.min("least").over(sibling_window) < F.max("greatest").over(sibling_window)
    )
    is_oversized = col("shard_bytes") > max_bytes
    return buckets_df.withColumns(
        {
            "oversized": is_oversized,
            "splits": is_oversized & (col("least") < col("greatest")),
            "reached": (col("local_depth") == 0) | parent_splits,
        }
    )


def shard_directory(
    docs_df: DataFrame, max_bytes: int = DEFAULT_SHARD_BYTES
) -> DataFrame:
    """Return one row per non-empty shard, with ``prefix`` and the columns ``assign_shards`` adds.

    The text is scanned once. Later passes read only document sizes, for buckets still to be split.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    routing_hash = compute_routing_hash("doc_id", "text").alias("hash")
    with temporary_tables(docs_df.sparkSession) as write_temp:
        sizes_df = write_temp(
            docs_df.select(routing_hash, count_text_bytes("text").alias("n_bytes"))
        )
        total_bytes = sizes_df.agg(sum_or_zero("n_bytes")).first()[0]
        min_depth, max_depth = 0, (total_bytes // max_bytes).bit_length()
        bucket_dfs = []
        while True:
            max_depth = min(max_depth + _BITS_PER_PASS, HASH_BITS)
            bucket_dfs.append(
                write_temp(
                    _compute_buckets(
                        sizes_df, range(min_depth, max_depth + 1), max_bytes
                    )
                )
            )
            to_split_df = bucket_dfs[-1].filter(
                col("splits") & (col("local_depth") == max_depth)
            )
            if to_split_df.isEmpty():
                break
            sizes_df = write_temp(
                sizes_df.join(
                    to_split_df,
                    _get_hash_prefix("hash", max_depth) == col("prefix"),
                    "semi",
                )
            )
            min_depth = max_depth + 1
        prefix_bits = lpad(F.bin("prefix"), col("local_depth"), lit("0"))
        shards_df = union_by_name(bucket_dfs).filter("reached AND NOT splits")
        directory_df = shards_df.withColumn("shard", concat(lit("h"), prefix_bits))
        return materialize(
            directory_df.select("prefix", *_SHARD_COLUMNS), "shard-directory"
        )


def _route_documents(docs_df: DataFrame, directory_df: DataFrame) -> DataFrame:
    # Every shard prefix has at least min_depth bits, so use those bits as the equi-join key.
    min_depth = directory_df.agg(F.min("local_depth")).first()[0] or 0
    depth = directory_df["local_depth"]
    prefix = directory_df["prefix"]
    unassigned_df = docs_df.drop(*_SHARD_COLUMNS)
    routing_hash = compute_routing_hash("doc_id", "text")
    key_matches = _get_hash_prefix(routing_hash, min_depth) == call_function(
        "shiftright", prefix, depth - min_depth
    )
    routed_df = unassigned_df.join(
        broadcast_if_small(directory_df),
        key_matches & (_get_hash_prefix(routing_hash, depth) == prefix),
    )
    return routed_df.drop(prefix)


def assign_shards(
    docs_df: DataFrame, max_bytes: int = DEFAULT_SHARD_BYTES
) -> DataFrame:
    """Add each document's ``shard`` (``h`` followed by the hash prefix) and shard statistics.

    The statistics are ``local_depth``, ``shard_documents``, ``shard_bytes`` and ``oversized``. A
    shard is oversized only if it cannot be split: it holds a single very long document, or only
    rows with identical id and text. Null ids and texts are routed like any other value, and null
    or empty texts count as zero bytes. All rows and all other columns are preserved. An empty
    input produces no shards.
    """
    return _route_documents(docs_df, shard_directory(docs_df, max_bytes))


def write_shards(
    docs_df: DataFrame, path: str, max_bytes: int = DEFAULT_SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard under ``shard=NAME`` in a new path and return the rows.

    Rows are partitioned by the leading bits of the shard name, giving about one task per shard.
    """
    directory_df = shard_directory(docs_df, max_bytes)
    routed_df = _route_documents(docs_df, directory_df)
    partition_bits = max(directory_df.count() - 1, 1).bit_length()
    partition_id = conv(rpad(substr("shard", lit(2)), partition_bits, "0"), 2, 10).cast(
        "int"
    )
    sorted_df = routed_df.repartitionById(
        2**partition_bits, partition_id
    ).sortWithinPartitions("shard", "doc_id")
    sorted_df.write.parquet(path, partitionBy="shard", compression="zstd")
    return docs_df.sparkSession.read.schema(routed_df.schema).parquet(path)
