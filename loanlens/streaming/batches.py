"""Exactly-once writes of streaming micro-batches to versioned tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from loanlens.sources.versions import VersionedTable


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process everything that has arrived since the checkpoint, then stop."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def stream_to_table(
    stream: DataFrame,
    table: VersionedTable,
    write_batch: Callable[[DataFrame], None],
    mode: str = "append",
) -> DataFrame:
    """Write all available stream data to ``table`` and return the table's contents.

    ``write_batch`` must commit exactly one table version per batch. The version number is then used
    to detect whether a batch replayed after a restart has already been applied.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        next_batch_id = table.versions.next_number()
        if batch_id == next_batch_id:
            write_batch(batch_df)
        elif batch_id == next_batch_id - 1:
            # The batch is already committed, but must still be consumed to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"The checkpoint in {table.path} does not belong to its table"
            )

    run_available_now(
        stream.writeStream.outputMode(mode).foreachBatch(process_batch),
        f"{table.path}/_checkpoint",
    )
    return table.read()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row only in the batch where it first appears. Requires update mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. A row is new if its first and last batch timestamps match.
    """
    timestamped = stream.withColumn("_batch", current_timestamp())
    is_new = F.min("_batch") == F.max("_batch")
    return (
        timestamped.groupBy(*stream.columns)
        .agg(is_new.alias("_new"))
        .filter("_new")
        .drop("_new")
    )
