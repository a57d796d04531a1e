"""Per-key state transitions and validity periods, with skew handling for hot keys."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lead, max_by, min_by

from loanlens.operators.cleaning import drop_null_keys
from loanlens.operators.frames import union_by_name
from loanlens.operators.joins import build_hot_key_predicate, null_safe_join
from loanlens.operators.ordering import (
    RANGE_PARTITION_COLUMN,
    with_range_partition_id,
    get_latest_per_key,
)


@dataclass(frozen=True)
class Timeline:
    """The column names that define a time series of state reports.

    Reports with a null time or state are ignored.

    Attributes:
        key: The column that identifies the entity.
        time: The column with the observation time.
        state: The column with the observed state.
        tiebreak: The column used to deduplicate reports with the same key and time. The report
            with the highest value is kept.
    """

    key: str
    time: str
    state: str
    tiebreak: str

    def moves(self, reports_df: DataFrame) -> DataFrame:
        """Return every report except each key's first, with its ``previous_state``."""
        history_df = union_by_name(self._traced_parts(reports_df))
        return drop_null_keys(history_df, ["previous_state"]).select(
            *reports_df.columns, "previous_state"
        )

    def periods(self, reports_df: DataFrame) -> DataFrame:
        """Collapse consecutive same-state reports into periods, valid until the next one starts."""
        return union_by_name(
            history_df.groupBy(self.key, col("period_no").cast("int"), self.state).agg(
                F.min(self.time).alias("valid_from"),
                max_by("next_time", self.time).alias("valid_to"),
                count("*").alias("report_count"),
            )
            for history_df in self._traced_parts(reports_df)
        )

    def _traced_parts(self, reports_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the deduplicated reports with ``previous_state``, ``next_time`` and ``period_no``.

        Non-skewed keys are shuffled once, by key, and later steps reuse that partitioning. Hot
        keys are range-partitioned by time, windowed per partition and then adjusted across
        partition boundaries.
        """
        valid_df = drop_null_keys(reports_df, [self.time, self.state])
        is_hot = build_hot_key_predicate(valid_df, [self.key])
        if is_hot is not None:
            hot_df = with_range_partition_id(
                self._counted(valid_df.filter(is_hot)), [self.key, self.time]
            )
            yield self._link_slices(self._trace(hot_df, RANGE_PARTITION_COLUMN))
            valid_df = valid_df.filter(~is_hot)
        yield self._trace(self._counted(valid_df.repartition(self.key)))

    def _counted(self, reports_df: DataFrame) -> DataFrame:
        return get_latest_per_key(reports_df, [self.key, self.time], [self.tiebreak])

    def _trace(self, reports_df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(self.key, *partition_cols).orderBy(self.time)
        lag_lead_cols = {
            "previous_state": lag(self.state).over(window),
            "next_time": lead(self.time).over(window),
        }
        is_period_start = ~col(self.state).eqNullSafe(col("previous_state"))
        return reports_df.withColumns(lag_lead_cols).withColumn(
            "period_no", F.sum(is_period_start.cast("int")).over(window)
        )

    def _link_slices(self, history_df: DataFrame) -> DataFrame:
        """Adjust window results across range partitions, using a summary row per key and range."""
        summary_df = history_df.groupBy(self.key, RANGE_PARTITION_COLUMN).agg(
            F.min(self.time).alias("first_time"),
            min_by(self.state, self.time).alias("first_state"),
            max_by(self.state, self.time).alias("last_state"),
            F.max("period_no").alias("periods"),
        )
        window = Window.partitionBy(self.key).orderBy(RANGE_PARTITION_COLUMN)
        continues_period = (
            col("first_state").eqNullSafe(col("_state_before")).cast("int")
        )
        cumulative_periods = F.sum(col("periods") - continues_period).over(window)
        boundaries_df = summary_df.withColumn(
            "_state_before", lag("last_state").over(window)
        ).select(
            self.key,
            RANGE_PARTITION_COLUMN,
            "_state_before",
            lead("first_time").over(window).alias("_time_after"),
            (cumulative_periods - col("periods")).alias("_periods_before"),
        )
        return null_safe_join(
            history_df, boundaries_df, [self.key, RANGE_PARTITION_COLUMN], "inner"
        ).withColumns(
            {
                "previous_state": coalesce("previous_state", "_state_before"),
                "next_time": coalesce("next_time", "_time_after"),
                "period_no": col("period_no") + col("_periods_before"),
            }
        )
