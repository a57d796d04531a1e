"""Discovery of candidate join keys between datasets, based only on column values."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    inline,
    sort_array,
    struct,
)

from loanlens.operators.cells import VALUE_SLOTS, Cells
from loanlens.operators.profiling import count_values
from loanlens.sources.scratch import materialize


def compute_column_overlap(
    tables: Mapping[str, DataFrame],
    rename_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Compute value containment for each pair of overlapping columns from different datasets.

    To avoid pairwise column joins, each value is mapped to the set of columns that contain it.
    Identical sets are merged, so pairs are generated only from the few distinct sets (Kruse et al.,
    "Scaling Out the Discovery of Inclusion Dependencies", 2015). Missing values are ignored.

    Args:
        tables: Raw tables keyed by dataset name.
        rename_fn: Optional transform that rewrites ``column_name`` in the column metadata.
    """
    tables_with_columns = {
        name: table for name, table in tables.items() if table.columns
    }
    cells = Cells(tables_with_columns or {"": SparkSession.active().range(0)})
    column_counts = sort_array(collect_list(struct("column_id", "count"))).alias(
        "holders"
    )
    column_set_counts = materialize(
        count_values(cells.present())
        .groupBy(*VALUE_SLOTS)
        .agg(column_counts)
        .select(col("holders.column_id").alias("columns"), inline("holders"))
        .groupBy("column_id", "columns")
        .agg(count("*").alias("values"), F.sum("count").alias("rows")),
        "shared-values",
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("values", "rows")]
    totals = (
        column_set_counts.groupBy("column_id")
        .agg(*sum_exprs)
        .withColumn("id", col("column_id"))
    )
    column_stats = rename_fn(cells.labelled(totals)).withColumnRenamed(
        "id", "column_id"
    )
    column_pairs = column_set_counts.withColumn(
        "parent_id", explode("columns")
    ).groupBy("column_id", "parent_id")
    child, parent = (
        struct(*column_stats.columns).alias(side) for side in ("child", "parent")
    )
    return (
        column_pairs.agg(*sum_exprs)
        .join(column_stats.select("column_id", child), "column_id")
        .join(
            column_stats.select(col("column_id").alias("parent_id"), parent),
            "parent_id",
        )
        .filter("child.dataset_name != parent.dataset_name")
        .selectExpr(
            "child.dataset_name AS child_dataset",
            "child.column_name AS child_column",
            "parent.dataset_name AS parent_dataset",
            "parent.column_name AS parent_column",
            "child.values AS child_values",
            "values AS shared_values",
            "values / child.values AS containment",
            "child.rows - rows AS orphan_rows",
            "parent.rows = parent.values AS parent_unique",
        )
    )
