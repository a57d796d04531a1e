"""Metadata catalog of datasets, their column attributes and their validation rules."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from loanlens.operators.frames import create_local_df
from loanlens.operators.rules import (
    COLUMN_KEY,
    RULE_KEY,
    rules_to_json,
    rules_from_json,
)

COLUMN_ATTRIBUTES = ["data_type", "nullable", "uniqueness"]
_ROW_KEY = ["dataset_id", "column_name"]


@dataclass(frozen=True, eq=False)
class Catalog:
    """Dataset and column metadata tables. Updates return a new catalog and never delete rows.

    Every ``profile_df`` argument is the output of ``describe_columns``.

    Attributes:
        datasets: ``dataset_id``, ``dataset_name`` and ``path``.
        columns: ``dataset_id``, ``column_name``, the ``COLUMN_ATTRIBUTES`` and
            ``validation_rules`` as JSON.
    """

    datasets: DataFrame
    columns: DataFrame

    def _with_ids(self, df: DataFrame) -> DataFrame:
        return df.join(self.datasets.drop("path"), "dataset_name").drop("dataset_name")

    def register(self, paths: Mapping[str, str]) -> "Catalog":
        """Register new datasets by name. Existing datasets keep their id and original path.

        New ids exceed the maximum in both tables, so orphaned columns never match a new dataset.
        """
        ids_df = self.datasets.select("dataset_id").union(
            self.columns.select("dataset_id")
        )
        max_id = ids_df.agg(F.max("dataset_id")).first()[0] or 0
        existing_df = self.datasets.filter(col("dataset_name").isin(*paths)).select(
            "dataset_name"
        )
        new_names = sorted(
            set(paths) - {row.dataset_name for row in existing_df.distinct().collect()}
        )
        new_datasets_df = create_local_df(
            self.datasets.sparkSession,
            [
                (dataset_id, name, paths[name])
                for dataset_id, name in enumerate(new_names, max_id + 1)
            ],
            "dataset_id bigint, dataset_name string, path string",
        )
        return replace(self, datasets=self.datasets.unionByName(new_datasets_df))

    def upsert_columns(self, profile_df: DataFrame) -> "Catalog":
        """Upsert column attributes from the profile, preserving existing validation rules."""
        updates_df = self._with_ids(profile_df).select(*_ROW_KEY, *COLUMN_ATTRIBUTES)
        upserted_df = updates_df.join(
            self.columns.drop(*COLUMN_ATTRIBUTES), _ROW_KEY, "left"
        )
        unchanged_df = self.columns.join(updates_df, _ROW_KEY, "left_anti")
        return replace(self, columns=upserted_df.unionByName(unchanged_df))

    def attach_rules(self, profile_df: DataFrame) -> "Catalog":
        """Overwrite the rules of profiled columns already in the catalog, inserting no rows."""
        inferred_df = rules_to_json(profile_df).withColumnRenamed(
            "validation_rules", "inferred"
        )
        columns_df = (
            self.columns.join(self._with_ids(inferred_df), _ROW_KEY, "left")
            .withColumn("validation_rules", coalesce("inferred", "validation_rules"))
            .drop("inferred")
        )
        return replace(self, columns=columns_df)

    def entries(self) -> DataFrame:
        """Return the columns of registered datasets, joined with the dataset name and path."""
        return self.columns.join(self.datasets, "dataset_id").select(
            *COLUMN_KEY, "dataset_id", "path", *COLUMN_ATTRIBUTES, "validation_rules"
        )

    def listed(self, profile_df: DataFrame) -> DataFrame:
        """Filter a profile to the columns in the catalog, matching on exact name."""
        return profile_df.join(self.entries(), COLUMN_KEY, "left_semi")

    def mark_described(self, profile_df: DataFrame, flag_col: str) -> DataFrame:
        """Return the columns table with ``flag_col`` marking the rows present in the profile."""
        flagged_df = self._with_ids(profile_df).select(
            *_ROW_KEY, lit(True).alias(flag_col)
        )
        return self.columns.join(flagged_df, _ROW_KEY, "left").fillna(False, [flag_col])

    def unpack_rules(self, suites_df: DataFrame) -> DataFrame:
        """Explode the catalog's JSON into one row per rule, flagging rules also in the suites.

        A column with no parseable rules produces one row with ``rule_no`` 0.
        """
        exploded_rules = posexplode_outer(rules_from_json(col("validation_rules")))
        exploded_df = self.entries().select(
            *COLUMN_KEY, *COLUMN_ATTRIBUTES, exploded_rules.alias("position", "item")
        )
        rule_no = coalesce(col("position") + 1, lit(0)).alias("rule_no")
        numbered_df = exploded_df.select(
            *COLUMN_KEY, rule_no, *COLUMN_ATTRIBUTES, "item.*"
        )
        suite_keys_df = suites_df.select(*RULE_KEY, lit(True).alias("in_suite"))
        joined_df = numbered_df.join(suite_keys_df, RULE_KEY, "left").fillna(
            False, ["in_suite"]
        )
        return joined_df.select(*numbered_df.columns, "in_suite")

    def rule_report(self, suites_df: DataFrame) -> DataFrame:
        """Report the count and names of the suite rules for each catalog column."""
        rule_names = sort_array(collect_list("rule"))
        rule_summary_df = suites_df.groupBy(*COLUMN_KEY).agg(
            count("*").alias("rule_count"),
            array_join(rule_names, ",").alias("rule_names"),
        )
        columns_df = self.entries().select(*COLUMN_KEY, "data_type")
        return columns_df.join(rule_summary_df, COLUMN_KEY, "left").fillna(
            {"rule_count": 0, "rule_names": ""}
        )

    def drift(self, profile_df: DataFrame) -> DataFrame:
        """Report per-column schema drift (added, removed, changed or same) in profiled datasets."""
        stored_df = self.entries().join(profile_df, "dataset_name", "left_semi")
        old_df = stored_df.select(*COLUMN_KEY, struct(*COLUMN_ATTRIBUTES).alias("old"))
        new_df = profile_df.select(*COLUMN_KEY, struct(*COLUMN_ATTRIBUTES).alias("new"))
        drift_status = (
            when(col("old").isNull(), "added")
            .when(col("new").isNull(), "removed")
            .when(col("old") != col("new"), "changed")
            .otherwise("same")
        )
        attribute_cols = [
            col(side)[attribute].alias(f"{side}_{attribute.removeprefix('data_')}")
            for attribute in COLUMN_ATTRIBUTES
            for side in ("old", "new")
        ]
        return old_df.join(new_df, COLUMN_KEY, "full").select(
            *COLUMN_KEY, drift_status.alias("drift"), *attribute_cols
        )
