"""Raw CSV input datasets for a run, with columns and types inferred from the files."""

from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from loanlens.datasets import DATASETS, RAW_ZONE, Dataset
from loanlens.operators.checks import tag_numeric_columns
from loanlens.operators.csv_records import CsvRecords, Header, merge_column_names
from loanlens.operators.profiling import describe_columns
from loanlens.operators.validation import validate_with_examples
from loanlens.plans.stages.workspace import Workspace
from loanlens.session import run_concurrently
from loanlens.sources.csv_blocks import read_blocks
from loanlens.sources.csv_files import with_lossless_types

MALFORMED_TABLE = "malformed_records"

Store = Callable[[DataFrame], DataFrame]


def raw_path(dataset: Dataset) -> str:
    """Return the path of a dataset's raw file or folder, relative to the input folder."""
    return f"{RAW_ZONE}/{dataset.file_name}"


def _with_column_names(df: DataFrame, name_mapping: dict[str, str]) -> DataFrame:
    return df.replace(name_mapping, subset=["column_name"]) if name_mapping else df


@dataclass(frozen=True)
class Extracts:
    """Named raw datasets, loaded lazily on first use.

    Loading overwrites the workspace's ``malformed_records`` quarantine table with their
    malformed records.

    Attributes:
        workspace: The run's output workspace.
        paths: The path registered in the catalog for each dataset.
        blocks: Returns the files' text blocks in the format ``CsvRecords.from_blocks`` expects.
        store: Materializes the columnar copy that all stages read. Defaults to the shared folder.
        schemas: Optional expected schemas by dataset. Headers are normalised before matching for
            datasets with a schema, and matched exactly otherwise.
    """

    workspace: Workspace
    paths: Mapping[str, str]
    blocks: Callable[[], DataFrame]
    store: Store | None = None
    schemas: Mapping[str, StructType] = field(default_factory=dict)

    @classmethod
    def of_files(
        cls, workspace: Workspace, paths: Mapping[str, str], store: Store | None = None
    ) -> "Extracts":
        """Create extracts without schemas from a mapping of dataset name to file or folder."""
        return cls(workspace, paths, lambda: read_blocks(workspace.spark, paths), store)

    @classmethod
    def of_raw_zone(
        cls, workspace: Workspace, input_dir: str, store: Store | None = None
    ) -> "Extracts":
        """Create extracts for the lender's six datasets in the raw zone of ``input_dir``."""
        paths = {name: raw_path(dataset) for name, dataset in DATASETS.items()}
        full_paths = {name: f"{input_dir}/{path}" for name, path in paths.items()}
        schemas = {name: dataset.schema for name, dataset in DATASETS.items()}
        return cls(
            workspace,
            paths,
            lambda: read_blocks(workspace.spark, full_paths),
            store,
            schemas,
        )

    @cached_property
    def _records(self) -> CsvRecords:
        return CsvRecords.from_blocks(self.blocks(), self.store)

    @cached_property
    def _headers(self) -> dict[str, list[Header]]:
        return self._records.headers()

    def _columns(self, dataset: str) -> list[str]:
        return merge_column_names(
            self._headers.get(dataset, []), dataset in self.schemas
        )

    @cached_property
    def _aliases(self) -> dict[str, str]:
        """Unique aliases for column names that differ only in case and are ambiguous to Spark."""
        aliases = {}
        for names in map(self._columns, self.paths):
            name_counts = Counter(name.casefold() for name in names)
            ambiguous_names = [
                name for name in names if name_counts[name.casefold()] > 1
            ]
            aliases |= {
                name: f"{name} #{name.encode().hex()}" for name in ambiguous_names
            }
        return aliases

    def under_own_names(self, df: DataFrame) -> DataFrame:
        """Map ``column_name`` values from the aliases used in ``tables`` to the source names."""
        return _with_column_names(
            df, {alias: name for name, alias in self._aliases.items()}
        )

    @cached_property
    def tables(self) -> dict[str, DataFrame]:
        """The raw tables by dataset name, with only lossless casts applied."""
        records = self._records
        headers = self._headers
        aliases = self._aliases

        def read_dataset(name: str) -> DataFrame:
            columns = {
                aliases.get(col_name, col_name): col_name
                for col_name in self._columns(name)
            }
            raw_df = records.table(
                name, columns, name in self.schemas, headers.get(name, [])
            )
            return (
                with_lossless_types(raw_df, self.schemas[name])
                if name in self.schemas
                else raw_df
            )

        tasks = [partial(read_dataset, name) for name in self.paths]
        tasks.append(
            lambda: self.workspace.set_aside.replace(
                MALFORMED_TABLE, records.malformed()
            )
        )
        return dict(
            zip(
                self.paths,
                run_concurrently(self.workspace.spark, lambda task: task(), tasks),
            )
        )

    @cached_property
    def _description(self) -> DataFrame:
        return describe_columns(self.tables)

    @property
    def description(self) -> DataFrame:
        """Column metadata for all datasets, shared by the catalog and profiling stages."""
        return self.under_own_names(self._description)

    def validate(self, rules: DataFrame) -> DataFrame:
        """Validate the datasets against ``rules`` and return results with sample failing values.

        For datasets without a schema, numeric columns are inferred from the data.
        """
        tables = dict(self.tables)
        schemaless_datasets = tables.keys() - self.schemas.keys()
        column_metadata = self._description.collect() if schemaless_datasets else []
        for name in schemaless_datasets:
            column_types = {
                row.column_name: row.data_type
                for row in column_metadata
                if row.dataset_name == name
            }
            tables[name] = tag_numeric_columns(tables[name], column_types)
        results = validate_with_examples(
            tables, _with_column_names(rules, self._aliases)
        )
        return self.under_own_names(results)
