"""Storage layout for the outputs of a pipeline run."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.datasets import PUBLISHED_ZONE, Dataset
from loanlens.session import run_concurrently
from loanlens.sources.stores import CatalogStore, ResultArchive, SuiteStore
from loanlens.sources.tables import ParquetTables, TableStore


class Workspace:
    """An output folder containing the catalog, suites, results, tables and quarantined records.

    Args:
        spark: The Spark session.
        root: The path of the output folder.
        tables: The store for published tables. Defaults to Parquet under ``{root}/tables``.
    """

    def __init__(
        self, spark: SparkSession, root: str, tables: TableStore | None = None
    ):
        self.spark = spark
        self.root = root
        self.catalog = CatalogStore(spark, root)
        self.suites = SuiteStore(spark, root)
        self.results = ResultArchive(spark, root)
        self.tables = tables or ParquetTables(spark, f"{root}/tables")
        self.set_aside = ParquetTables(spark, f"{root}/set_aside")

    def published_path(self, dataset: Dataset) -> str:
        """Return the folder path of a cleaned dataset's CSV copy."""
        return f"{self.root}/{PUBLISHED_ZONE}/{dataset.file_name}"

    def read_tables(self, names: list[str]) -> dict[str, DataFrame]:
        """Read the given published tables concurrently and return them keyed by name."""
        return dict(zip(names, run_concurrently(self.spark, self.tables.read, names)))
