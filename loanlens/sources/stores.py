"""Persistent stores for the data quality jobs: the catalog, rule suites and validation results."""

from datetime import datetime
from urllib.parse import quote_plus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    inline,
    inline_outer,
    input_file_name,
    lit,
    sort_array,
    struct,
    substring_index,
    to_json,
    translate,
    url_encode,
    when,
)

from loanlens.datasets import CATALOG_COLUMNS_SCHEMA, CATALOG_DATASETS_SCHEMA
from loanlens.operators.catalog import Catalog
from loanlens.operators.frames import create_local_df
from loanlens.operators.validation import summary_aggregates
from loanlens.session import run_concurrently
from loanlens.sources.documents import write_documents
from loanlens.sources.files import Folder
from loanlens.sources.snapshot import read_table
from loanlens.sources.versions import VersionedFolder

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _url_encode(name: str) -> str:
    """URL-encode a dataset name for use in a file name, matching Spark's ``url_encode``."""
    return quote_plus(name, safe="*").replace("~", "%7E")


def _to_json_document(df: DataFrame) -> Column:
    return to_json(struct(*df.columns), {**_JSON_OPTIONS, "pretty": "true"})


def _read_documents(
    spark: SparkSession, folder: Folder, schema: str, glob: str = "*"
) -> DataFrame:
    if not folder.has(""):
        return create_local_df(spark, [], schema)
    reader = spark.read.schema(schema).options(
        **_JSON_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.json(folder.path, pathGlobFilter=f"{glob}.json")


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Read the catalog from a snapshot."""
    table_names = ("catalog_datasets", "catalog_columns")
    return Catalog(*(read_table(spark, data_dir, name) for name in table_names))


class CatalogStore:
    """Versioned storage for the catalog. Its two tables are updated in one atomic commit."""

    _SCHEMAS = {"datasets": CATALOG_DATASETS_SCHEMA, "columns": CATALOG_COLUMNS_SCHEMA}

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.versions = VersionedFolder(spark, f"{root}/catalog")

    def exists(self) -> bool:
        """Return whether a catalog has been saved."""
        return self.versions.latest() is not None

    def load(self) -> Catalog:
        """Load the latest catalog, or an empty one if none has been saved."""
        latest = self.versions.latest()
        tables = {
            name: (
                self._spark.read.schema(schema).parquet(f"{latest.path}/{name}")
                if latest
                else create_local_df(self._spark, [], schema)
            )
            for name, schema in self._SCHEMAS.items()
        }
        return Catalog(**tables)

    def save(self, catalog: Catalog) -> Catalog:
        """Save a catalog, which may be derived from the stored one, and return the saved copy."""
        with self.versions.commit() as path:
            run_concurrently(
                self._spark,
                lambda name: getattr(catalog, name).write.parquet(f"{path}/{name}"),
                self._SCHEMAS,
            )
        return self.load()


class SuiteStore:
    """Stores one JSON rule suite per dataset, pretty-printed for manual review and editing."""

    _SCHEMA = """
        dataset_name string,
        rules array<struct<
            column_name: string, rule: string, min_value: string, max_value: string,
            regex: string, origin: string
        >>
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._folder = Folder(spark, f"{root}/suites")

    def exists(self, dataset: str) -> bool:
        """Return whether the dataset has a saved suite."""
        return self._folder.has(f"suite_{_url_encode(dataset)}.json")

    def load(self) -> DataFrame:
        """Load the rules of all suites, including their ``origin`` where one was saved."""
        suites = _read_documents(self._spark, self._folder, self._SCHEMA)
        return suites.select("dataset_name", inline("rules"))

    def save(self, rules: DataFrame) -> None:
        """Overwrite the suite of each dataset in ``rules``. A null rule denotes an empty suite."""
        rule = when(
            col("rule").isNotNull(), struct(*rules.drop("dataset_name").columns)
        )
        suites = rules.groupBy("dataset_name").agg(
            sort_array(collect_list(rule)).alias("rules")
        )
        file_name = concat(lit("suite_"), url_encode("dataset_name"), lit(".json"))
        write_documents(suites, file_name, _to_json_document(suites), self._folder)


class ResultArchive:
    """Stores one JSON document per dataset and validation run, with its summary and rule results.

    A result may include its rule's parameters and sample failing values, as returned by
    ``validate_with_examples``.
    """

    FOLDER = "validation_results"

    _SCHEMA = """
        dataset_name string, run_at timestamp_ntz, success boolean,
        evaluated_expectations bigint, successful_expectations bigint,
        unsuccessful_expectations bigint, success_percent double,
        results array<struct<
            column_name: string, rule: string, success: boolean, element_count: bigint,
            missing_count: bigint, unexpected_count: bigint, unexpected_percent: double,
            error: string, min_value: string, max_value: string, regex: string,
            offenders: array<struct<sample_no: int, value_text: string, value_number: double>>
        >>
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._folder = Folder(spark, f"{root}/{self.FOLDER}")

    @staticmethod
    def _name(dataset: str, run_at: datetime) -> str:
        return f"{dataset}_results_{run_at:%Y%m%d_%H%M%S}"

    def exists(self, dataset: str, run_at: datetime) -> bool:
        """Return whether results have been saved for the given dataset and run."""
        return self._folder.has(f"{self._name(_url_encode(dataset), run_at)}.json")

    def save(self, results: DataFrame) -> None:
        """Save results, which must include ``run_at``, as ``DATASET_results_YYYYMMDD_HHMMSS.json``.

        Saving a run again overwrites only that run's document. A null rule denotes a run with no
        rules.
        """
        run_key = ["dataset_name", "run_at"]
        result = when(col("rule").isNotNull(), struct(*results.drop(*run_key).columns))
        documents = results.groupBy(*run_key).agg(
            *summary_aggregates(), sort_array(collect_list(result)).alias("results")
        )
        # Avoid date_format: it converts via the session time zone, shifting times in a DST gap.
        run_at_text = substring_index(col("run_at").cast("string"), ".", 1)
        timestamp = translate(run_at_text, " -:", "_")
        file_name = concat(
            url_encode("dataset_name"), lit("_results_"), timestamp, lit(".json")
        )
        write_documents(
            documents, file_name, _to_json_document(documents), self._folder
        )

    def documents(self, run_at: datetime | None = None) -> DataFrame:
        """Return one row per document with its ``document_name``, optionally for a single run."""
        glob = "*" if run_at is None else self._name("*", run_at)
        documents = _read_documents(self._spark, self._folder, self._SCHEMA, glob)
        file_name = substring_index(input_file_name(), "/", -1)
        return documents.withColumn(
            "document_name", concat(lit(f"{self.FOLDER}/"), file_name)
        )

    def results(self) -> DataFrame:
        """Return one row per stored run and rule."""
        run_columns = ["dataset_name", "run_at", "document_name"]
        return self.documents().select(*run_columns, inline("results"))

    def evidence(self) -> DataFrame:
        """Return one row per run, rule and failing sample; rules with none get ``sample_no`` 0."""
        samples = (
            self.results().select("*", inline_outer("offenders")).drop("offenders")
        )
        return samples.fillna(0, ["sample_no"])
