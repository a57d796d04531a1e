"""Table stores backed by Parquet folders, a Spark database or a JDBC database."""

import uuid
from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StringType, StructType

from loanlens.functions.names import quote_identifier
from loanlens.sources.scratch import materialize, write_and_read
from loanlens.sources.versions import VersionedFolder

# Declared length of string columns, in code points.
VARCHAR_LENGTH = 255


class TableStore(Protocol):
    """A store of named tables, each overwritten in full. Failures are raised, never swallowed."""

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""

    def read(self, name: str) -> DataFrame:
        """Read the stored table."""

    def exists(self, name: str) -> bool:
        """Return whether the table has been written."""


def sql_type(data_type: DataType) -> str:
    """Return the SQL column type for a Spark data type, such as ``BIGINT`` or ``VARCHAR(255)``."""
    if isinstance(data_type, StringType):
        return f"VARCHAR({VARCHAR_LENGTH})"
    return data_type.simpleString().upper()


def column_definitions(schema: StructType) -> str:
    """Return the ``CREATE TABLE`` column definitions for a schema."""
    return ", ".join(
        f"{quote_identifier(field.name)} {sql_type(field.dataType)}" for field in schema
    )


class ParquetTables:
    """One versioned Parquet folder per table. A failed write leaves the previous data readable."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    def versions(self, name: str) -> VersionedFolder:
        """Return a table's versions. External tools should read the latest version's path."""
        return VersionedFolder(self._spark, f"{self._root}/{name}")

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        with self.versions(name).commit() as path:
            return write_and_read(df, path)

    def read(self, name: str) -> DataFrame:
        latest = self.versions(name).latest()
        if latest is None:
            raise FileNotFoundError(
                f"No table {name} has been published in {self._root}"
            )
        return self._spark.read.parquet(latest.path)

    def exists(self, name: str) -> bool:
        return self.versions(name).latest() is not None


class TypedTables:
    """Tables with declared SQL types, stored in a database in the session catalog.

    Spark rejects writes containing strings longer than the declared length. Data is written to a
    staging table first, so a failed write leaves the previous data readable.
    """

    def __init__(self, spark: SparkSession, database: str, location: str):
        self._spark = spark
        self._database = quote_identifier(database)
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._database} LOCATION '{escaped_location}'"
        )

    def _table(self, name: str) -> str:
        return f"{self._database}.{quote_identifier(name)}"

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        target = self._table(name)
        staging = self._table(f"staging_{uuid.uuid4().hex}")
        self._spark.sql(
            f"CREATE TABLE {staging} ({column_definitions(df.schema)}) USING parquet"
        )
        try:
            df.write.insertInto(staging)
        except Exception:
            self._spark.sql(f"DROP TABLE {staging}")
            raise
        self._spark.sql(f"DROP TABLE IF EXISTS {target}")
        self._spark.sql(f"ALTER TABLE {staging} RENAME TO {target}")
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self._spark.table(self._table(name))

    def exists(self, name: str) -> bool:
        return self._spark.catalog.tableExists(self._table(name))


class JdbcTables:
    """Tables in one schema of a relational database such as PostgreSQL.

    ``options`` are Spark JDBC options and must include ``url``. They override the defaults, which
    insert in large batches and cap concurrent connections to avoid overloading the database.
    Columns use the database's default types or, with ``declare_types``, those from ``sql_type``.
    """

    DEFAULTS = {"batchsize": "10000", "numPartitions": "16"}

    def __init__(
        self,
        spark: SparkSession,
        schema: str,
        options: Mapping[str, str],
        declare_types: bool = False,
    ):
        self._spark = spark
        self._schema = schema
        self._options = {**self.DEFAULTS, **options}
        self._declare_types = declare_types

    def _load(self, table: str) -> DataFrame:
        return self._spark.read.load(format="jdbc", dbtable=table, **self._options)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        # Materialize so the connection limit throttles neither the computation nor later reads.
        materialized_df = materialize(df, name)
        options = {**self._options, "dbtable": f"{self._schema}.{name}"}
        if self._declare_types:
            options["createTableColumnTypes"] = column_definitions(df.schema)
        materialized_df.write.save(format="jdbc", mode="overwrite", **options)
        return materialized_df

    def read(self, name: str) -> DataFrame:
        return self._load(f"{self._schema}.{name}")

    def exists(self, name: str) -> bool:
        tables = self._load("information_schema.tables")
        is_match = (tables["table_schema"] == self._schema) & (
            tables["table_name"] == name
        )
        return not tables.filter(is_match).isEmpty()
