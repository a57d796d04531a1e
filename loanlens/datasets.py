"""Lender dataset definitions: names, source files, schemas, and cleaned table and column names."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_BOOLEAN = BooleanType()
_TIMESTAMP_NTZ = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Dataset:
    """Metadata for a raw extract.

    Attributes:
        name: Dataset name used in the catalog and in rule suites.
        file_name: CSV file or directory name in the raw and published zones.
        table_name: Target table for the cleaned data.
        schema: Expected raw schema. A delivery may contain extra columns.
        renames: Mapping from raw column names to cleaned column names.
        dropped: Raw columns that are not published.
    """

    name: str
    file_name: str
    table_name: str
    schema: StructType
    renames: Mapping[str, str] = field(default_factory=dict)
    dropped: tuple[str, ...] = ()


CUSTOMERS = Dataset(
    name="customers",
    file_name="customers.csv",
    table_name="customer_data",
    schema=_schema(
        customer_id=_STRING,
        emp_title=_STRING,
        emp_length=_STRING,
        home_ownership=_STRING,
        verification_status=_STRING,
        annual_inc=_STRING,
        annual_inc_joint=_DOUBLE,
        addr_state=_STRING,
        avg_cur_bal=_DOUBLE,
        tot_cur_bal=_DOUBLE,
    ),
    renames={
        "emp_title": "employee_title",
        "emp_length": "employment_length",
        "annual_inc": "annual_income",
        "annual_inc_joint": "annual_joint_income",
        "addr_state": "state",
        "avg_cur_bal": "average_current_balance",
        "tot_cur_bal": "total_current_balance",
    },
)

LOANS = Dataset(
    name="loan_data",
    file_name="loan_data.csv",
    table_name="loan_data",
    schema=_schema(
        loan_id=_LONG,
        customer_id=_STRING,
        loan_status=_STRING,
        loan_amount=_DOUBLE,
        term=_STRING,
        int_rate=_STRING,
        pymnt_plan=_STRING,
        purpose=_STRING,
        issue_year=_DOUBLE,
        issue_d=_STRING,
        notes=_STRING,
    ),
    renames={
        "term": "loan_term",
        "int_rate": "interest_rate",
        "pymnt_plan": "payment_plan",
    },
    dropped=("issue_d", "notes"),
)

BOOKINGS = Dataset(
    name="loan_with_region",
    file_name="loan_with_region.csv",
    table_name="loan_with_region",
    schema=_schema(loan_id=_LONG, loan_amount=_DOUBLE, region=_STRING),
)

STATES = Dataset(
    name="state_with_region",
    file_name="state_region.csv",
    table_name="state_with_region",
    schema=_schema(state=_STRING, subregion=_STRING, region=_STRING),
    renames={"subregion": "sub_region"},
)

PURPOSES = Dataset(
    name="loan_purposes",
    file_name="loan_purposes.csv",
    table_name="loan_purposes",
    schema=_schema(purpose=_STRING),
)

YEAR_TOTALS = Dataset(
    name="loan_count_yearwise",
    file_name="loan_count_yearwise.csv",
    table_name="loan_count_yearwise",
    schema=_schema(issue_year=_DOUBLE, loan_count=_LONG),
)

DATASETS = {
    dataset.name: dataset
    for dataset in (CUSTOMERS, LOANS, BOOKINGS, STATES, PURPOSES, YEAR_TOTALS)
}

# Datasets that grow with business volume; the others are lookup tables.
LARGE_DATASETS = (CUSTOMERS.name, LOANS.name, BOOKINGS.name)

# Monetary and rate measures, by cleaned column name.
LOAN_MEASURES = ("loan_amount", "interest_rate")
CUSTOMER_MEASURES = (
    "annual_income",
    "average_current_balance",
    "total_current_balance",
)

# Directories for the raw and cleaned CSV files.
RAW_ZONE = "active-processing"
PUBLISHED_ZONE = "post-processing"

_DELIVERY_SCHEMA = _schema(
    arrival_id=_LONG, delivery_id=_LONG, arrived_at=_TIMESTAMP_NTZ, as_of=_TIMESTAMP_NTZ
)
ARRIVALS_SCHEMA = StructType(_DELIVERY_SCHEMA.fields + LOANS.schema.fields)

UPLOADS_SCHEMA = _schema(
    file_id=_LONG,
    dataset_name=_STRING,
    file_path=_STRING,
    arrived_at=_TIMESTAMP_NTZ,
    csv_text=_STRING,
)

EXPORT_FILES_SCHEMA = _schema(file_id=_LONG, dataset_name=_STRING, file_path=_STRING)

EXPORT_BLOCKS_SCHEMA = _schema(file_id=_LONG, block_no=_LONG, block_text=_STRING)

CATALOG_DATASETS_SCHEMA = _schema(dataset_id=_LONG, dataset_name=_STRING, path=_STRING)

CATALOG_COLUMNS_SCHEMA = _schema(
    dataset_id=_LONG,
    column_name=_STRING,
    data_type=_STRING,
    nullable=_BOOLEAN,
    uniqueness=_BOOLEAN,
    validation_rules=_STRING,
)

# Bounds are stored as strings because a double cannot represent every 64-bit integer.
RULES_SCHEMA = _schema(
    dataset_name=_STRING,
    column_name=_STRING,
    rule=_STRING,
    min_value=_STRING,
    max_value=_STRING,
    regex=_STRING,
)

TABLE_SCHEMAS = {
    **{name: dataset.schema for name, dataset in DATASETS.items()},
    "loan_arrivals": ARRIVALS_SCHEMA,
    "landing_files": UPLOADS_SCHEMA,
    "export_files": EXPORT_FILES_SCHEMA,
    "export_blocks": EXPORT_BLOCKS_SCHEMA,
    "catalog_datasets": CATALOG_DATASETS_SCHEMA,
    "catalog_columns": CATALOG_COLUMNS_SCHEMA,
    "stored_rules": RULES_SCHEMA,
}
