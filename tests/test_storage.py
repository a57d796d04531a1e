"""Test atomic updates, stable JSON file names and use of the shared scratch directory."""

import json
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock, patch
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, raise_error
from pyspark.sql.types import StructType

from loanlens.operators.catalog import Catalog
from loanlens.operators.frames import create_local_df
from loanlens.operators.rules import BETWEEN, NOT_NULL
from loanlens.operators.validation import validate
from loanlens.sources import versions
from loanlens.sources.scratch import (
    CHECKPOINT_SETTING,
    scratch_folder,
    temporary_tables,
)
from loanlens.sources.stores import CatalogStore, ResultArchive, SuiteStore
from loanlens.sources.tables import JdbcTables, ParquetTables, TypedTables
from loanlens.sources.versions import VersionedTable
from tests.support import assert_rows_equal, configured, create_dataframe

_KEY_VALUE_SCHEMA = "k int, v string"


def _table(spark, path, key=("k",)):
    return VersionedTable(spark, str(path), StructType.fromDDL(_KEY_VALUE_SCHEMA), key)


def test_upsert_replaces_all_rows_for_key_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "MAX_VERSIONS", 3)
    table, expected = _table(spark, tmp_path), []
    assert_rows_equal(table.read(), [])
    initial_rows = [(1, "a"), (1, "a"), (2, "b")]
    for changes in (
        initial_rows,
        [(1, "c"), (3, None)],
        [(3, "d")] * 2,
        [],
        [(2, "e")],
    ):
        table.add(create_local_df(spark, changes, _KEY_VALUE_SCHEMA))
        expected = changes + [row for row in expected if row[0] not in dict(changes)]
        assert_rows_equal(_table(spark, tmp_path).read(), expected)
    assert (len(table.versions.superseded()), len(table.versions.live())) == (3, 3)


def _create_large_key_value_df(spark):
    return spark.range(20_000).selectExpr("int(id) AS k", "sha(string(id)) AS v")


@pytest.mark.parametrize("key", [["k"], []])
def test_compacts_small_deltas_without_rewriting_large_base(
    spark, tmp_path, monkeypatch, key
):
    monkeypatch.setattr(versions, "MAX_VERSIONS", 3)
    monkeypatch.setattr(versions, "_PAGE", 2)
    table = _table(spark, tmp_path, key)
    table.replace(_create_large_key_value_df(spark))
    (base_version,) = table.versions.live()
    for index in range(5):
        table.add(
            create_local_df(spark, [(index % 3, f"new {index}")], _KEY_VALUE_SCHEMA)
        )
    assert table.versions.live()[0] == base_version and len(table.versions.live()) == 3
    assert table.read().count() == (20_000 if key else 20_005)
    assert table.read().filter("v LIKE 'new%'").count() == (3 if key else 5)
    assert_rows_equal(table.read_last(), [(1, "new 4")])


def test_lookup_prunes_buckets_and_read_triggers_no_spark_job(spark, tmp_path):
    table = _table(spark, tmp_path)
    table.replace(_create_large_key_value_df(spark))
    table.add(create_local_df(spark, [(7, "new"), (8, "other")], _KEY_VALUE_SCHEMA))
    spark.sparkContext.setJobGroup("reading", "Opening a versioned table")
    full_df = table.read()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("reading")
    matched_df = table.lookup(spark.range(7, 8).toDF("k"))
    assert_rows_equal(matched_df, [(7, "new")])
    buckets = [
        {Path(file).parent.name for file in df.inputFiles()}
        for df in (matched_df, full_df)
    ]
    assert [len(names - {"rows"}) for names in buckets] == [1, 8]
    assert table.lookup(spark.range(0).toDF("k")).isEmpty()


def test_failed_publish_leaves_existing_rows_readable(spark, tmp_path):
    tables = ParquetTables(spark, str(tmp_path))
    df = create_local_df(spark, [(1, "a")], _KEY_VALUE_SCHEMA)
    failing_df = tables.replace("old", df).withColumn(
        "v", raise_error("lost").cast("string")
    )
    for name in ("old", "new"):
        with pytest.raises(PySparkException):
            tables.replace(name, failing_df)
    assert_rows_equal(tables.read("old"), [(1, "a")])
    assert not tables.exists("new")


def test_failed_update_leaves_table_unchanged(spark, tmp_path):
    table = _table(spark, tmp_path)
    table.replace(create_local_df(spark, [(1, "a")], _KEY_VALUE_SCHEMA))
    for update in (table.add, table.replace):
        with pytest.raises(PySparkException):
            update(table.read().withColumn("v", raise_error("lost").cast("string")))
    assert_rows_equal(table.read(), [(1, "a")])


def test_catalog_tables_are_saved_atomically(spark, tmp_path):
    store = CatalogStore(spark, str(tmp_path))
    assert not store.exists()
    columns_df = create_dataframe(
        spark, "catalog_columns", [(1, "c", "TEXT", True, True)]
    )
    catalog = store.save(
        Catalog(store.load().register({"a": "a.csv"}).datasets, columns_df)
    )
    failing_df = catalog.columns.withColumn(
        "data_type", raise_error("lost").cast("string")
    )
    with pytest.raises(PySparkException):
        store.save(Catalog(catalog.register({"b": "b.csv"}).datasets, failing_df))
    assert_rows_equal(store.load().datasets, [(1, "a", "a.csv")])


def test_suites_are_saved_as_json_with_exact_bounds(spark, tmp_path):
    store = SuiteStore(spark, str(tmp_path))
    large_bound_rule = ("loans", "id", BETWEEN, "1", str(2**53 + 1), None)
    special_name_rules = [
        (name, "c", NOT_NULL, None, None, None)
        for name in ("../a b*~%2F:é", "_hidden", "")
    ]
    store.save(
        create_dataframe(
            spark, "stored_rules", [("loans", "old", NOT_NULL), *special_name_rules]
        )
    )
    store.save(create_dataframe(spark, "stored_rules", [large_bound_rule]))
    assert_rows_equal(
        store.load().drop("origin"), [large_bound_rule, *special_name_rules]
    )
    assert all(store.exists(row[0]) for row in (large_bound_rule, *special_name_rules))
    document = json.loads((tmp_path / "suites" / "suite_loans.json").read_text())
    assert document["rules"][0]["max_value"] == "9007199254740993"


def test_loads_manually_edited_suite(spark, tmp_path):
    store = SuiteStore(spark, str(tmp_path))
    store.save(
        create_dataframe(spark, "stored_rules", [("loans", "id", BETWEEN, "1", "2")])
    )
    path = tmp_path / "suites" / "suite_loans.json"
    path.write_text(path.read_text().replace('"2"', "9007199254740993"))
    assert store.load().first().max_value == "9007199254740993"


def test_rerun_overwrites_only_its_own_results_file(spark, tmp_path):
    archive = ResultArchive(spark, str(tmp_path))
    rules_df = create_dataframe(spark, "stored_rules", [("d", "v", NOT_NULL)])
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        for day, value in ((9, None), (10, None), (10, "filled")):
            results_df = validate(
                {"d": create_local_df(spark, [(1, value)], _KEY_VALUE_SCHEMA)}, rules_df
            )
            run_at = lit(f"2024-03-{day:02} 02:30:00.999999").cast("timestamp_ntz")
            archive.save(results_df.withColumn("run_at", run_at))
    result_paths = sorted((tmp_path / "validation_results").glob("[!.]*"))
    assert {
        path.name: json.loads(path.read_text())["success"] for path in result_paths
    } == {
        "d_results_20240309_023000.json": False,
        "d_results_20240310_023000.json": True,
    }
    assert archive.exists("d", datetime(2024, 3, 10, 2, 30))


def test_typed_tables_declare_and_enforce_column_types(spark, tmp_path):
    tables = TypedTables(spark, "typed_test", str(tmp_path / "it's here"))
    tables.replace("t", create_local_df(spark, [(1.5,)], "old double"))
    assert_rows_equal(
        tables.replace("t", create_local_df(spark, [(1, None)], _KEY_VALUE_SCHEMA)),
        [(1, None)],
    )
    schema_df = spark.sql("DESCRIBE typed_test.t").select("col_name", "data_type")
    assert_rows_equal(schema_df, [("k", "int"), ("v", "varchar(255)")])
    with pytest.raises(PySparkException, match="EXCEED_LIMIT_LENGTH"):
        tables.replace("t", create_local_df(spark, [(1, "x" * 256)], _KEY_VALUE_SCHEMA))
    assert_rows_equal(tables.read("t"), [(1, None)])
    assert [
        table.name for table in spark.catalog.listTables("typed_test", "t|staging*")
    ] == ["t"]


def test_jdbc_overwrite_limits_connection_count(spark):
    # Placeholder URL; no database connection is opened.
    url = "jdbc:postgresql://db.invalid/lender"
    with patch.object(DataFrameWriter, "save") as mock_save:
        tables = JdbcTables(
            spark, "loans", {"url": url, "numPartitions": "4"}, declare_types=True
        )
        stored_df = tables.replace(
            "t", create_local_df(spark, [(1, "a")], _KEY_VALUE_SCHEMA)
        )
    options = {
        "url": url,
        "dbtable": "loans.t",
        "numPartitions": "4",
        "batchsize": "10000",
    }
    options["createTableColumnTypes"] = "`k` INT, `v` VARCHAR(255)"
    mock_save.assert_called_once_with(format="jdbc", mode="overwrite", **options)
    assert_rows_equal(stored_df, [(1, "a")])


def test_temporary_tables_are_removed_on_failure(spark):
    with pytest.raises(InterruptedError), temporary_tables(spark) as materialize:
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.exists()
        raise InterruptedError
    assert not file.exists()


def _mock_session(master: str, settings: dict[str, str]) -> Mock:
    session = Mock(conf=settings)
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_folders_are_unique_and_under_shared_directory():
    session = _mock_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared/"})
    first_path = scratch_folder(session, "x")
    second_path = scratch_folder(session, "x")
    assert (
        first_path.startswith("hdfs:///shared/loanlens/x-")
        and first_path != second_path
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_directory_on_cluster(master):
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        scratch_folder(_mock_session(master, {}), "x")
