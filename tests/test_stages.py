"""Test the end-to-end pipeline and table publishing jobs through their entry points."""

import csv
import json
from datetime import datetime
from pathlib import Path

import pytest

from loanlens.cli import main
from loanlens.crosscheck import build_duckdb_sql
from loanlens.datasets import DATASETS, TABLE_SCHEMAS
from loanlens.operators.rules import BETWEEN, MATCH, UNIQUE
from loanlens.plans.catalog.queries import schema_drift_report
from loanlens.plans.quality.queries import quarantine_invalid_loans
from loanlens.plans.stages import jobs
from loanlens.plans.stages.queries import csv_export_marts
from loanlens.plans.stages.restore import restore_snapshot
from loanlens.plans.stages.run import Stage, StageFailed, run_all
from loanlens.plans.stages.workspace import Workspace
from loanlens.registry import all_queries
from loanlens.sources.snapshot import read_table
from loanlens.sources.tables import ParquetTables
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    create_dataframe,
    collect_sorted_rows,
    write_table,
)

_MONDAY = datetime(2024, 3, 4, 6, 0, 0)
_TUESDAY = datetime(2024, 3, 5, 6, 0, 0)


class _UnwritableLoans(ParquetTables):
    def replace(self, name, df):
        if name == "loan_data":
            raise OSError("No space left")
        return super().replace(name, df)


def test_failed_run_resumes_and_rerun_is_idempotent(spark, small_snapshot, tmp_path):
    root = str(tmp_path)
    workspace = restore_snapshot(spark, small_snapshot, root)
    with pytest.raises(StageFailed, match=r"Stage 4 \(clean_and_publish\)"):
        run_all(spark, root, root, _MONDAY, _UnwritableLoans(spark, f"{root}/tables"))
    assert not (tmp_path / "post-processing" / "loan_data.csv").exists()
    assert not workspace.tables.exists("approval_rate")
    catalog = collect_sorted_rows(workspace.catalog.load().entries())
    suites = collect_sorted_rows(workspace.suites.load())

    started_stages = []
    for run_time in (_MONDAY, _TUESDAY):
        outputs_df = run_all(
            spark, root, root, run_time, before_stage=started_stages.append
        )
        assert_matches_sql(
            outputs_df,
            connect_duckdb(small_snapshot),
            build_duckdb_sql("end_to_end_run"),
        )
    assert started_stages == [Stage.CLEAN_AND_PUBLISH, Stage.BUILD_MARTS, *Stage]
    assert collect_sorted_rows(workspace.catalog.load().entries()) == catalog
    assert collect_sorted_rows(workspace.suites.load()) == suites
    assert workspace.tables.read(jobs.RULE_REPORT_TABLE).count() == len(catalog)
    assert {path.name for path in (tmp_path / "validation_results").glob("[!.]*")} == {
        f"{name}_results_{day}_060000.json"
        for name in DATASETS
        for day in (20240304, 20240305)
    }


def test_initial_run_requires_only_six_source_files(spark, tmp_path, capsys):
    # One synthetic borrower with one loan, and a second loan that arrives later.
    loan = "b'A',Current,1000, 36 months,0.1,False,car,2018.000000000,Jan-2018,"
    records = {
        "customers": "b'A',Clerk,,RENT,Verified,50000,,AA,1,2",
        "loan_data": f"1,{loan}",
        "loan_with_region": "1,1000,West",
        "state_with_region": "AA,Coast,West",
        "loan_purposes": "car",
        "loan_count_yearwise": "2018.000000000,1",
    }
    raw_dir = tmp_path / "active-processing"
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    raw_dir.mkdir()
    landing_dir.mkdir()
    headers = {
        name: ",".join(dataset.schema.names) for name, dataset in DATASETS.items()
    }
    for name, dataset in DATASETS.items():
        (raw_dir / dataset.file_name).write_text(
            f"{headers[name].title()}\n{records[name]}\n"
        )
    (landing_dir / "delivery.csv").write_text(
        f"arrival_id,delivery_id,arrived_at,as_of,{headers['loan_data']}\n"
        f"1,1,2024-03-04 07:00:00,,2,{loan}\n"
    )

    main(["run", str(tmp_path), str(output_dir), "--run-time", _MONDAY.isoformat()])
    main(["ingest", str(landing_dir), str(output_dir)])

    assert "1 records stored" in capsys.readouterr().out
    approval_df = Workspace(spark, str(output_dir)).tables.read("approval_rate")
    assert_rows_equal(
        approval_df, [("RENT", "Unknown", "Verified", 1000.0, "100%", "$1,000.00")]
    )
    results_path = (
        output_dir / "validation_results" / "customers_results_20240304_060000.json"
    )
    results = json.loads(results_path.read_text())["results"]
    assert [result["column_name"] for result in results if not result["success"]] == [
        "Customer_Id"
    ]


def test_run_quarantines_malformed_records_and_reports_invalid_numbers(spark, tmp_path):
    # Synthetic bookings, deliberately corrupted. The other five files contain only headers.
    bookings = [
        'loan_id,loan_amount,region\r\n1,100,West\n2,"$9,999",West\r3,abc,West\r\n4,1,West,EXTRA',
        'REGION,Loan Id,loan_amount\nWest,5,20\r\nWest,6,"cut',
    ]
    for name, dataset in DATASETS.items():
        dataset_dir = tmp_path / "active-processing" / dataset.file_name
        dataset_dir.mkdir(parents=True)
        contents = (
            bookings if name == "loan_with_region" else [",".join(dataset.schema.names)]
        )
        for index, content in enumerate(contents):
            (dataset_dir / f"{index}.csv").write_bytes(content.encode())
    workspace = Workspace(spark, str(tmp_path))
    rule = ("loan_with_region", "loan_amount", BETWEEN, "0", "1000")
    workspace.suites.save(create_dataframe(spark, "stored_rules", [rule]))

    run_all(spark, str(tmp_path), str(tmp_path), _MONDAY)

    amount_filter = "dataset_name = 'loan_with_region' AND column_name = 'loan_amount'"
    assert (
        workspace.catalog.load().entries().filter(amount_filter).first().data_type
        == "VARCHAR"
    )
    violations_df = workspace.results.evidence().filter(
        f"{amount_filter} AND rule = '{BETWEEN}'"
    )
    assert_rows_equal(
        violations_df.select(
            "max_value", "element_count", "unexpected_count", "value_text"
        ),
        [("1000", 4, 2, "$9,999"), ("1000", 4, 2, "abc")],
    )
    assert_rows_equal(
        workspace.tables.read("loan_with_region").select(
            "loan_id", "loan_amount", "region"
        ),
        [(1, 100.0, "West"), (2, None, "West"), (3, None, "West"), (5, 20.0, "West")],
    )
    quarantined_df = workspace.set_aside.read("malformed_records")
    assert_rows_equal(
        quarantined_df.select("text"), [("4,1,West,EXTRA",), ('West,6,"cut',)]
    )


def test_onboarding_dataset_requires_only_name_and_path(spark, tmp_path):
    path = tmp_path / "fees.csv"
    path.write_text(f"id,ID,fee\n{2**53 + 1},a-b,7\n{2**53},c,7.0\n")
    main(["onboard", str(tmp_path / "output"), f"fees={path}"])

    workspace = Workspace(spark, str(tmp_path / "output"))
    assert_rows_equal(
        workspace.catalog.load().entries().select("path", "column_name", "data_type"),
        [
            (str(path), *field)
            for field in (("id", "INTEGER"), ("ID", "VARCHAR"), ("fee", "FLOAT"))
        ],
    )
    results = {
        (row.column_name, row.rule): row
        for row in workspace.results.results().collect()
    }
    assert [key for key, row in results.items() if not row.success] == [("ID", MATCH)]
    assert (
        results["id", BETWEEN].max_value == str(2**53 + 1)
        and ("fee", UNIQUE) in results
    )


def test_queries_return_no_rows_for_partner_without_exports(spark, tmp_path):
    for name in TABLE_SCHEMAS:
        write_table(tmp_path, name, create_arrow_table(name, []))
    for name in ("load_raw_exports", "onboard_datasets", "discover_column_links"):
        assert all_queries()[name](spark, str(tmp_path)).isEmpty()


def test_schema_drift_reports_added_and_removed_columns(
    spark, awkward_snapshot, tmp_path
):
    for path in Path(awkward_snapshot).iterdir():
        if path.stem != "loan_data":
            (tmp_path / path.name).symlink_to(path)
    loans_df = read_table(spark, awkward_snapshot, "loan_data").withColumnRenamed(
        "purpose", "branch"
    )
    loans_df.write.parquet(str(tmp_path / "loan_data.parquet"))
    drift = {
        row[:2]: row.drift
        for row in schema_drift_report(spark, str(tmp_path)).collect()
    }
    assert (drift["loan_data", "branch"], drift["loan_data", "purpose"]) == (
        "added",
        "removed",
    )


def test_missing_file_fails_first_stage(spark, tmp_path):
    with pytest.raises(StageFailed) as exc_info:
        run_all(spark, str(tmp_path), str(tmp_path), _MONDAY)
    assert exc_info.value.stage is Stage.LOAD_METADATA
    assert not list(tmp_path.iterdir())


def test_restore_snapshot_rejects_non_empty_directory(spark, small_snapshot, tmp_path):
    (tmp_path / "precious").touch()
    with pytest.raises(FileExistsError):
        restore_snapshot(spark, small_snapshot, str(tmp_path))


def test_union_of_accepted_and_quarantined_rows_equals_input(
    spark, small_snapshot, tmp_path
):
    for _ in range(2):
        quarantine_invalid_loans(spark, small_snapshot, str(tmp_path))
    tables = ParquetTables(spark, str(tmp_path))
    accepted_df = tables.read("loan_data_accepted")
    quarantined_df = tables.read("loan_data_quarantined").drop(
        "broken_count", "broken_rules"
    )
    assert not accepted_df.isEmpty() and not quarantined_df.isEmpty()
    assert_rows_equal(
        accepted_df.union(quarantined_df),
        read_table(spark, small_snapshot, "loan_data").collect(),
    )


def test_csv_exports_are_sorted_and_use_display_headers(
    spark, small_snapshot, tmp_path
):
    csv_export_marts(spark, small_snapshot, str(tmp_path))
    (path,) = (tmp_path / "performance_by_segment.csv").glob("*.csv")
    header, *records = csv.reader(path.read_text().splitlines())
    assert header[2:] == ["Average Return (USD)", "Default Rate (%)"]
    assert records == sorted(records)


def test_cli_lists_and_runs_queries_by_name(spark, small_snapshot, tmp_path, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    main(["query", "cleaning_audit", small_snapshot, "--save", str(tmp_path / "audit")])
    assert spark.read.parquet(str(tmp_path / "audit")).count() == 2
