"""Test that streaming results are independent of input order, batching and commit failures."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loanlens.crosscheck import build_duckdb_sql
from loanlens.datasets import ARRIVALS_SCHEMA
from loanlens.plans.cleaning.tables import LoanBook, read_arrivals
from loanlens.plans.reports.marts import MARTS
from loanlens.sources import snapshot
from loanlens.sources.csv_files import write_csv
from loanlens.sources.files import Folder
from loanlens.sources.tables import ParquetTables
from loanlens.streaming import queries
from loanlens.streaming.ingest import ingest_loan_files, open_quarantine_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    configured,
    connect_duckdb,
    write_table,
)

_STREAMED_TABLE = {
    **{name: "loan_arrivals" for name in vars(queries) if name.startswith("stream_")},
    "republish_replaced_files": "landing_files",
}
del _STREAMED_TABLE["stream_table"]


def _split_randomly(data_dir: str, name: str, num_splits: int) -> list[pa.Table]:
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    shuffled_indices = random.Random(5).sample(range(len(table)), len(table))
    return [
        table.take(shuffled_indices[start::num_splits]) for start in range(num_splits)
    ]


def _create_snapshot_without_table(data_dir: str, name: str, target_dir: Path) -> Path:
    target_dir.mkdir()
    for path in Path(data_dir).iterdir():
        if path.stem != name:
            (target_dir / path.name).symlink_to(path)
    return target_dir


def _stop_at_first_commit(monkeypatch, query, *args, committed: bool) -> None:
    original_touch = Folder.touch

    def interrupt_commit(folder, name):
        is_lookup = folder.path.endswith("/lookup")
        if committed or is_lookup:
            original_touch(folder, name)
        if not is_lookup:
            raise InterruptedError("Stopped by the test")

    with monkeypatch.context() as patches:
        patches.setattr(Folder, "touch", interrupt_commit)
        with pytest.raises(StreamingQueryException, match="Stopped by the test"):
            query(*args)


@pytest.mark.parametrize("name", _STREAMED_TABLE)
def test_handles_shuffled_input_and_restarts(
    spark, awkward_snapshot, tmp_path, monkeypatch, name
):
    query = getattr(queries, name)
    table_name = _STREAMED_TABLE[name]
    snapshot_dir = _create_snapshot_without_table(
        awkward_snapshot, table_name, tmp_path / "snapshot"
    )
    args = (spark, str(snapshot_dir), str(tmp_path / "output"))
    monkeypatch.setattr(snapshot, "MAX_BATCH_BYTES", 1)
    first_batch, *remaining_batches = _split_randomly(awkward_snapshot, table_name, 3)

    write_table(snapshot_dir, table_name, first_batch)
    _stop_at_first_commit(monkeypatch, query, *args, committed=True)
    for batch in remaining_batches:
        write_table(snapshot_dir, table_name, batch)
    _stop_at_first_commit(monkeypatch, query, *args, committed=False)
    assert_matches_sql(
        query(*args), connect_duckdb(awkward_snapshot), build_duckdb_sql(name)
    )


def test_column_profile_commits_state_without_broadcast_joins(spark, awkward_snapshot):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "12",
    }
    with configured(spark, settings):
        profile_df = queries.stream_column_profile(spark, awkward_snapshot)
    assert_matches_sql(
        profile_df,
        connect_duckdb(awkward_snapshot),
        build_duckdb_sql("stream_column_profile"),
    )


def test_ingest_reads_each_file_once_and_refreshes_marts(
    spark, awkward_snapshot, tmp_path
):
    landing_dir = tmp_path / "landing"
    loan_book = LoanBook.from_snapshot(spark, awkward_snapshot)
    tables = ParquetTables(spark, str(tmp_path / "marts"))
    landing_dir.mkdir()

    def ingest():
        return ingest_loan_files(
            spark, str(landing_dir), str(tmp_path / "stored"), loan_book, tables
        )

    assert ingest().isEmpty()
    for batch in _split_randomly(awkward_snapshot, "loan_arrivals", 2):
        write_csv(
            spark.createDataFrame(batch, ARRIVALS_SCHEMA),
            str(landing_dir),
            mode="append",
        )
        stored_df = ingest()
        # Corrupt the ingested files so that reprocessing one would quarantine a record.
        for path in landing_dir.glob("*.csv"):
            path.write_text("already,read\n1,2\n")

    assert_matches_sql(
        stored_df,
        connect_duckdb(awkward_snapshot),
        build_duckdb_sql("ingest_on_arrival"),
    )
    assert open_quarantine_table(spark, str(tmp_path / "stored")).read().isEmpty()
    expected_book = loan_book.with_loans(read_arrivals(spark, awkward_snapshot))
    for mart in MARTS:
        assert_rows_equal(tables.read(mart.name), mart.build(expected_book).collect())


def test_malformed_landing_files_do_not_block_valid_files(
    spark, awkward_snapshot, tmp_path
):
    # Synthetic landing files; all but the first two are deliberately corrupted.
    files = {
        "good.csv": b"arrival_id,loan_id,customer_id\n1,11,b'A'\n",
        "re[ordered] 100%.csv": b"Customer Id,extra,loan_id,arrival_id\r\nb'B',x,12,2",
        "cut.csv": b"arrival_id,loan_id,customer_id\n3,13,b'C'\n4,14,\"b'D",
        "noise.csv": b"\xff\x00\n\xfe\x01",
        "empty.csv": b"",
    }
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "stored")
    landing_dir.mkdir()
    for name, content in files.items():
        (landing_dir / name).write_bytes(content)
    loan_book = LoanBook.from_snapshot(spark, awkward_snapshot)
    marts = ParquetTables(spark, str(tmp_path / "marts"))
    stored_df = ingest_loan_files(spark, str(landing_dir), output_dir, loan_book, marts)
    assert_rows_equal(
        stored_df.select("arrival_id", "customer_id"), [(1, "A"), (2, "B"), (3, "C")]
    )
    reasons_df = open_quarantine_table(spark, output_dir).read().select("status")
    assert_rows_equal(reasons_df, [("unclosed",), ("foreign",)])

    (landing_dir / "also empty.csv").touch()
    assert (
        ingest_loan_files(spark, str(landing_dir), output_dir, loan_book, marts).count()
        == 3
    )
