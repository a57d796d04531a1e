"""A restart reuses parsed records from a failed attempt unless they are stale or incomplete."""

from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from loanlens.datasets import DATASETS, PURPOSES, RAW_ZONE
from loanlens.plans.stages import jobs
from loanlens.plans.stages.run import StageFailed, run_all
from loanlens.sources.files import Folder
from loanlens.sources.scratch import resumable_tables
from tests.support import collect_sorted_rows


def _list_input_files(df) -> list[Path]:
    return sorted(Path(urlparse(uri).path) for uri in df.inputFiles())


def test_restart_reparses_raw_files_only_if_changed(spark, tmp_path, monkeypatch):
    raw_dir, captured_reads = tmp_path / RAW_ZONE, []
    raw_dir.mkdir()
    for dataset in DATASETS.values():
        (raw_dir / dataset.file_name).write_text("purpose\ncar\n")

    def capture_and_fail(workspace, extracts):
        purposes_df = extracts.tables[PURPOSES.name]
        captured_reads.append(
            (collect_sorted_rows(purposes_df), _list_input_files(purposes_df))
        )
        raise InterruptedError("Stopped by the test")

    def run_failing_attempt():
        with pytest.raises(StageFailed):
            run_all(spark, str(tmp_path), str(tmp_path), datetime(2024, 3, 4))
        return captured_reads.pop()

    monkeypatch.setattr(jobs, "update_catalog", capture_and_fail)
    rows, files = run_failing_attempt()
    assert rows == [("car",)] and run_failing_attempt() == (rows, files)
    (raw_dir / PURPOSES.file_name).write_text("purpose\nvan\n")
    assert run_failing_attempt()[0] == [("van",)]


def test_resumable_tables_reuses_only_complete_checkpoints(spark, tmp_path):
    checkpoint_dir = Folder(spark, str(tmp_path))

    def store_and_fail(*sizes):
        with pytest.raises(InterruptedError), resumable_tables(
            spark, checkpoint_dir, 2
        ) as store:
            tables = [store(spark.range(size)) for size in sizes]
            result = [table.count() for table in tables], _list_input_files(tables[0])
            raise InterruptedError("Stopped by the test")
        return result

    _, partial_files = store_and_fail(1)
    assert not partial_files[0].exists()
    counts, files = store_and_fail(2, 3)
    assert counts == [2, 3] and store_and_fail(4, 5) == (counts, files)

    # Truncate a checkpoint file to simulate corruption.
    files[0].write_bytes(b"")
    with resumable_tables(spark, checkpoint_dir, 2) as store:
        tables = [store(spark.range(size)) for size in (6, 7)]
        assert [table.count() for table in tables] == [6, 7]
        files = _list_input_files(tables[0])
    assert not files[0].exists()
