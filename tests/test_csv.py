"""Tests for CSV write/read round trips and parsing parity with Python's ``csv.reader``."""

import csv
import io
import math
import random
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlens.datasets import BOOKINGS
from loanlens.operators import csv_text, joins
from loanlens.operators.csv_records import CsvRecords
from loanlens.operators.frames import create_local_df
from loanlens.sources.csv_blocks import BLOCK_BYTES, read_blocks
from loanlens.sources.csv_files import export_csv, read_csv, read_raw_csv, write_csv
from tests.support import assert_rows_equal, configured, collect_sorted_rows

_SPECIAL_CHARS = 'a,"\\\n\r\t #\0é🙂'
_FILES_SCHEMA = "file_id bigint, csv_text string"


@given(
    st.lists(
        st.tuples(*[st.none() | st.text(_SPECIAL_CHARS, min_size=1)] * 2), min_size=30
    )
)
def test_strings_round_trip(spark, tmp_path_factory, rows):
    df = create_local_df(spark, rows, "`first, column` string, second string")
    path = str(tmp_path_factory.mktemp("csv"))
    export_csv(df, path)
    assert_rows_equal(read_csv(spark, path, df.schema), rows)


def test_numbers_and_timestamps_round_trip_and_overwrite_previous_export(
    spark, tmp_path
):
    rows = [
        (2**63 - 1, 0.1 + 0.2, datetime(2024, 3, 10, 2, 30, 0, 1)),
        (None, -math.inf, None),
    ]
    df = create_local_df(spark, rows, "id bigint, amount double, at timestamp_ntz")
    export_csv(df.union(df), str(tmp_path))
    export_csv(df, str(tmp_path))
    assert collect_sorted_rows(read_csv(spark, str(tmp_path), df.schema)) == rows


def test_export_preserves_unrelated_files_and_keeps_previous_output_on_failure(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("mine")
    range_df = spark.range(24, numPartitions=12)
    export_csv(range_df, str(tmp_path))
    with pytest.raises(Exception, match="no more"):
        export_csv(
            range_df.selectExpr("if(id < 23, 0, raise_error('no more')) id"),
            str(tmp_path),
        )
    notes, *parts = (file.read_text() for file in sorted(tmp_path.iterdir()))
    assert notes == "mine" and parts == [f"id\n{i}\n{i + 1}\n" for i in range(0, 24, 2)]


def test_preserves_single_column_null_rows(spark, tmp_path):
    df = create_local_df(spark, [(None,), ("a",), (None,)], "purpose string")
    write_csv(df, f"{tmp_path}/new")
    assert read_csv(spark, f"{tmp_path}/new", df.schema).count() == 3


# These files intentionally violate the schema.
@pytest.mark.parametrize(
    "text", ["loan_id,region,loan_amount\n", "loan_id,loan_amount,region\nx,1,a"]
)
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "part.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), BOOKINGS.schema).collect()


def test_read_raw_csv_uses_file_header(spark, tmp_path):
    path = tmp_path / "regions.csv"
    text = '\ufeffRegion,Loan Id,loan_amount,x\r\n"a\nb",17.0,5,007\r\n\r\nc,n/a,abc\r\nn/a\r\n'
    path.write_bytes(text.encode())
    raw_df = read_raw_csv(spark, str(path), BOOKINGS.schema)
    assert raw_df.columns == ["Region", "Loan Id", "loan_amount", "x"]
    assert [dtype for _, dtype in raw_df.dtypes] == [
        "string",
        "bigint",
        "string",
        "string",
    ]
    assert_rows_equal(
        raw_df,
        [("a\nb", 17, "5", "007"), ("c", None, "abc", None), ("n/a", *[None] * 3)],
    )


def _with_split_size(spark, split_bytes: int):
    return configured(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)})


@pytest.mark.parametrize(("ending", "broadcast"), [("\r\n", 999), ("\n", 0)])
def test_splits_large_files_at_record_boundaries(
    spark, tmp_path, monkeypatch, ending, broadcast
):
    monkeypatch.setattr(joins, "MAX_LOOKUP_ROWS", broadcast)
    # Synthetic notes with many quotes and line breaks; one spans several blocks.
    rng = random.Random(8)
    notes = [
        "".join(rng.choices(_SPECIAL_CHARS, k=rng.randint(1, 12))) for _ in range(900)
    ]
    rows = [
        (str(i), note, notes[-i]) for i, note in enumerate([*notes, "plain\n" * 900])
    ]
    for name in ("a.csv", "b.csv"):
        with open(tmp_path / name, "w", newline="", encoding="utf-8-sig") as file:
            file.write(f'id,notes,more{ending}stray,5" disk,x{ending}{ending}')
            csv.writer(file, lineterminator=ending, quoting=csv.QUOTE_ALL).writerows(
                rows
            )
    with _with_split_size(spark, 1500):
        assert read_blocks(spark, {"d": str(tmp_path)}).rdd.getNumPartitions() > 20
        df = read_raw_csv(spark, str(tmp_path))
    assert df.columns == ["id", "notes", "more"]
    assert_rows_equal(df, [*rows, ("stray", '5" disk', "x")] * 2)


@pytest.mark.parametrize("ending", ["\n", "\r"])
def test_blocks_reconstruct_file_and_preserve_input_splits(spark, tmp_path, ending):
    text = ending.join(f"{i},é🙂" for i in range(600_000))
    (tmp_path / "large.csv").write_bytes(text.encode())
    with _with_split_size(spark, 3 * BLOCK_BYTES // 2):
        blocks_df = read_blocks(spark, {"d": str(tmp_path)})
    block_texts = [row.text for row in sorted(blocks_df.collect())]
    assert len(block_texts) == 5 and "".join(block_texts) == text


def test_handles_mixed_line_endings_and_header_variants(spark, tmp_path):
    texts = ["a,b\r\n1,x\r\n2,y"] * 12
    texts += [
        "a,b\r1,x\r2,y\r",
        "A,B\n1,x\r\n2,y\r\n",
        "a,b\r\n1,x\n2,y\n",
        "\n\nb,a\nx,1\ry,2",
    ]
    for i, text in enumerate([*texts, "", "a", "b\nz"]):
        (tmp_path / f"{i}.csv").write_bytes(text.encode())
    expected = [("1", "x"), ("2", "y")] * len(texts) + [(None, "z")]
    assert_rows_equal(read_raw_csv(spark, str(tmp_path)), expected)


def test_malformed_records_raise_unless_quarantined(spark, tmp_path):
    # This file is intentionally malformed.
    path = tmp_path / "cut.csv"
    quarantine_path = str(tmp_path / "aside")
    path.write_text('a,b\n1,x,EXTRA\n2,y\n3,"z",""\n4,"cut\n5,off')
    with pytest.raises(ValueError, match="cut.csv is (overlong|unclosed)"):
        read_raw_csv(spark, str(path))
    assert_rows_equal(
        read_raw_csv(spark, str(path), malformed_path=quarantine_path), [("2", "y")]
    )
    assert_rows_equal(
        spark.read.parquet(quarantine_path).select("record_no", "status", "text"),
        [
            (1, "overlong", "1,x,EXTRA"),
            (3, "overlong", '3,"z",""'),
            (4, "unclosed", '4,"cut\n5,off'),
        ],
    )


def _create_block_size_datasets(spark, texts: list[str], block_sizes: list[int]):
    """Split each text into blocks of each size, using the block size as the dataset name."""
    rows = [
        (str(size), file_id, start, text[start : start + size])
        for size in block_sizes
        for file_id, text in enumerate(texts)
        for start in range(0, len(text), size)
    ]
    return create_local_df(
        spark, rows, "dataset_name string, file_id long, block_no long, text string"
    )


@settings(max_examples=3)
@given(st.lists(st.text('ab,,""\n\r 🙂', max_size=30), min_size=100, max_size=150))
def test_parsing_matches_python_csv_for_any_block_size(spark, texts):
    block_sizes, texts = [1, 2, 3, 7, 99], [
        "\ufeff\r\nh,i\n" + text for text in [*texts, "," * 40]
    ]
    records_df = CsvRecords.from_blocks(
        _create_block_size_datasets(spark, texts, block_sizes)
    ).records()
    expected = [
        (str(size), file_id, record_no, fields)
        for size in block_sizes
        for file_id, text in enumerate(texts)
        for record_no, fields in enumerate(_parse_with_python_csv(text[1:]))
        if record_no
    ]
    assert_rows_equal(records_df.drop("status"), expected)


def test_oversized_record_is_not_reassembled(spark):
    oversized_record = '"' + "stray\n" * 20 + '"'
    blocks_df = _create_block_size_datasets(
        spark, [f"a\n{oversized_record}\nlast"], [9]
    )
    parsed = CsvRecords.from_blocks(blocks_df, max_record_chars=50)
    assert_rows_equal(
        parsed.records().select("status", "fields"),
        [("oversized", None), ("ok", ["last"])],
    )
    assert (
        "".join(row.text for row in sorted(parsed.malformed().collect()))
        == oversized_record
    )


def _parse_with_python_csv(text: str) -> list[list[str] | None]:
    """Parse text with ``csv.reader``, representing a record with an unclosed quote as None.

    An unclosed quote is detected when the appended sentinel line is parsed as part of the field.
    """
    *records, last_record = filter(
        None, csv.reader(io.StringIO(text + "\nEND", newline=""))
    )
    return records if last_record == ["END"] else [*records, None]


@given(st.lists(st.text('ab,,""\n\r \\', max_size=30), min_size=40, max_size=80))
def test_split_records_matches_python_csv(spark, texts):
    records_df = csv_text.split_records(
        create_local_df(spark, enumerate(texts), _FILES_SCHEMA)
    )
    expected = [
        (file_id, record_no, fields)
        for file_id, text in enumerate(texts)
        for record_no, fields in enumerate(_parse_with_python_csv(text))
    ]
    assert_rows_equal(records_df.select("file_id", "record_no", "fields"), expected)


def test_parses_large_fields_and_wide_records_without_truncation(spark):
    note = 'line "one",\n' * 100_000
    text = (
        "notes" + ",x" * 20_000 + '\n"' + note.replace('"', '""') + '"' + ',""' * 20_000
    )
    files_df = create_local_df(spark, [(1, text)], _FILES_SCHEMA)
    assert csv_text.read_columns(files_df, ["notes"]).collect() == [(1, note)]


def test_quarantines_malformed_records_with_original_text(spark):
    files_df = create_local_df(
        spark, [(1, 'a,b\n1,2,3\n4,5\n6,"open\n7,8\n'), (2, "")], _FILES_SCHEMA
    )
    assert_rows_equal(
        csv_text.malformed(csv_text.parse_named_columns(files_df, ["b"])),
        [
            (1, 1, "too many fields", "1,2,3"),
            (1, 3, "unclosed quote", '6,"open\n7,8\n'),
        ],
    )
    assert_rows_equal(
        csv_text.read_columns(files_df, ["b", "absent"]), [(1, "5", None)]
    )
