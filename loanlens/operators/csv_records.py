"""Parallel parsing of CSV files that are split into text blocks at arbitrary offsets.

A task that starts midway through a file cannot know whether it is inside quotes. Each block
therefore first computes its state transition for every possible start state. Chaining these small
summaries gives each block its actual start state and first record number. Parsing is not
speculative, so it is robust to stray quotes, and only records that span blocks are shuffled.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    get,
    left,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from loanlens.functions.csv_syntax import (
    ends_inside_quotes,
    parse_fields,
    extract_records,
    strip_bom,
)
from loanlens.functions.general import bind, evaluate_once
from loanlens.functions.names import normal_header, normal_name
from loanlens.operators.frames import collect_if_small
from loanlens.operators.joins import broadcast_if_small
from loanlens.session import add_package_to_worker_path
from loanlens.sources.scratch import read_in_one_scan, materialize

FILE_KEY = ["dataset_name", "file_id"]

# Parsing materializes the block start states, the per-block records and the cross-block records.
STORED_TABLES = 3

# Parser states at the start of a block: where a quote would open a field, in unquoted text, inside
# quotes, or at the start of the file. Each prefix puts the record regex into the matching state.
_OPENING, _UNQUOTED, _QUOTED, _FILE_START = range(4)
_STATE_PREFIXES = [",", "x", '"', ","]

# The first fields are stored as separate columns to allow column pruning.
_FIELD_COLUMNS = [f"field_{position}" for position in range(24)]

Header = tuple[str, ...]


def _split_block(state: Column) -> Column:
    """Split a block at record boundaries, after adding a state prefix and a trailing sentinel x."""
    text = col("text")
    body = when(state == _FILE_START, strip_bom(text)).otherwise(text)
    return extract_records(concat(lit(_STATE_PREFIXES)[state], body, lit("x")))


def _compute_transition(state: int) -> Column:
    """Return a block's end state, its part count and the lengths of its first and last parts."""

    def summarize_parts(parts: Column) -> Column:
        part_count = size(parts)
        last_part = element_at(parts, -1)
        end_state = bind(
            left(last_part, length(last_part) - 1),
            lambda tail: when(ends_inside_quotes(tail), _QUOTED)
            .when(ends_inside_quotes(concat(tail, lit('"'))), _OPENING)
            .otherwise(_UNQUOTED),
        )
        head_length = length(parts[0]) - when(part_count == 1, 2).otherwise(1)
        return array(end_state, part_count, head_length, length(last_part) - 1)

    return bind(_split_block(lit(state)), summarize_parts)


def _compute_all_transitions() -> Column:
    """Return a block's transition for each start state. Most blocks need only two evaluated."""
    text = col("text")
    quoted_passthrough = array(lit(_QUOTED), lit(1), length(text), lit(0))
    return bind(
        _compute_transition(_OPENING),
        lambda default: concat(
            default,
            when(text.startswith('"'), _compute_transition(_UNQUOTED)).otherwise(
                default
            ),
            when(text.contains('"'), _compute_transition(_QUOTED)).otherwise(
                quoted_passthrough
            ),
            when(
                text.startswith("\N{BYTE ORDER MARK}"), _compute_transition(_FILE_START)
            ).otherwise(default),
        ),
    )


def _resolve_block_states(blocks: pa.Table, max_record_chars: int) -> pa.Table:
    """Resolve each block's start state by chaining the transitions of one file.

    A span is the text from a block's last record boundary to the next boundary in a later block.
    """
    blocks = blocks.sort_by("block_no")
    if len(blocks["block_no"].unique()) < len(blocks):
        raise ValueError(f"A block of file {blocks['file_id'][0]} is given twice")
    transitions = (
        blocks["courses"].combine_chunks().flatten().to_numpy().reshape(-1, 4, 4)
    )
    *start_states, final_state = accumulate(
        transitions[:, :, 0],
        lambda state, end_states: end_states[state],
        initial=_FILE_START,
    )
    _, part_counts, head_lengths, tail_lengths = transitions[
        np.arange(len(transitions)), start_states
    ].T.astype(np.int64)
    has_boundary = part_counts > 1
    tail_span = np.cumsum(has_boundary)
    head_span = tail_span - has_boundary
    span_lengths = np.bincount(
        np.append(head_span, tail_span),
        np.append(head_lengths, tail_lengths * has_boundary),
    )
    is_blank = span_lengths[head_span] == 0
    record_counts = has_boundary * (part_counts - 1 - is_blank)
    span_errors = np.where(span_lengths > max_record_chars, "oversized", None)
    if final_state == _QUOTED:
        span_errors[-1] = "unclosed"
    state_columns = {
        "state": pa.array(start_states, pa.int32()),
        "first_no": np.cumsum(record_counts)
        - record_counts
        - (has_boundary & is_blank),
        "head_problem": pa.array(span_errors[head_span], pa.string()),
        "tail_problem": pa.array(span_errors[tail_span], pa.string()),
    }
    return pa.table(
        {name: blocks[name] for name in (*FILE_KEY, "block_no")} | state_columns
    )


def _split_blocks_into_records(blocks: DataFrame, block_states: DataFrame) -> DataFrame:
    """Return one row per record or fragment, with any ``problem`` that prevents reassembly."""
    position, part = col("place"), col("part")
    is_head = position == 0
    is_tail = position == col("parts") - 1
    prefix_length = is_head.cast("int")
    suffix_length = is_tail.cast("int")
    trimmed = part.substr(
        1 + prefix_length, length(part) - prefix_length - suffix_length
    )
    error = when(is_head, col("head_problem")).when(is_tail, col("tail_problem"))
    return (
        blocks.join(broadcast_if_small(block_states), [*FILE_KEY, "block_no"])
        .withColumn("text", evaluate_once(_split_block(col("state"))))
        .withColumn("parts", size("text"))
        .select("*", posexplode("text").alias("place", "part"))
        .select(
            *FILE_KEY,
            (col("first_no") + position).alias("record_no"),
            when(is_head | is_tail, col("block_no")).alias("piece_no"),
            error.alias("problem"),
            when(is_head | is_tail, trimmed).otherwise(part).alias("text"),
        )
    )


def _with_parsed_fields(df: DataFrame) -> DataFrame:
    """Parse complete records, keeping their raw text only if the fields cannot reconstruct it."""
    text = col("text")
    fields = col("fields")
    is_complete = col("piece_no").isNull()
    columns = {
        "text": when(~is_complete | text.contains('"'), text),
        "field_count": array_size(fields),
        **{name: get(fields, position) for position, name in enumerate(_FIELD_COLUMNS)},
        "more_fields": F.slice(fields, len(_FIELD_COLUMNS) + 1, array_size(fields)),
    }
    parsed_df = df.withColumn(
        "fields", evaluate_once(when(is_complete, parse_fields(text)))
    )
    return parsed_df.withColumns(columns).drop("fields")


def _get_field(position: int) -> Column:
    if position < len(_FIELD_COLUMNS):
        return col(_FIELD_COLUMNS[position])
    return get("more_fields", position - len(_FIELD_COLUMNS))


def _get_fields() -> Column:
    return F.slice(concat(array(*_FIELD_COLUMNS), "more_fields"), 1, col("field_count"))


@dataclass(frozen=True)
class CsvRecords:
    """The records of a set of CSV files, numbered per file with the header as record 0.

    Attributes:
        whole: Records that were parsed into fields.
        pieces: Text fragments of the other records, sequenced by ``piece_no`` and never
            reassembled.
    """

    whole: DataFrame
    pieces: DataFrame

    @classmethod
    def from_blocks(
        cls,
        blocks: DataFrame,
        materialize_fn: Callable[[DataFrame], DataFrame] | None = None,
        max_record_chars: int = 2**28,
    ) -> "CsvRecords":
        """Parse files in two passes over their blocks and materialize one columnar copy.

        Args:
            blocks: DataFrame with ``dataset_name``, ``file_id``, ``block_no`` and ``text``. Must
                produce the same rows in both passes.
            materialize_fn: Writes a DataFrame and reads it back. By default, it is written to
                the shared scratch directory.
            max_record_chars: Maximum length of a record that spans blocks. A longer one, such as
                the text between two distant stray quotes, would not fit in a task's memory and
                is flagged as ``oversized``.
        """
        materialize_fn = materialize_fn or (lambda df: materialize(df, "csv-records"))
        blocks = blocks.select(*FILE_KEY, "block_no", "text").filter(col("text") != "")
        state_ddl = "state int, first_no long, head_problem string, tail_problem string"
        schema = f"{blocks.drop('text').schema.toDDL()}, {state_ddl}"
        add_package_to_worker_path(blocks.sparkSession)
        transitions_by_file = (
            blocks.withColumn("courses", _compute_all_transitions())
            .drop("text")
            .groupBy(*FILE_KEY)
        )
        block_states = transitions_by_file.applyInArrow(
            lambda file_blocks: _resolve_block_states(file_blocks, max_record_chars),
            schema,
        )
        block_records = materialize_fn(
            _with_parsed_fields(
                _split_blocks_into_records(blocks, materialize_fn(block_states))
            )
        )

        fragments = block_records.filter("piece_no IS NOT NULL AND text != ''")
        sorted_fragments = sort_array(collect_list(struct("piece_no", "text")))
        reassembled_df = (
            fragments.filter("problem IS NULL")
            .groupBy(*FILE_KEY, "record_no", "problem")
            .agg(array_join(sorted_fragments["text"], "").alias("text"))
            .withColumn("piece_no", lit(None).cast("long"))
        )
        complete_df = read_in_one_scan(
            block_records, materialize_fn(_with_parsed_fields(reassembled_df))
        ).filter("piece_no IS NULL")
        return cls(complete_df, fragments.filter("problem IS NOT NULL"))

    @cached_property
    def _headers(self) -> DataFrame:
        return self.whole.filter("record_no = 0").select(
            *FILE_KEY, _get_fields().alias("header")
        )

    def _judged(self) -> DataFrame:
        header_widths = self._headers.select(*FILE_KEY, size("header").alias("width"))
        width_diff = col("field_count") - coalesce("width", lit(0))
        status = (
            when(width_diff > 0, "overlong")
            .when(width_diff < 0, "short")
            .otherwise("ok")
        )
        records = self.whole.filter("record_no > 0").join(
            broadcast_if_small(header_widths), FILE_KEY, "left"
        )
        return records.withColumns({"status": status, "fields": _get_fields()})

    def records(self) -> DataFrame:
        """Return every non-header record with its ``status`` and, if parsed, its ``fields``.

        A record is ``ok`` if its field count matches the header, ``short`` if it has fewer fields
        and ``overlong`` if it has more. It is ``unclosed`` if it has an unterminated quote, in
        which case it extends to the end of the file.
        """
        record_key = [*FILE_KEY, "record_no"]
        unparsed_df = self.pieces.filter("record_no > 0").select(
            *record_key, col("problem").alias("status")
        )
        parsed_df = self._judged().select(*record_key, "status", "fields")
        return parsed_df.unionByName(unparsed_df.distinct(), allowMissingColumns=True)

    def malformed(self) -> DataFrame:
        """Return the raw ``text`` and ``status`` of the records that ``table`` rejects.

        An unclosed or oversized record has one row per fragment.
        """
        raw_text = coalesce("text", array_join("fields", ","))
        overlong_df = (
            self._judged().filter("status = 'overlong'").withColumn("text", raw_text)
        )
        columns = [*FILE_KEY, "record_no", "piece_no", "status", "text"]
        unparsed_df = self.pieces.withColumnRenamed("problem", "status")
        return overlong_df.select(columns).union(unparsed_df.select(columns))

    def headers(self, max_headers: int = 10_000) -> dict[str, list[Header]]:
        """Return each dataset's distinct headers, most frequent first.

        Raises:
            ValueError: If there are more than ``max_headers``, e.g. when files have no header.
        """
        header_counts = self._headers.groupBy("dataset_name", "header").count()
        rows = collect_if_small(header_counts, max_headers)
        if rows is None:
            raise ValueError(
                f"The files have more than {max_headers} different headers"
            )
        headers: dict[str, list[Header]] = {}
        for dataset, header, _ in sorted(
            rows, key=lambda row: (-row["count"], row.header)
        ):
            headers.setdefault(dataset, []).append(tuple(header))
        return headers

    def table(
        self,
        dataset: str,
        column_mapping: Mapping[str, str],
        normalise: bool,
        headers: Sequence[Header] = (),
        leading: Iterable[Column | str] = (),
    ) -> DataFrame:
        """Return a dataset's ok and short records as string columns. Missing fields are null.

        Args:
            dataset: Dataset name.
            column_mapping: Maps each output column to its source header field.
            normalise: Whether to match header fields by normalised name rather than exactly. If
                several fields in a file match, the leftmost is used.
            headers: All of the dataset's distinct headers, if known. A single header avoids a join.
            leading: Columns to prepend, derived from ``file_id``, ``record_no`` and ``fields``.
        """
        to_match_key = normal_name if normalise else str
        source_fields = [to_match_key(field) for field in column_mapping.values()]
        in_dataset = col("dataset_name") == dataset
        records = self.whole.filter(in_dataset & (col("record_no") > 0)).withColumn(
            "fields", _get_fields()
        )
        if len(headers) == 1 and set(source_fields) <= set(
            header := [*map(to_match_key, headers[0])]
        ):
            width, values = lit(len(header)), [
                _get_field(header.index(field)) for field in source_fields
            ]
        else:
            header_names = (
                transform("header", normal_header) if normalise else col("header")
            )
            positions = bind(
                header_names,
                lambda names: array(
                    *(array_position(names, field) for field in source_fields)
                ),
            )
            layouts = self._headers.filter(in_dataset).select(
                *FILE_KEY,
                positions.cast("array<int>").alias("places"),
                size("header").alias("width"),
            )
            records = records.join(broadcast_if_small(layouts), FILE_KEY)
            width = col("width")
            values = [
                get("fields", col("places")[index] - 1)
                for index in range(len(source_fields))
            ]
        output_columns = [
            value.alias(name) for name, value in zip(column_mapping, values)
        ]
        return records.filter(col("field_count") <= width).select(
            *leading, *output_columns
        )


def merge_column_names(headers: Iterable[Header], normalise: bool) -> list[str]:
    """Return the distinct column names across all headers, keeping the first spelling of each."""
    names: dict[str, str] = {}
    for header in headers:
        for field in header:
            names.setdefault(normal_name(field) if normalise else field, field)
    return list(names.values())
