"""Format conversations for training, using a finite-state machine over their roles.

The state is the role of the previous turn. Each turn makes a transition, which the template either
allows or forbids, and emits that role's segments with their loss flags. Only built-in Spark
functions are used.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    floor,
    lag,
    lit,
    max_by,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from loanlens.functions.general import bind

# The state before the first turn. It cannot collide with a role: null roles become empty strings.
START_STATE = None

# Conversations are partitioned into blocks of this many turn numbers, which spreads a long
# conversation across many tasks.
TURNS_PER_BLOCK = 4096


@dataclass(frozen=True)
class Role:
    """Formatting and ordering rules for a role's turns.

    Attributes:
        opening: The control string before the text.
        closing: The control string after the text.
        follows: The states that may precede this role: role names or ``START_STATE``.
        may_end: Whether a conversation is complete after this role.
        loss: Whether the text contributes to the training loss.
        closing_loss: Whether the closing control string contributes to the training loss.
    """

    opening: str
    closing: str
    follows: tuple[str | None, ...] = ()
    may_end: bool = False
    loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A declarative chat format.

    Attributes:
        begin: The control string before the first turn.
        roles: The known roles, keyed by name.
        unknown: The fallback for any other role. The role name and ``name_end`` follow its opening.
        name_end: The control string after the name of an unknown role.

    Raises:
        ValueError: If control strings could overlap or shadow each other, or two roles share an
            opening. Such a format could not be parsed unambiguously.
    """

    begin: str
    roles: Mapping[str, Role]
    unknown: Role
    name_end: str

    def __post_init__(self) -> None:
        controls = self.controls
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )
        if any(a[0] in b[1:] for a in controls for b in controls):
            raise ValueError(
                "A control string's first character must not occur inside any"
            )
        if any(a.startswith(b) for a, b in permutations(controls, 2)):
            raise ValueError("No control string may begin with another")
        openings = [role.opening for role in self._all_roles]
        other_controls = {
            self.begin,
            self.name_end,
            *(role.closing for role in self._all_roles),
        }
        if len(set(openings) - other_controls) < len(openings):
            raise ValueError("Each role needs an opening that is used for nothing else")

    @property
    def _all_roles(self) -> list[Role]:
        return [*self.roles.values(), self.unknown]

    @property
    def controls(self) -> list[str]:
        """All distinct control strings, sorted."""
        delimiters = [
            delim for role in self._all_roles for delim in (role.opening, role.closing)
        ]
        return sorted({self.begin, self.name_end, *delimiters})

    @property
    def _control_start(self) -> str:
        """A regex matching the first character of a control string, at any level of escaping."""
        patterns = [
            rf"{re.escape(c[0])}(?=\\*+{re.escape(c[1:])})" for c in self.controls
        ]
        first_chars = re.escape(
            "".join(sorted({control[0] for control in self.controls}))
        )
        return f"(?=[{first_chars}])({'|'.join(patterns)})"

    def escape(self, text: Column) -> Column:
        """Insert a backslash after each control string's first character, even if escaped."""
        return regexp_replace(text, self._control_start, r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Remove one level of escaping. This is the exact inverse of ``escape``."""
        return regexp_replace(text, self._control_start + r"\\", "$1")

    def allows(self, state: Column, role: Column) -> Column:
        """Check whether the transition from ``state`` to ``role`` is valid."""
        allowed = lit(False)
        for name, spec in self.roles.items():
            for prev_state in spec.follows:
                allowed |= (role == name) & state.eqNullSafe(lit(prev_state))
        return allowed

    def accepts(self, state: Column) -> Column:
        """Check whether a conversation may end in ``state``."""
        return state.isin([name for name, role in self.roles.items() if role.may_end])

    def emit(self, state: Column, role: Column, text: Column) -> Column:
        """Return a turn's opening, body and closing as structs of ``text`` and ``loss``."""
        prefix = when(state.isNull(), self.begin).otherwise("")

        def render(spec: Role, *name_parts: Column) -> Column:
            parts = [
                (concat(prefix, lit(spec.opening), *name_parts), False),
                (self.escape(text), spec.loss),
                (lit(spec.closing), spec.closing_loss),
            ]
            return array(
                *(struct(a.alias("text"), lit(b).alias("loss")) for a, b in parts)
            )

        cases = [when(role == name, render(spec)) for name, spec in self.roles.items()]
        return coalesce(
            *cases, render(self.unknown, self.escape(role), lit(self.name_end))
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into turns, each a struct of ``role`` and ``text``."""

        def get_body(turn: Column, role: Role) -> Column:
            length = F.length(turn) - len(role.opening) - len(role.closing)
            return turn.substr(lit(len(role.opening) + 1), length)

        def to_turn(role: Column, text: Column) -> Column:
            return struct(role.alias("role"), self.unescape(text).alias("text"))

        def parse_turn(turn: Column) -> Column:
            cases = [
                when(
                    turn.startswith(role.opening),
                    to_turn(lit(name), get_body(turn, role)),
                )
                for name, role in self.roles.items()
            ]
            parts = split(get_body(turn, self.unknown), re.escape(self.name_end), 2)
            return coalesce(
                *cases, bind(parts, lambda p: to_turn(self.unescape(p[0]), p[1]))
            )

        opening_pattern = "|".join(re.escape(role.opening) for role in self._all_roles)
        turns = F.filter(split(formatted, f"(?={opening_pattern})"), lambda _, i: i > 0)
        return transform(turns, parse_turn)


INSTRUCT_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": Role("[SYSTEM]", "[/SYSTEM]", follows=(START_STATE,)),
        "user": Role("[INST]", "[/INST]", follows=(START_STATE, "system", "assistant")),
        "assistant": Role(
            "[ANSWER]", "</s>", follows=("user", "tool"), may_end=True, loss=True
        ),
        "tool": Role("[TOOL]", "[/TOOL]", follows=("assistant", "tool")),
    },
    unknown=Role("[ROLE]", "[/ROLE]"),
    name_end="[SAYS]",
)


def _with_turn_states(conversations: DataFrame, block_turns: int) -> DataFrame:
    """Return the turns with their ``turn_no`` and incoming ``state`` (the previous role).

    If a conversation spans several blocks (``is_split``), each block starts with a temporary
    carry-over row holding the last role and the total turn count of the preceding blocks.
    """
    turns = conversations.select(
        "conv_id",
        coalesce(floor(col("turn") / block_turns), lit(2**63 - 1)).alias("block"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
        lit(1).alias("turns"),
        lit(True).alias("is_turn"),
    )
    block_stats = turns.groupBy("conv_id", "block").agg(
        count("*").alias("turns"), F.max(struct("turn", "role"))["role"].alias("role")
    )
    block_window = Window.partitionBy("conv_id").orderBy("block")
    carryover_rows = block_stats.select(
        "conv_id",
        "block",
        lag("role").over(block_window).alias("role"),
        (F.sum("turns").over(block_window) - col("turns")).alias("turns"),
        lit(False).alias("is_turn"),
        (count("*").over(Window.partitionBy("conv_id")) > 1).alias("is_split"),
    ).filter("is_split")
    turn_window = Window.partitionBy("conv_id", "block").orderBy(
        "is_turn", "turn", "role", "text"
    )
    running_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    state_cols = {
        "state": lag("role").over(turn_window),
        "turn_no": F.sum("turns").over(running_window) - 1,
        "is_split": ~bool_and("is_turn").over(running_window),
    }
    combined = turns.unionByName(carryover_rows, allowMissingColumns=True)
    return combined.withColumns(state_cols).filter("is_turn")


def format_turns(
    conversations: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    block_turns: int = TURNS_PER_BLOCK,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per input row, with ``conv_id``, a zero-based ``turn_no``, ``role``,
    ``segments``, ``allowed`` (the transition is valid) and ``may_end``. A conversation does not
    have to fit in one partition: each row carries its ``block``, and ``is_split`` marks
    conversations that span several blocks.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. Null roles and
    texts become empty strings, and rows with a null ``conv_id`` form one conversation. Empty, very
    long, duplicate and disallowed turns are formatted in full like any other, and their role
    becomes the next state. Other columns are ignored, and empty input returns no rows.
    """
    state, role = col("state"), col("role")
    return _with_turn_states(conversations, block_turns).select(
        "conv_id",
        "block",
        "is_split",
        "turn_no",
        "role",
        template.emit(state, role, col("text")).alias("segments"),
        template.allows(state, role).alias("allowed"),
        template.accepts(role).alias("may_end"),
    )


def join_turns(turns: DataFrame) -> DataFrame:
    """Aggregate the output of ``format_turns`` into one training example per conversation.

    Each example has the full ``text``, its ``segments``, ``valid_order``, ``first_invalid_turn``
    and ``complete``. A conversation must fit in a single row; keep longer ones as separate turns.
    """
    sorted_turns = sort_array(collect_list(struct("turn_no", "segments")))
    agg_exprs = [
        flatten(sorted_turns["segments"]).alias("segments"),
        bool_and("allowed").alias("valid_order"),
        F.min(when(~col("allowed"), col("turn_no"))).alias("first_invalid_turn"),
        max_by("may_end", "turn_no").alias("complete"),
    ]
    # Turns are already partitioned by block, so only split conversations need another shuffle.
    unsplit = (
        turns.filter("NOT is_split")
        .groupBy("conv_id", "block")
        .agg(*agg_exprs)
        .drop("block")
    )
    examples = unsplit.union(
        turns.filter("is_split").groupBy("conv_id").agg(*agg_exprs)
    )
    return examples.withColumn("text", array_join(col("segments.text"), ""))
