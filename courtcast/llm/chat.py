"""Format conversation turns as training text with a loss mask, using only native DataFrame operations."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS_PER_PART = 256

# Sink state entered when the current state has no transition for a role.
_ERROR_STATE = ""


@dataclass(frozen=True)
class TurnOrder:
    """A finite-state machine over roles. A role with no transition from the current state is out of order."""

    transitions: Mapping[str, Mapping[str, str]]
    start: str
    accepting: tuple[str, ...]

    @property
    def states(self) -> list[str]:
        target_states = (
            state for edges in self.transitions.values() for state in edges.values()
        )
        return sorted({_ERROR_STATE, self.start, *self.transitions, *target_states})


ALTERNATING_TURN_ORDER = TurnOrder(
    transitions={
        "opening": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    start="opening",
    accepting=("answered",),
)


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `turn_start`, role, `role_end`, text and `turn_end`. Defaults to ChatML.

    The loss mask covers the text of `trained_roles`, plus their end markers if `train_turn_end` is set. In roles and
    texts, `escape` and each of `control_strings` are encoded as `escape`, a number and a semicolon, so content cannot
    inject a turn.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>\n"
    control_strings: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>")
    escape: str = "\N{SYMBOL FOR ESCAPE}"
    trained_roles: tuple[str, ...] = ("assistant",)
    train_turn_end: bool = False
    order: TurnOrder = field(default_factory=lambda: ALTERNATING_TURN_ORDER)

    def __post_init__(self):
        markers = self.turn_start, self.turn_end
        if not all(
            any(control in marker for control in self.control_strings)
            for marker in markers
        ):
            raise ValueError("turn_start and turn_end must each hold a control string")
        escape_code_chars = set("0123456789;")
        if len(self.escape) != 1 or self.escape in escape_code_chars:
            raise ValueError(
                "escape must be one character, and neither a digit nor a semicolon"
            )
        for marker in (*self.control_strings, self.role_end):
            if not marker or self.escape in marker or marker[0] in escape_code_chars:
                raise ValueError(
                    f"{marker!r} is empty or could be mistaken for part of an escape"
                )

    def escaped(self, text: Column, is_role: bool = False) -> Column:
        for literal, escape_code in self._codes(is_role):
            text = F.replace(text, F.lit(literal), F.lit(escape_code))
        return text

    def unescaped(self, text: Column, is_role: bool = False) -> Column:
        for literal, escape_code in reversed(self._codes(is_role)):
            text = F.replace(text, F.lit(escape_code), F.lit(literal))
        return text

    def _codes(self, is_role: bool) -> list[tuple[str, str]]:
        reserved = [
            self.escape,
            *self.control_strings,
            *([self.role_end] if is_role else []),
        ]
        return [
            (literal, f"{self.escape}{index};")
            for index, literal in enumerate(reserved)
        ]


CHATML = ChatTemplate()


def format_parts(
    turns_df: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format (`conv_id`, `turn`, `role`, `text`) rows into parts that each span `turns_per_part` turn numbers.

    Returns `conv_id`, `part`, `segments` (an array of (`text`, `loss`)) and `walks` (a map from each possible start
    state to the state machine's end state and step count). Parts are independent, so a long conversation can be
    distributed across many tasks.

    Null texts and roles become empty strings, and text is never truncated. Null turn numbers sort last, ties are broken
    by role and text, and duplicate rows are kept as separate turns. Rows with a null `conv_id` form one conversation.
    Empty input produces empty output, and other columns are ignored.
    """
    turn_struct = F.struct(
        "turn", *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    )
    end_states = {
        state: _run_state_machine(F.col("turns.role"), state, template.order)
        for state in template.order.states
    }
    return (
        turns_df.groupBy(
            "conv_id", F.expr(f"bigint(turn) DIV {int(turns_per_part)} AS part")
        )
        .agg(F.sort_array(F.collect_list(turn_struct)).alias("turns"))
        .select(
            "conv_id",
            "part",
            F.flatten(
                F.transform("turns", lambda turn: _build_turn_segments(turn, template))
            ).alias("segments"),
            _as_map(end_states).alias("walks"),
        )
    )


def check_turn_order(parts_df: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Validate the turn order of each conversation in the output of `format_parts`, without aggregating any text.

    `status` is "complete", "unfinished" or "out_of_order". For "out_of_order", `bad_turn` is the zero-based index of
    the first invalid turn.
    """
    return _collect_parts(parts_df, "walks").select(
        "conv_id", *_turn_order_status_columns(template.order)
    )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Combine the parts from `format_parts` into one training example per conversation, regardless of its status.

    Returns `conv_id`, `segments`, their concatenation as `text`, and the columns of `check_turn_order`. An example is a
    single value and must fit in a task's memory; longer conversations can be validated and stored as parts.
    """
    # Parts are grouped by conversation anyway, so repartitioning up front shuffles the text only once.
    parts_df = format_parts(turns_df.repartition("conv_id"), template, turns_per_part)
    examples_df = _collect_parts(parts_df, "segments", "walks")
    return examples_df.withColumn("segments", F.flatten("parts.segments")).select(
        "conv_id",
        "segments",
        F.array_join("segments.text", "").alias("text"),
        *_turn_order_status_columns(template.order),
    )


def parse_turns(formatted_text: Column, template: ChatTemplate = CHATML) -> Column:
    """Parse formatted text back into an array of (`role`, `text`) structs."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(turn, template.role_end, 1)
        header_length = F.length(role) + len(template.role_end)
        text = F.substr(
            turn,
            header_length + 1,
            F.length(turn) - header_length - len(template.turn_end),
        )
        return F.struct(
            template.unescaped(role, is_role=True).alias("role"),
            template.unescaped(text).alias("text"),
        )

    turn_start_pattern = "".join(
        f"\\x{{{ord(char):x}}}" for char in template.turn_start
    )
    return F.transform(
        F.filter(
            F.split(formatted_text, turn_start_pattern), lambda _, index: index > 0
        ),
        parse_turn,
    )


def extract_loss_text(segments: Column, template: ChatTemplate = CHATML) -> Column:
    """Concatenate and unescape the text of all segments that contribute to the loss."""
    return template.unescaped(
        F.array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
    )


def _build_turn_segments(turn: Column, template: ChatTemplate) -> Column:
    is_trained_role = turn["role"].isin(*template.trained_roles)
    role = template.escaped(turn["role"], is_role=True)
    header = F.concat(F.lit(template.turn_start), role, F.lit(template.role_end))
    segments = [
        (header, F.lit(False)),
        (template.escaped(turn["text"]), is_trained_role),
        (F.lit(template.turn_end), is_trained_role & F.lit(template.train_turn_end)),
    ]
    return F.array(
        *(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in segments)
    )


def _collect_parts(parts_df: DataFrame, *columns: str) -> DataFrame:
    """Collect the given columns into a `parts` array per conversation, sorted by part number with nulls last."""
    sort_key = F.coalesce("part", F.lit(2**63 - 1)).alias("place")
    grouped_df = parts_df.groupBy("conv_id").agg(
        F.collect_list(F.struct(sort_key, *columns)).alias("parts")
    )
    sort_expr = (
        "array_sort(parts, (a, b) -> int(a.place > b.place) - int(a.place < b.place))"
    )
    return grouped_df.withColumn("parts", F.expr(sort_expr))


def _as_map(entries: Mapping[str, Column]) -> Column:
    return F.create_map(
        *(column for key, value in entries.items() for column in (F.lit(key), value))
    )


def _state_struct(state: Column | str, steps: Column | int) -> Column:
    """Build the state machine accumulator: the current `state` and the number of transitions attempted (`steps`)."""
    return F.struct(
        F.lit(state).alias("state"), F.lit(steps).cast("bigint").alias("steps")
    )


def _run_state_machine(roles: Column, start_state: str, order: TurnOrder) -> Column:
    transition_table = _as_map(
        {
            state: _as_map({role: F.lit(target) for role, target in edges.items()})
            for state, edges in order.transitions.items()
        }
    )

    def apply_transition(acc: Column, role: Column) -> Column:
        next_state = F.coalesce(
            F.try_element_at(F.try_element_at(transition_table, acc["state"]), role),
            F.lit(_ERROR_STATE),
        )
        return _state_struct(
            next_state, acc["steps"] + (acc["state"] != _ERROR_STATE).cast("int")
        )

    return F.aggregate(roles, _state_struct(start_state, 0), apply_transition)


def _turn_order_status_columns(order: TurnOrder) -> list[Column]:
    def apply_part(acc: Column, end_states: Column) -> Column:
        part_result = end_states[acc["state"]]
        return _state_struct(part_result["state"], acc["steps"] + part_result["steps"])

    result = F.aggregate("parts.walks", _state_struct(order.start, 0), apply_part)
    is_error = result["state"] == _ERROR_STATE
    is_accepted = result["state"].isin(*order.accepting)
    status = (
        F.when(is_error, "out_of_order")
        .when(is_accepted, "complete")
        .otherwise("unfinished")
    )
    return [
        status.alias("status"),
        F.when(is_error, result["steps"] - 1).alias("bad_turn"),
    ]
