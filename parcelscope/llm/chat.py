"""Format conversations for training with a finite-state machine over roles, in plain Spark SQL.

A template defines the roles allowed in each state, the control strings around each role's text, and which roles
contribute to the loss. The state machine validates turn order and emits segments with loss flags.
Control strings inside texts are escaped with a backslash, so that a text cannot inject a turn.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.frames import let

START, BROKEN = "start", "broken"


@dataclass(frozen=True)
class Markers:
    """The control strings around a text, and whether the text counts towards the loss."""

    before: str
    after: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format and its state machine.

    ``transitions`` maps a state and a role to the next state, starting from ``START``. Undefined transitions lead
    to the absorbing state ``BROKEN``. A role without markers is rendered as ``other_role``, the role name, and the
    text wrapped in the ``other_text`` markers.
    """

    opening: str
    markers: Mapping[str, Markers]
    transitions: Mapping[str, Mapping[str, str]]
    final_states: frozenset[str]
    other_role: str = "[ROLE]"
    other_text: Markers = Markers("[TEXT]", "[/TEXT]")

    def __post_init__(self):
        for left, right in product(self.control_strings, repeat=2):
            overlaps = any(
                right.startswith(left[offset:]) for offset in range(1, len(left))
            )
            if (
                len(left) < 2
                or "\\" in left
                or overlaps
                or (left != right and left in right)
            ):
                raise ValueError(
                    f"The control strings {left!r} and {right!r} could be confused with text or each other"
                )
        if len(set(self.openers) - self.closers) < len(self.openers):
            raise ValueError("Every role needs an opening control string of its own")

    @property
    def openers(self) -> list[str]:
        return [
            self.opening,
            self.other_role,
            *(pair.before for pair in (*self.markers.values(), self.other_text)),
        ]

    @property
    def closers(self) -> set[str]:
        return {pair.after for pair in (*self.markers.values(), self.other_text)}

    @property
    def control_strings(self) -> list[str]:
        return sorted({*self.openers, *self.closers})

    @property
    def states(self) -> list[str]:
        target_states = (
            state for targets in self.transitions.values() for state in targets.values()
        )
        return list(dict.fromkeys((START, BROKEN, *self.transitions, *target_states)))


INSTRUCTION_TEMPLATE = ChatTemplate(
    opening="<s>",
    markers={
        "system": Markers("[SYS]", "[/SYS]"),
        "user": Markers("[INST]", "[/INST]"),
        "assistant": Markers("[REPLY]", "</s>", loss=True),
        "tool": Markers("[TOOL]", "[/TOOL]"),
    },
    transitions={
        START: {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    final_states=frozenset({"answered"}),
)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    part_turns: int = 512,
) -> DataFrame:
    """Validate and format rows of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Each conversation yields one row per range of ``part_turns`` turn numbers, which spreads very long conversations
    across tasks. The output columns are ``conv_id``, ``part`` (zero-based), ``n_parts``, ``valid`` (no turn of the
    conversation is out of order), ``complete`` (valid and ends in a final state) and ``segments``. Each segment
    holds its ``text``, its ``loss`` flag and the ``state`` after its turn.

    Every input row is formatted, even in invalid conversations. Null roles and texts become empty strings, null
    turn numbers sort last, and ties are broken by role and text. Duplicate rows count as separate turns, and all
    rows with a null ``conv_id`` form one conversation.
    """
    machine = _StateMachine(template)
    bucketed_turns = turns.select(
        "conv_id",
        F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(2**63 - 1)).alias(
            "stretch"
        ),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    turn_structs = bucketed_turns.select(
        "conv_id", "stretch", F.struct("turn", "role", "text").alias("turn")
    )
    parts = (
        turn_structs.unionByName(
            _compute_entry_states(bucketed_turns, machine), allowMissingColumns=True
        )
        .groupBy("conv_id", "stretch")
        .agg(
            F.sort_array(F.collect_list("turn")).alias("turns"),
            F.max("entry").alias("entry"),
        )
    )
    last_state = machine.name(F.col("entry.last_state"))
    return parts.select(
        "conv_id",
        "entry.part",
        "entry.n_parts",
        (last_state != BROKEN).alias("valid"),
        last_state.isin(*sorted(template.final_states)).alias("complete"),
        _build_segments(F.col("turns"), F.col("entry.state"), machine, template).alias(
            "segments"
        ),
    )


def assemble_conversations(parts: DataFrame) -> DataFrame:
    """Combine parts into one training example per conversation.

    The output columns are ``conv_id``, ``valid``, ``complete``, ``segments`` and ``formatted``. Only multi-part
    conversations are shuffled again. Each conversation must fit in a single row.
    """
    group_cols = ("conv_id", "valid", "complete")
    sorted_segments = F.sort_array(F.collect_list(F.struct("part", "segments")))[
        "segments"
    ]
    merged = (
        parts.where(F.col("n_parts") > 1)
        .groupBy(*group_cols)
        .agg(F.flatten(sorted_segments).alias("segments"))
    )
    conversations = (
        parts.where(F.col("n_parts") == 1).select(*group_cols, "segments").union(merged)
    )
    return conversations.withColumn(
        "formatted", F.array_join(F.col("segments.text"), "")
    )


def escape(text: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """Double every backslash, and insert a backslash after the first character of every control string."""
    control_pattern = "|".join(
        rf"\Q{control[0]}\E(?=\Q{control[1:]}\E)"
        for control in template.control_strings
    )
    return F.regexp_replace(text, rf"\\|{control_pattern}", r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def extract_loss_text(segments: Column) -> Column:
    """Concatenate and unescape the text of all segments that count towards the loss."""
    return unescape(
        F.array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
    )


def parse_turns(
    formatted: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> Column:
    """Parse a formatted conversation back into the ``role`` and original ``text`` of each turn."""

    def build_turn(role: Column, text: Column) -> Column:
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    def parse_turn(raw_turn: Column) -> Column:
        role_and_text = F.split(
            _strip_prefix(raw_turn, template.other_role),
            rf"\Q{template.other_text.before}\E",
        )
        role_cases = (
            F.when(
                raw_turn.startswith(markers.before),
                build_turn(F.lit(role), _strip_prefix(raw_turn, markers.before)),
            )
            for role, markers in template.markers.items()
        )
        return F.coalesce(
            *role_cases,
            build_turn(unescape(F.get(role_and_text, 0)), F.get(role_and_text, 1)),
        )

    raw_turns = F.split(
        _strip_prefix(formatted, template.opening),
        "|".join(rf"\Q{closer}\E" for closer in sorted(template.closers)),
    )
    return F.transform(F.filter(raw_turns, lambda raw_turn: raw_turn != ""), parse_turn)


def _strip_prefix(text: Column, prefix: str) -> Column:
    return F.substr(text, F.lit(len(prefix) + 1))


class _StateMachine:
    """A template's transitions as column expressions. Each state is one character, so a state sequence is a string."""

    def __init__(self, template: ChatTemplate):
        self._template = template
        self._codes = {
            state: chr(ord("A") + index) for index, state in enumerate(template.states)
        }
        self.start = F.lit(self._codes[START])
        self.states = F.array(*map(F.lit, self._codes.values()))

    def step(self, state: Column, role: Column) -> Column:
        transition_cases = (
            F.when(
                (state == self._codes[source]) & (role == role_name),
                self._codes[target],
            )
            for source, targets in self._template.transitions.items()
            for role_name, target in targets.items()
        )
        return F.coalesce(*transition_cases, F.lit(self._codes[BROKEN]))

    def name(self, state: Column) -> Column:
        return F.map_from_arrays(self.states, F.array(*map(F.lit, self._codes)))[state]


def _scan_states(
    inputs: Column, initial_state: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Return a string of the initial state followed by the state after each input."""
    return F.aggregate(
        inputs,
        initial_state,
        lambda states, x: F.concat(states, step(_last_state(states), x)),
    )


def _last_state(states: Column) -> Column:
    return F.right(states, F.lit(1))


def _state_at(states: Column, index: Column) -> Column:
    return F.substr(states, index + 1, F.lit(1))


def _compute_entry_states(turns: DataFrame, machine: _StateMachine) -> DataFrame:
    """Compute the entry state of each conversation part using only the roles.

    Each part is reduced to a mapping from entry state to exit state, and the mappings are applied in order.
    """
    roles = F.sort_array(F.collect_list(F.struct("turn", "role")))["role"]
    roles_by_part = turns.groupBy("conv_id", "stretch").agg(roles.alias("roles"))
    exit_states = F.transform(
        machine.states, lambda state: F.aggregate("roles", state, machine.step)
    )
    chains = roles_by_part.groupBy("conv_id").agg(
        F.sort_array(
            F.collect_list(F.struct("stretch", exit_states.alias("exits")))
        ).alias("chain")
    )

    def build_entries(states: Column) -> Column:
        def build_entry(part: Column, part_index: Column) -> Column:
            metadata = F.struct(
                part_index.alias("part"),
                F.size("chain").alias("n_parts"),
                _state_at(states, part_index).alias("state"),
                _last_state(states).alias("last_state"),
            )
            return F.struct(part["stretch"].alias("stretch"), metadata.alias("entry"))

        return F.transform("chain", build_entry)

    def get_exit_state(state: Column, part: Column) -> Column:
        return F.map_from_arrays(machine.states, part["exits"])[state]

    return chains.select(
        "conv_id",
        F.inline(
            let(
                _scan_states(F.col("chain"), machine.start, get_exit_state),
                build_entries,
            )
        ),
    )


def _build_segments(
    turns: Column, entry_state: Column, machine: _StateMachine, template: ChatTemplate
) -> Column:
    def get_marker_field(role: Column, field: str, default: Column) -> Column:
        role_cases = (
            F.when(role == name, getattr(markers, field))
            for name, markers in template.markers.items()
        )
        return F.coalesce(*role_cases, default)

    def render_turn(turn: Column, state_before: Column, state_after: Column) -> Column:
        role = turn["role"]
        default_markers = template.other_text
        default_prefix = F.concat(
            F.lit(template.other_role),
            escape(role, template),
            F.lit(default_markers.before),
        )
        opening = F.when(state_before == machine.start, template.opening).otherwise("")
        texts_and_flags = (
            (
                F.concat(opening, get_marker_field(role, "before", default_prefix)),
                F.lit(False),
            ),
            (
                escape(turn["text"], template),
                get_marker_field(role, "loss", F.lit(default_markers.loss)),
            ),
            (
                get_marker_field(role, "after", F.lit(default_markers.after)),
                F.lit(False),
            ),
        )
        state = machine.name(state_after).alias("state")
        return F.array(
            *(
                F.struct(text.alias("text"), loss.alias("loss"), state)
                for text, loss in texts_and_flags
            )
        )

    def render_turns(states: Column) -> Column:
        return F.transform(
            turns,
            lambda turn, i: render_turn(
                turn, _state_at(states, i), _state_at(states, i + 1)
            ),
        )

    return F.flatten(
        let(_scan_states(turns["role"], entry_state, machine.step), render_turns)
    )
