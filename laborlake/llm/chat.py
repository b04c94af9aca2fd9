"""Format conversations for training using only built-in Spark functions.

A chat template defines a finite-state machine over roles, the turn delimiters, and the roles to train
on. The state machine validates each conversation's role order, and each turn is rendered as text
segments with a loss mask flag.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.scaling.ranking import add_group_row_numbers, assign_range_slices
from laborlake.scaling.reuse import materialize_lookup

START, REJECTED = "start", "rejected"

# Transition table: current state -> {allowed role: next state}.
TRANSITIONS = {
    START: {"system": "instructed", "user": "asked"},
    "instructed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked", "tool": "informed"},
    "informed": {"tool": "informed", "assistant": "answered"},
}

_ESCAPE = "\\"
_BOUND_CHARS = 256


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format that renders each turn as ``opening``, role, ``role_end``, text, ``closing`` and ``gap``.

    Backslashes and markers in roles and text are escaped as a backslash followed by a digit, so the
    escaped content contains no markers and can be restored. ``reserved`` lists additional strings to
    escape, such as a tokenizer's other special tokens. With ``train_on_closing``, the closing marker
    of a trained turn is also included in the loss.
    """

    opening: str = "<turn>"
    role_end: str = "\n"
    closing: str = "</turn>"
    gap: str = "\n"
    reserved: tuple[str, ...] = ()
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_closing: bool = False
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: TRANSITIONS
    )
    final_states: tuple[str, ...] = ("answered",)

    def __post_init__(self):
        markers = self.controls(in_role=True)[1:]
        if len(markers) > 9 or not all(
            re.fullmatch(r"[^\\0-9][^\\]*", marker) for marker in markers
        ):
            raise ValueError(
                "a template takes up to nine markers, which hold no backslash and start with no digit"
            )
        for marker in (self.role_end, self.closing):
            if any(
                marker.endswith(marker[:length]) for length in range(1, len(marker))
            ):
                raise ValueError(
                    f"{marker!r} ends as it begins, so the end of a text before it would be ambiguous"
                )

    def controls(self, in_role: bool = False) -> list[str]:
        """Return the control strings to escape. Each string's index is its escape digit."""
        return [
            _ESCAPE,
            self.opening,
            self.closing,
            *self.reserved,
            *[self.role_end] * in_role,
        ]


CHATML = ChatTemplate(
    opening="<|im_start|>", closing="<|im_end|>", reserved=("<|endoftext|>",)
)


def _escape_sequences(
    template: ChatTemplate, in_role: bool
) -> list[tuple[Column, Column]]:
    return [
        (F.lit(control), F.lit(f"{_ESCAPE}{digit}"))
        for digit, control in enumerate(template.controls(in_role))
    ]


def escape(text: Column, template: ChatTemplate, in_role: bool = False) -> Column:
    """Escape the template's control strings in ``text``."""
    return reduce(
        lambda acc, pair: F.replace(acc, *pair),
        _escape_sequences(template, in_role),
        text,
    )


def unescape(text: Column, template: ChatTemplate, in_role: bool = False) -> Column:
    """Restore the exact original text from the output of :func:`escape`."""
    return reduce(
        lambda acc, pair: F.replace(acc, *pair[::-1]),
        _escape_sequences(template, in_role)[::-1],
        text,
    )


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    def make_segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    is_trained = turn["role"].isin(*template.trained_roles)
    header = F.concat(
        F.lit(template.opening),
        escape(turn["role"], template, in_role=True),
        F.lit(template.role_end),
    )
    footer = [make_segment(F.lit(template.closing + template.gap), F.lit(False))]
    if template.train_on_closing:
        footer = [
            make_segment(F.lit(template.closing), is_trained),
            make_segment(F.lit(template.gap), F.lit(False)),
        ]
    return F.array(
        make_segment(header, F.lit(False)),
        make_segment(escape(turn["text"], template), is_trained),
        *footer,
    )


def _state_struct(state: Column, accepted_count: Column) -> Column:
    return F.struct(state.alias("state"), accepted_count.cast("long").alias("accepted"))


def _run_state_machine(
    roles: Column, initial_state: Column, template: ChatTemplate
) -> Column:
    """Run the state machine over ``roles``, returning the final state and the number of accepted roles."""

    def apply_transition(acc: Column, role: Column) -> Column:
        accepted_count = acc["accepted"]
        branches = [
            F.when(
                (acc["state"] == from_state) & (role == allowed_role),
                _state_struct(F.lit(to_state), accepted_count + 1),
            )
            for from_state, role_transitions in template.transitions.items()
            for allowed_role, to_state in role_transitions.items()
        ]
        return F.coalesce(*branches, _state_struct(F.lit(REJECTED), accepted_count))

    return F.aggregate(roles, _state_struct(initial_state, F.lit(0)), apply_transition)


def _assign_parts(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Add a ``part`` index that increments every ``part_turns`` rows within a conversation.

    Only long conversations need row numbers, and the numbering is distributed across tasks.
    """
    long_conversations_df = materialize_lookup(
        turns_df.groupBy("conversation").count().filter(F.col("count") > part_turns)
    )
    single_part_df = turns_df.join(
        long_conversations_df, "conversation", "left_anti"
    ).withColumn("part", F.lit(0).cast("long"))
    if long_conversations_df.isEmpty():
        return single_part_df
    sort_keys = [F.asc_nulls_last("turn"), "role"]
    # Range boundaries come from sampled keys, so truncate the text to keep the sample size bounded.
    range_keys = ["conversation", *sort_keys, F.substring("text", 1, _BOUND_CHARS)]
    sliced_df = assign_range_slices(
        turns_df.join(long_conversations_df, "conversation", "left_semi"), range_keys
    )
    numbered_df = add_group_row_numbers(
        sliced_df, ["conversation"], [*sort_keys, "text"]
    )
    return single_part_df.unionByName(
        numbered_df.select(
            *turns_df.columns, F.expr(f"(position - 1) div {part_turns} AS part")
        )
    )


def _collect_turns(turns_df: DataFrame, *columns: str) -> DataFrame:
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn").alias("unnumbered"), "turn", *columns))
    )
    return turns_df.groupBy("conversation", "part").agg(sorted_turns.alias("turns"))


def _validate_role_sequences(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Validate each conversation's role order against the template's state machine.

    Each part is evaluated independently from every state, so only the outcomes are combined per conversation.
    """
    states = F.lit(list(template.transitions))
    outcomes = F.map_from_arrays(
        states,
        F.transform(
            states,
            lambda state: _run_state_machine(F.col("turns.role"), state, template),
        ),
    )
    parts_df = _collect_turns(turns_df, "role").withColumns(
        {"size": F.size("turns"), "outcomes": outcomes}
    )

    def merge_outcome(acc: Column, part: Column) -> Column:
        outcome = F.try_element_at(part["outcomes"], acc["state"])
        accepted_count = acc["accepted"] + F.coalesce(outcome["accepted"], F.lit(0))
        return _state_struct(
            F.coalesce(outcome["state"], F.lit(REJECTED)), accepted_count
        )

    part_outcomes = F.collect_list(F.struct("part", "outcomes"))
    sorted_outcomes = F.array_sort(
        part_outcomes, lambda left, right: (left["part"] - right["part"]).cast("int")
    )
    conversations_df = parts_df.groupBy("conversation").agg(
        F.collect_list("part").alias("parts"),
        F.sum("size").alias("n_turns"),
        F.aggregate(
            sorted_outcomes, _state_struct(F.lit(START), F.lit(0)), merge_outcome
        ).alias("end"),
    )
    end_state = F.col("end.state")
    error_code = F.when(end_state == REJECTED, "unexpected_role").when(
        ~end_state.isin(*template.final_states), "unfinished"
    )
    return conversations_df.select(
        "conversation",
        F.explode("parts").alias("part"),
        F.size("parts").alias("n_parts"),
        "n_turns",
        F.col("end.accepted").alias("accepted_turns"),
        error_code.alias("problem"),
    )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 4_096,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``segments`` of ``text`` with a ``loss`` flag.

    Returns ``conv_id``, ``part``, ``n_parts``, ``segments``, and the conversation-level columns ``n_turns``,
    ``accepted_turns`` (the count before the first invalid transition) and ``problem`` (null, ``unexpected_role``
    or ``unfinished``). Invalid conversations are still formatted in full. Each conversation produces one row per
    part of up to ``part_turns`` turns, regardless of how the turns are numbered.

    Null text and roles become empty strings, and text is never truncated. Null turn numbers sort last, ties
    are broken by role and text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id``
    form one conversation. Other columns are ignored, and empty input produces empty output.
    """
    if part_turns < 1:
        raise ValueError("a part must hold at least one turn")
    cleaned_df = turns_df.select(
        F.struct("conv_id").alias("conversation"),
        "turn",
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    with_parts_df = _assign_parts(cleaned_df, part_turns)
    segments = F.flatten(
        F.transform("turns", lambda turn: _render_turn(turn, template))
    ).alias("segments")
    return (
        _collect_turns(with_parts_df, "role", "text")
        .join(
            _validate_role_sequences(with_parts_df, template), ["conversation", "part"]
        )
        .select(
            "conversation.conv_id",
            "part",
            "n_parts",
            segments,
            "n_turns",
            "accepted_turns",
            "problem",
        )
    )


def join_parts(formatted_df: DataFrame) -> DataFrame:
    """Merge parts into one row per conversation. Only multi-part conversations are shuffled."""
    conversation_cols = ["conv_id", "n_turns", "accepted_turns", "problem"]
    segments = F.flatten(
        F.sort_array(F.collect_list(F.struct("part", "segments")))["segments"]
    ).alias("segments")
    merged_df = (
        formatted_df.filter("n_parts > 1").groupBy(*conversation_cols).agg(segments)
    )
    return (
        formatted_df.filter("n_parts = 1")
        .select(*conversation_cols, "segments")
        .unionByName(merged_df)
    )


def formatted_text(segments: Column) -> Column:
    """Concatenate the segments into the model's input text."""
    return F.array_join(segments["text"], "")


def extract_training_text(
    segments: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text of the segments included in the loss."""
    return unescape(
        formatted_text(F.filter(segments, lambda segment: segment["loss"])), template
    )


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse the output of :func:`formatted_text` back into an array of ``role`` and ``text`` structs."""

    def parse_turn(raw_turn: Column) -> Column:
        body = F.substr(raw_turn, F.lit(len(template.opening) + 1))
        role = F.substring_index(body, template.role_end, 1)
        content = F.substr(body, F.length(role) + len(template.role_end) + 1)
        return F.struct(
            unescape(role, template, in_role=True).alias("role"),
            unescape(content, template).alias("text"),
        )

    raw_turns = F.split(text, rf"\Q{template.closing}{template.gap}\E")
    return F.transform(F.array_remove(raw_turns, ""), parse_turn)
