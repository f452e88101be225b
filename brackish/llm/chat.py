"""Render conversations for training after applying a minimum-cost repair to their roles.

Conversations up to a fixed number of turns are collected in one task. Longer ones are split into
parts. Each part yields a small matrix of entry-to-exit costs, these matrices determine the state at
each boundary, and the parts are then repaired independently. The total cost is still minimal.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brackish.functions import constant
from brackish.llm.role_repair import (
    ASSISTANT,
    ROLE_NAMES,
    START,
    SYSTEM,
    UNKNOWN,
    USER,
    RepairCosts,
    RoleRepair,
    closing_messages,
)
from brackish.llm.scratch import store
from brackish.operators.joins import join_attributes, broadcast_if_small
from brackish.operators.ordering import add_row_numbers

# Lowercase aliases that chat datasets use for the three roles.
ROLE_ALIASES = {
    "system": SYSTEM,
    "developer": SYSTEM,
    "user": USER,
    "human": USER,
    "assistant": ASSISTANT,
    "bot": ASSISTANT,
    "model": ASSISTANT,
}

_MAX_TURN_INDEX = (1 << 63) - 1
_BATCH_ROWS = 256
_RENDERED_SCHEMA = (
    "conv_id long, part long, text string, roles array<string>,"
    " assistant_spans array<struct<start: long, end: long>>,"
    " n_turns long, n_merged long, n_relabelled long, n_inserted long, cost long"
)


@dataclass(frozen=True)
class ChatTemplate:
    """The message prefix and suffix, and the separator between merged turns. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    separator: str = "\n\n"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: RepairCosts = RepairCosts(),
    part_turns: int = 1024,
) -> DataFrame:
    """Repair and render conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per conversation and zero-based ``part`` of up to ``part_turns`` turns. The
    parts' ``text`` concatenates to the full conversation. ``roles`` lists the messages starting in
    a part, ``assistant_spans`` are the code point ranges to train on, and ``cost`` is the edit cost.

    No turn is dropped or truncated. Null text is treated as empty, and a null or unknown role gets
    the lowest-cost role. Null turn numbers sort last, with ties broken by role and then text.
    Duplicate rows count as separate turns. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input produces empty output.
    """
    repair = RoleRepair(costs)
    schema = StructType.fromDDL(_RENDERED_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                parts = batch.slice(start, _BATCH_ROWS).to_pylist()
                rendered = [_render_part(part, repair, template) for part in parts]
                yield pa.RecordBatch.from_pylist(rendered, arrow_schema)

    role = F.try_element_at(
        constant(ROLE_ALIASES, "map<string, int>"), F.lower(F.trim("role"))
    )
    turns = turns.select(
        F.col("conv_id").cast("long"),
        F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN_INDEX)).alias("turn"),
        F.coalesce(role, F.lit(UNKNOWN)).alias("role"),
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
    )
    turn_counts = turns.groupBy("conv_id").count().where(F.col("count") > part_turns)
    long_convs = broadcast_if_small(store(turn_counts, "long-conversations"))
    all_parts = _collect_turns(
        join_attributes(turns, long_convs, ["conv_id"], "anti").withColumn(
            "part", F.lit(0)
        )
    )
    if not long_convs.isEmpty():
        split_parts = _split_long_conversations(
            join_attributes(turns, long_convs, ["conv_id"], "semi"), repair, part_turns
        )
        all_parts = split_parts.unionByName(all_parts, allowMissingColumns=True)
    return all_parts.mapInArrow(render_batches, schema)


def _collect_turns(turns: DataFrame) -> DataFrame:
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    parts = turns.groupBy("conv_id", "part").agg(sorted_turns.alias("turns"))
    return parts.selectExpr(
        "conv_id", "part", "turns.role AS roles", "turns.text AS texts"
    )


def _split_long_conversations(
    turns: DataFrame, repair: RoleRepair, part_turns: int
) -> DataFrame:
    """Split conversations into parts with ``entry`` and ``exit`` states. The last exit is null."""

    @F.arrow_udf("array<array<double>>")
    def compute_transfer_costs(roles: pa.Array) -> pa.Array:
        cost_matrices = [repair.transfer(part.as_py()) for part in roles]
        return pa.array(cost_matrices, pa.list_(pa.list_(pa.float64())))

    def resolve_boundary_states(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("part")
        states = repair.states_between(parts["transfer"].to_pylist())
        return (
            parts.select(["conv_id", "part"])
            .append_column("entry", pa.array(states[:-1], pa.int32()))
            .append_column("exit", pa.array([*states[1:-1], None], pa.int32()))
        )

    # A unique tiebreaker lets the sort split even a run of identical rows. Materialise the ids
    # first so that a retried task cannot assign different ones.
    turns_with_ids = store(
        turns.withColumn("serial", F.monotonically_increasing_id()), "turns"
    )
    numbered = add_row_numbers(
        turns_with_ids, ["conv_id", "turn", "role", "text", "serial"], "place"
    )
    conv_starts = numbered.groupBy("conv_id").agg(F.min("place").alias("first"))
    part_index = F.expr(f"(place - first) DIV {part_turns}")
    parts = store(
        _collect_turns(
            join_attributes(numbered, conv_starts, ["conv_id"]).withColumn(
                "part", part_index
            )
        ),
        "parts",
    )
    states = (
        parts.select(
            "conv_id", "part", compute_transfer_costs("roles").alias("transfer")
        )
        .groupBy("conv_id")
        .applyInArrow(
            resolve_boundary_states, "conv_id long, part long, entry int, exit int"
        )
    )
    return join_attributes(parts, states, ["conv_id", "part"])


def _render_part(part: dict, repair: RoleRepair, template: ChatTemplate) -> dict:
    state = part.get("entry") or START
    is_last = part.get("exit") is None
    moves = repair.moves(part["roles"], state, part.get("exit"))
    closing_roles = closing_messages(moves[-1].role) if is_last else ()
    messages = []
    for move, text in zip(moves, part["texts"]):
        messages += [(role, "", False) for role in move.inserted]
        messages.append((move.role, text, move.merged))
    messages += [(role, "", False) for role in closing_roles]

    fragments, spans, length = [], [], 0
    for role, text, merged in messages:
        closing = "" if state == START else template.closing
        opening = closing + template.opening.format(role=ROLE_NAMES[role])
        fragments += template.separator if merged else opening, text
        length += len(fragments[-2]) + len(text)
        if role == ASSISTANT and text:
            spans.append({"start": length - len(text), "end": length})
        state = role
    return {
        "conv_id": part["conv_id"],
        "part": part["part"],
        "text": "".join(fragments) + (template.closing if is_last else ""),
        "roles": [ROLE_NAMES[role] for role, _, merged in messages if not merged],
        "assistant_spans": spans,
        "n_turns": len(moves),
        "n_merged": sum(move.merged for move in moves),
        "n_relabelled": sum(
            move.role != role for move, role in zip(moves, part["roles"])
        ),
        "n_inserted": len(messages) - len(moves),
        "cost": sum(move.cost for move in moves)
        + is_last * repair.closing_costs[moves[-1].role],
    }
