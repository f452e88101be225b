"""Test role repair against a brute-force search, and chat rendering. All turns are synthetic."""

import random
import re
from itertools import product

from brackish.llm import corpus, queries
from brackish.llm.chat import ChatTemplate, format_conversations
from brackish.llm.role_repair import RepairCosts, RoleRepair
from tests.compare import to_sorted_tuples
from tests.llm.corpora import table, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate("[{role}:", "]", "+")
VALID_ROLE_PATTERN = re.compile("s?(ua)+")


def brute_force_min_cost(input_roles, costs):
    """Try every way to merge or label each turn, with up to two empty messages inserted before it."""
    gaps = ["".join(gap) for size in range(3) for gap in product("sua", repeat=size)]
    prefix_costs = {"": 0}
    for role in input_roles:
        relabel_cost = costs.assign if role == "?" else costs.relabel
        candidates = [
            (
                roles + gap + new_role,
                cost + costs.insert * len(gap) + relabel_cost * (new_role != role),
            )
            for (roles, cost), gap, new_role in product(
                prefix_costs.items(), gaps, "sua"
            )
        ]
        candidates += [
            (roles, cost + costs.merge + relabel_cost * (roles[-1] != role))
            for roles, cost in prefix_costs.items()
            if roles
        ]
        candidates.sort(key=lambda candidate: -candidate[1])
        prefix_costs = {
            roles: cost
            for roles, cost in candidates
            if re.fullmatch("s?(ua)*u?", roles)
        }
    endings = product(prefix_costs.items(), gaps)
    return min(
        c + costs.insert * len(gap)
        for (r, c), gap in endings
        if VALID_ROLE_PATTERN.fullmatch(r + gap)
    )


def test_repair_cost_is_minimal_for_all_short_sequences():
    for costs in (RepairCosts(), RepairCosts(5, 1, 2, 2), RepairCosts(3, 9, 1, 0)):
        repair = RoleRepair(costs)
        for input_roles in (
            roles for size in range(1, 5) for roles in product("?sua", repeat=size)
        ):
            moves = repair.moves(["?sua".index(role) for role in input_roles])
            cost = (
                sum(move.cost for move in moves) + repair.closing_costs[moves[-1].role]
            )
            assert cost == brute_force_min_cost(input_roles, costs)


def test_formatting_handles_all_edit_types_and_edge_cases(spark):
    conversations = {
        1: [(0, "system", "s"), (1, " Human", "q😀"), (2, "assistant", "a")],
        2: [(0, "user", "q"), (0, "user", "q"), (1, "assistant", None)],
        3: [(5, "assistant", "a"), (7, "user", "q")],
        4: [(None, None, "last"), (1, "user", "q")],
        None: [(1, "assistant", "a"), (1, "user", "q")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    rendered_df = format_conversations(
        with_conflicting_columns(table(spark, rows, TURNS_SCHEMA)), SHORT_TEMPLATE
    )
    edit_columns = ("n_merged", "n_relabelled", "n_inserted", "cost")
    assert to_sorted_tuples(
        rendered_df, "conv_id", "text", "assistant_spans", *edit_columns
    ) == [
        (None, "[user:q][assistant:a]", [(19, 20)], 0, 0, 0, 0),
        (1, "[system:s][user:q😀][assistant:a]", [(30, 31)], 0, 0, 0, 0),
        (2, "[user:q+q][assistant:]", [], 1, 0, 0, 2),
        (3, "[user:][assistant:a][user:q][assistant:]", [(18, 19)], 0, 0, 2, 6),
        (4, "[user:q][assistant:last]", [(19, 23)], 0, 1, 0, 1),
    ]
    assert format_conversations(table(spark, [], TURNS_SCHEMA)).collect() == []


def test_splitting_conversations_preserves_cost_and_turns(spark, many_partitions):
    rng = random.Random(11)
    roles = ["user", "assistant", "user", "assistant", "system", None]
    rows = [(i % 3 or None, i, rng.choice(roles), f"t{i}") for i in range(300)]
    turns_df = table(spark, [*rows, (9, 0, "user", "long " * 100_000)], TURNS_SCHEMA)
    unsplit_by_id = {
        row.conv_id: row
        for row in format_conversations(turns_df, SHORT_TEMPLATE).collect()
    }
    parts = (
        format_conversations(turns_df, SHORT_TEMPLATE, part_turns=7)
        .orderBy("part")
        .collect()
    )
    assert max(part.n_turns for part in parts) == 7
    for conv_id, expected in unsplit_by_id.items():
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        text = "".join(part.text for part in conv_parts)
        assert sum(part.cost for part in conv_parts) == expected.cost
        assert VALID_ROLE_PATTERN.fullmatch(re.sub(r"\[(.)\w+:[^][]*\]", r"\1", text))
        assert re.findall(r"t\d+|long", text) == re.findall(r"t\d+|long", expected.text)


def test_query_produces_valid_role_sequences(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rendered = queries.chat_formatting(spark, data_dir).collect()
    assert all(
        VALID_ROLE_PATTERN.fullmatch("".join(role[0] for role in row.roles))
        for row in rendered
    )
    assert (
        sum(r.n_turns for r in rendered)
        == corpus.table(spark, data_dir, "conversations").count()
    )
