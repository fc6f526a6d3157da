"""Tests for conversation repair. All chat turns here are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    lit,
    replace,
    sort_array,
    struct,
)

from tests.llm.corpus import (
    collect_sorted_tuples,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.plain_repair import find_min_cost_repair, reference_repair
from tillhouse.llm.cheapest_paths import Edge, find_shortest_paths
from tillhouse.llm.conversations import (
    repair_conversations,
    repair_report,
    repaired_turns,
    run_repaired_conversations,
)
from tillhouse.llm.turn_edits import CLOSED, START, EditCosts, TurnEditor

FAULTS = {"-": "", "t": "truncated", "b": "blank"}
ROW_SHAPES = [initial + fault for initial in "sua?" for fault in "-t"] + ["ub"]


def table(spark, rows: list[tuple]):
    turns = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return with_conflicting_columns(turns).selectExpr(
        "*", "0 AS conversation", "0 AS seen", "0 AS audit", "0 AS places"
    )


def assert_matches_reference(parts, rows: list[tuple]) -> None:
    conversations = defaultdict(list)
    for conv_id, *row in rows:
        conversations[conv_id].append(tuple(row))
    reference = {
        conv_id: reference_repair(conv_rows)
        for conv_id, conv_rows in conversations.items()
    }
    assert collect_sorted_tuples(repair_report(parts)) == sort_rows(
        (conv_id, *report) for conv_id, (report, _) in reference.items()
    )
    expected = [
        (conv_id, i, *turn)
        for conv_id, (_, turns) in reference.items()
        for i, turn in enumerate(turns)
    ]
    assert collect_sorted_tuples(
        repaired_turns(parts).drop("original_turn")
    ) == sort_rows(expected)


def random_rows(rng: random.Random, conv_id: int | None, count: int) -> list[tuple]:
    roles = ["user", "assistant"] * 4 + ["system", "tool", "admin", "User", "", None]
    texts = [
        None,
        "",
        " \t\x0b",
        "\xa0",
        "Again.",
        "Cut",
        "Done! \n",
        *(f"Line {i}?" for i in range(3 * count)),
    ]
    turns = [None, *range(-2, 2 * count)]
    return [
        (conv_id, rng.choice(turns), rng.choice(roles), rng.choice(texts))
        for _ in range(count)
    ]


def test_shortest_paths_rank_by_cost_then_label_with_prefixes_first():
    layers = [
        [Edge(0, 1, 1, "7"), Edge(0, 2, 2, "1"), Edge(0, 3, 1, "71")],
        [Edge(src, 0, 0, "") for src in (1, 2, 3)],
    ]
    assert find_shortest_paths(layers, 0) == {0: (1, "7")}
    assert find_shortest_paths(layers, 5) == {}


def test_all_short_conversations_match_reference_cost_and_audit():
    editor = TurnEditor(EditCosts())
    for shapes in (
        shapes for length in range(5) for shapes in product(ROW_SHAPES, repeat=length)
    ):
        cost, audit, _ = find_min_cost_repair(
            [(shape[0], "") for shape in shapes], [FAULTS[shape[1]] for shape in shapes]
        )
        repair = editor.repair("".join(shapes), START, CLOSED)
        assert (repair["cost"], repair["audit"]) == (cost, audit), shapes


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(ROW_SHAPES), min_size=1, max_size=4).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_repair_in_parts_matches_whole_conversation_repair(parts):
    editor = TurnEditor(EditCosts())
    states = editor.route([editor.crossings(part) for part in parts])
    audits = [
        editor.repair(*segment)["audit"] for segment in zip(parts, states, states[1:])
    ]
    assert "".join(audits) == editor.repair("".join(parts), START, CLOSED)["audit"]


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be kind."),
        *[(1, 1, "user", "Hi?")] * 2,
        (1, 4, "user", "Anyone"),
        (1, 5, "bot", " "),
    ]
    parts = repair_conversations(table(spark, rows))
    transcript = b"system:Be kind.\nuser:Hi?\nassistant:Anyone"
    assert collect_sorted_tuples(
        repair_report(parts, spark.range(1, 3).toDF("conv_id"))
    ) == [
        (1, 2, 1, 1, 1, 3, 14, "KKDRD", sha256(transcript).hexdigest()),
        (2, 0, 0, 0, 0, 0, 0, "", sha256().hexdigest()),
    ]
    assert collect_sorted_tuples(repaired_turns(parts))[-1] == (
        1,
        2,
        "assistant",
        "Anyone",
        4,
    )
    assert (
        repair_conversations(table(spark, rows), EditCosts(rerole=9)).first().audit
        == "KKDDDI"
    )


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    rng = random.Random(1)
    rows = [
        row
        for conv_id in (None, *range(150))
        for row in random_rows(rng, conv_id, rng.randint(1, 9))
    ]
    rows += [*rows[:20], (7, 3, "user", generate_text(1, 200_000))]
    assert_matches_reference(repair_conversations(table(spark, rows)), rows)


def test_long_conversations_are_repaired_in_bounded_parts(spark, as_if_large):
    rng = random.Random(2)
    rows = [
        row
        for conv_id, count in ((None, 60), (1, 400), (2, 17), (3, 5))
        for row in random_rows(rng, conv_id, count)
    ]
    rows += (
        [(4, 0, "user", "Same.")] * 100
        + [(5, i, "user", "") for i in range(40)]
        + [(6, 0, "user", "x" * 99_999)]
    )
    parts = repair_conversations(table(spark, rows), part_rows=16)
    assert parts.agg(F.max(F.length(replace("audit", lit("I"))))).first()[0] == 16
    assert_matches_reference(parts, rows)


def test_handles_empty_input(spark):
    assert_matches_reference(repair_conversations(table(spark, [])), [])


def test_rejects_zero_edit_cost():
    with pytest.raises(ValueError, match="cost"):
        EditCosts(insert=0)


def test_repaired_sample_conversations_have_valid_role_sequences(spark, medium_dir):
    roles = sort_array(
        collect_list(struct("turn", col("role").substr(1, 1).alias("initial")))
    )["initial"]
    sequences = (
        run_repaired_conversations(spark, medium_dir)
        .groupBy("conv_id")
        .agg(array_join(roles, "").alias("all"))
    )
    assert collect_sorted_tuples(
        sequences.select(col("all").rlike(r"\As?(ua)+\z")).distinct()
    ) == [(True,)]
