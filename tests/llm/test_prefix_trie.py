"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from sparkmine.llm.prefix_trie import build_prefix_trie
from sparkmine.llm.queries import build_trie_report
from tests.support import assert_rows_equal, collect_sorted_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SUMMARY_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)


def make_turns(conv_id, texts):
    return [
        (conv_id, turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(texts)
    ]


def make_edge_case_turns():
    """Build turns covering branching, duplicate and very long conversations, plus nulls, ties and duplicate rows."""
    rng = random.Random(3)
    texts = ["hi", "héllo 😀", "", "ok then"]
    branching_convs = {
        conv_id: rng.choices(texts, [6, 2, 1, 1], k=rng.randint(1, 6))
        for conv_id in range(150)
    }
    duplicate_convs = {conv_id: ["hi", "same"] for conv_id in range(-30_000, 0, 500)}
    long_convs = {901: ["hi"] * 300, 902: ["hi"] * 200 + ["x" * 200_000] + ["hi"] * 50}
    return [
        *(
            row
            for conv_id, texts in (
                branching_convs | duplicate_convs | long_convs
            ).items()
            for row in make_turns(conv_id, texts)
        ),
        *[
            (800, 1, "user", "hi"),
            (800, None, None, None),
            (801, 5, "", ""),
            (801, 9, "user", "hi"),
        ],
        *[
            (802, 0, "user", "hi"),
            (802, 0, "user", "hi"),
            (802, 0, "assistant", "tied"),
        ],
        *[(803, 0, "use", "rhi"), (None, 0, "user", "nobody's")],
    ]


def brute_force_trie(rows, extra_conv_ids=()):
    paths = {conv_id: () for conv_id in extra_conv_ids}
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is not None, row[1], row[2] or "")
    ):
        if conv_id is not None:
            paths[conv_id] = (*paths.get(conv_id, ()), (role or "", text or ""))
    nodes = defaultdict(list)
    child_counts = defaultdict(int)
    subtrees = defaultdict(list)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            nodes[path[:depth]].append(conv_id)
    for node in nodes:
        child_counts[node[:-1]] += bool(node)
        for depth in range(len(node) + 1):
            subtrees[node[:depth]].append(node)
    for node, conv_ids in nodes.items():
        n_leaves = sum(not child_counts[descendant] for descendant in subtrees[node])
        saved_tokens = sum(
            (len(nodes[descendant]) - 1) * len(descendant[-1][1])
            for descendant in subtrees[node]
            if descendant
        )
        summary = (
            conv_ids[0],
            len(node),
            nodes[node[:-1]][0] if node else None,
            len(conv_ids),
            child_counts[node],
            n_leaves,
            saved_tokens,
        )
        yield summary, node[-1] if node else (None, None), [
            conv_id for conv_id in conv_ids if paths[conv_id] == node
        ]


@pytest.mark.parametrize("turns_per_run", [4, 60, 1 << 18])
def test_trie_matches_reference_for_any_run_size(
    cluttered, frame, many_partitions, turns_per_run
):
    rows = make_edge_case_turns()
    conv_ids_df = frame("conv_id int", [(3,), (700,), (700,), (None,)])
    expected = list(brute_force_trie(rows, [700]))
    trie = build_prefix_trie(cluttered(rows, TURNS_SCHEMA), conv_ids_df, turns_per_run)
    assert_rows_equal(
        trie.with_texts().select(*SUMMARY_COLUMNS, "role", "text"),
        [(*summary, *turn) for summary, turn, _ in expected],
    )
    terminal_nodes_df = (
        trie.ends.toDF("member", "node")
        .join(trie.nodes, "node")
        .select("member", "conv_id", "depth")
    )
    assert_rows_equal(
        terminal_nodes_df,
        [
            (conv_id, *summary[:2])
            for summary, _, terminal_ids in expected
            for conv_id in terminal_ids
        ],
    )
    parents_df = trie.nodes.selectExpr(
        "node AS parent", "conv_id AS parent_conv_id", "depth + 1 AS depth"
    )
    assert collect_sorted_rows(
        trie.nodes.join(parents_df, parents_df.columns, "left_anti"), "depth"
    ) == [(0,)]


def test_report_hashes_terminal_conversation_ids_in_numeric_order(frame, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    nodes = brute_force_trie(make_edge_case_turns())
    expected = [
        (*summary, sha256(",".join(map(str, terminal_ids)).encode()).hexdigest())
        for summary, _, terminal_ids in nodes
    ]
    assert_rows_equal(
        build_trie_report(frame(TURNS_SCHEMA, make_edge_case_turns())), expected
    )


def test_node_summaries_match_hand_computed_example(frame):
    rows = [
        *make_turns(5, ["hello", "hi", "bye"]),
        *make_turns(2, ["hello", "hi"]),
        *make_turns(9, ["hello", "what?"]),
    ]
    assert collect_sorted_rows(
        build_prefix_trie(frame(TURNS_SCHEMA, rows)).nodes, *SUMMARY_COLUMNS
    ) == [
        (2, 0, None, 3, 1, 2, 12),
        (2, 1, 2, 3, 2, 2, 12),
        (2, 2, 2, 2, 1, 1, 2),
        (5, 3, 2, 1, 0, 1, 0),
        (9, 2, 2, 1, 0, 1, 0),
    ]


def test_root_exists_only_with_at_least_one_conversation(frame):
    assert build_trie_report(frame(TURNS_SCHEMA, [])).isEmpty()
    root_only_trie = build_prefix_trie(
        frame(TURNS_SCHEMA, []), frame("conv_id bigint", [(4,), (2,)])
    )
    assert collect_sorted_rows(root_only_trie.nodes, *SUMMARY_COLUMNS) == [
        (2, 0, None, 2, 0, 1, 0)
    ]
