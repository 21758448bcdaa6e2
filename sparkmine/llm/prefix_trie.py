"""Build a prefix trie of conversation turns and measure how much text prefix sharing saves.

The trie is aggregated bottom-up. At each depth, the conversations that end there are combined with the aggregates
from the level below. Grouping them by turn prefix gives the nodes at that depth and their statistics, and each
node is then rolled up into its parent.

One shuffle per depth would need thousands of jobs for a single long conversation. Instead, conversations are sorted
by their turn digests, which keeps each group contiguous at every depth, and a task aggregates a bounded run of them
all the way to the root. Only nodes on the paths of a run's first and last conversation can have members in other
runs. These nodes stay open: their partial aggregates (``loads``) are attached to the two boundary paths (``strand``
rows), which are sorted and aggregated in the next pass. This avoids skew: a common prefix or a large set of
duplicates is spread evenly across tasks, regardless of how many conversations it covers.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, length, sha2, substring, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from sparkmine.functions.arrays import to_arrow, to_numpy
from sparkmine.llm.batches import split_rows_by_size, to_list_array, lengths_to_offsets
from sparkmine.llm.documents import store, sanitize_text
from sparkmine.operators.joins import lookup_join, union_all

TURNS_PER_RUN = 1 << 18
_DIGEST_SIZE_BYTES = 16
# Each run emits two boundary paths, so this minimum at least halves the path count, regardless of path length.
_MIN_PATHS_PER_RUN = 4

# Column indices of the partial aggregate matrix. Entries stored in ``loads`` omit the first column.
_STRAND, _DEPTH, _CONV_ID, _CONVS, _CHILDREN, _LEAVES, _SAVED = range(7)
_NODE_STAT_COLUMNS = (
    "depth",
    "conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)

# Output schema of an aggregation pass. Exactly one of the three fields is set in each row.
_PASS_OUTPUT_SCHEMA = pa.schema(
    {
        "closed": pa.struct(
            dict.fromkeys(["node", "parent", "turn_digest"], pa.binary())
            | dict.fromkeys(["parent_conv_id", *_NODE_STAT_COLUMNS], pa.int64())
        ),
        "ending": pa.struct({"conv_id": pa.int64(), "node": pa.binary()}),
        "strand": pa.struct(
            {
                "digests": pa.list_(pa.binary()),
                "sizes": pa.list_(pa.int32()),
                "loads": pa.list_(pa.list_(pa.int64())),
            }
        ),
    }
)


def _build_output_batch(kind: str, *columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    struct_type = _PASS_OUTPUT_SCHEMA.field(kind).type
    values = pa.StructArray.from_arrays(
        columns, [field.name for field in struct_type]
    ).cast(struct_type)
    return pa.record_batch(
        [
            values if f.name == kind else pa.nulls(len(values), f.type)
            for f in _PASS_OUTPUT_SCHEMA
        ],
        _PASS_OUTPUT_SCHEMA,
    )


def _compute_node_keys(digests: pa.ListArray) -> pa.Array:
    """Return the node keys of each path, root first. Each key is a chained hash of the turn digests in its prefix."""
    hash_chains = (
        accumulate(
            path_digests,
            lambda key, digest: xxhash.xxh3_128_digest(key + digest),
            initial=bytes(_DIGEST_SIZE_BYTES),
        )
        for path_digests in digests.to_numpy(zero_copy_only=False)
    )
    return pa.array([key for chain in hash_chains for key in chain], pa.binary())


class _PathRun:
    """A run of consecutive sorted paths. Per-node arrays are flattened and indexed by ``roots[path_idx] + depth``."""

    def __init__(self, paths: pa.RecordBatch, has_neighbours: bool):
        self.strands = paths
        self.keys = _compute_node_keys(paths["digests"])
        lengths = to_numpy(paths["sizes"].value_lengths())
        self.roots = lengths_to_offsets(lengths + 1)
        self.sizes = np.insert(
            to_numpy(paths["sizes"].flatten()), lengths_to_offsets(lengths)[:-1], 0
        )
        self.codes = to_numpy(self.keys.dictionary_encode().indices)
        # For each open node, the index of the boundary path that carries its partial aggregate to the next pass.
        self.carriers = np.full(len(self.codes), -1)
        for path_idx in (0, paths.num_rows - 1) if has_neighbours else ():
            self.carriers[
                self.codes[self.roots[path_idx] : self.roots[path_idx + 1]]
            ] = path_idx
        partials = paths["loads"]
        self.loads = np.column_stack(
            [to_numpy(pc.list_parent_indices(partials)), to_numpy(partials.flatten())]
        )

    def _cells(self, partials: np.ndarray) -> np.ndarray:
        return self.roots[partials[:, _STRAND]] + partials[:, _DEPTH]

    def _regroup(self, partials: np.ndarray) -> np.ndarray:
        """Merge the partial aggregates of each node."""
        partials = partials[np.argsort(partials[:, _STRAND], kind="stable")]
        starts = np.flatnonzero(np.diff(self.codes[self._cells(partials)], prepend=-1))
        return np.hstack(
            [
                np.minimum.reduceat(partials[:, :_CONVS], starts),
                np.add.reduceat(partials[:, _CONVS:], starts),
            ]
        )

    def peel(self) -> tuple[np.ndarray, np.ndarray]:
        """Aggregate bottom-up and return the closed nodes and the partial aggregates of the open nodes.

        Open nodes are not yet rolled up into their parents.
        """
        partials = self.loads[np.argsort(self.loads[:, _DEPTH], kind="stable")]
        depth_ranges = list(
            pairwise(lengths_to_offsets(np.bincount(partials[:, _DEPTH])))
        )
        child_partials = partials[:0]
        closed_nodes = []
        open_nodes = []
        for start, stop in reversed(depth_ranges):
            nodes = self._regroup(np.vstack([child_partials, partials[start:stop]]))
            is_open = self.carriers[self.codes[self._cells(nodes)]] >= 0
            open_nodes.append(nodes[is_open])
            nodes = nodes[~is_open]
            nodes[:, _LEAVES] += nodes[:, _CHILDREN] == 0
            nodes[:, _SAVED] += (nodes[:, _CONVS] - 1) * self.sizes[self._cells(nodes)]
            closed_nodes.append(nodes)
            child_partials = nodes.copy()
            child_partials[:, _DEPTH] -= 1
            child_partials[:, _CHILDREN] = 1
        return np.vstack(closed_nodes), np.vstack(open_nodes)

    def endings(self) -> pa.RecordBatch:
        """Return the ``conv_id`` and node key of each input partial aggregate."""
        return _build_output_batch(
            "ending", self.loads[:, _CONV_ID], self.keys.take(self._cells(self.loads))
        )

    def closed_rows(self, nodes: np.ndarray) -> pa.RecordBatch:
        """Build the output rows for closed nodes. ``parent_conv_id`` is null if the parent is still open."""
        positions = self._cells(nodes)
        is_root = nodes[:, _DEPTH] == 0
        row_by_code = np.full(len(self.codes), -1)
        row_by_code[self.codes[positions]] = np.arange(len(nodes))
        parent_rows = row_by_code[self.codes[positions - 1]]
        return _build_output_batch(
            "closed",
            self.keys.take(positions),
            self.keys.take(pa.array(positions - 1, mask=is_root)),
            self.strands["digests"]
            .flatten()
            .take(pa.array(positions - nodes[:, _STRAND] - 1, mask=is_root)),
            pa.array(nodes[parent_rows, _CONV_ID], mask=is_root | (parent_rows < 0)),
            *nodes[:, _DEPTH:].T,
        )

    def outer_strands(self, nodes: np.ndarray) -> pa.RecordBatch:
        """Return the first and last path with the partial aggregates of the open nodes attached."""
        node_paths = self.carriers[self.codes[self._cells(nodes)]]
        path_indices, counts = np.unique(node_paths, return_counts=True)
        partials = to_list_array(
            to_arrow(nodes[np.argsort(node_paths, kind="stable"), _DEPTH:]),
            lengths_to_offsets(counts),
        )
        return _build_output_batch(
            "strand",
            self.strands["digests"].take(path_indices),
            self.strands["sizes"].take(path_indices),
            partials,
        )


@dataclass(frozen=True)
class _TrieBuildPass:
    """One aggregation pass. In the ``first`` pass each path is a conversation; in the ``last`` all form one run."""

    turns_per_run: int
    first: bool
    last: bool

    def _runs(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remainder = []
        for batch in filter(len, batches):
            paths = pa.concat_batches([*remainder, batch])
            node_counts = to_numpy(paths["sizes"].value_lengths()) + 1
            weights = np.minimum(
                node_counts, self.turns_per_run // _MIN_PATHS_PER_RUN
            ) * (not self.last)
            runs = [
                paths[start:stop]
                for start, stop in split_rows_by_size(
                    lengths_to_offsets(weights), self.turns_per_run
                )
            ]
            yield from runs[:-1]
            remainder = runs[-1:]
        yield from remainder

    def _peel(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for paths in self._runs(batches):
            run = _PathRun(paths, has_neighbours=not self.last)
            closed_nodes, open_nodes = run.peel()
            yield run.closed_rows(closed_nodes)
            if self.first:
                yield run.endings()
            if not self.last:
                yield run.outer_strands(open_nodes)

    def apply(self, partitioned_df: DataFrame) -> DataFrame:
        """Aggregate paths that are range-partitioned by their digests."""
        return store(
            partitioned_df.sortWithinPartitions("digests").mapInArrow(
                self._peel, from_arrow_schema(_PASS_OUTPUT_SCHEMA)
            )
        )


def _turn_digest() -> Column:
    return unhex(
        substring(
            sha2(concat_ws(":", length("role"), "role", "text"), 256),
            1,
            2 * _DIGEST_SIZE_BYTES,
        )
    )


def _build_conversation_paths(turns: DataFrame, members: DataFrame | None) -> DataFrame:
    """Return one path per conversation, with a single partial aggregate that counts that conversation."""
    steps_df = turns.selectExpr(
        "conv_id", "struct(turn, role, turn_digest, length(text) AS size) AS step"
    )
    if members is not None:
        steps_df = union_all(
            [steps_df, members.select(members["conv_id"].cast("bigint"))]
        )
    paths_df = (
        steps_df.where("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(expr("sort_array(collect_list(step)) AS steps"))
    )
    partials_expr = "array(array(size(steps), conv_id, 1, 0, 0, 0)) AS loads"
    return paths_df.selectExpr(
        "steps.turn_digest AS digests", "steps.size AS sizes", partials_expr
    )


class PrefixTrie(NamedTuple):
    """A trie's ``nodes``, the terminal ``node`` of each ``conv_id`` (``ends``), and the input ``turns``.

    Each node has its key ``node``, its ``parent`` key, its ``depth`` and the ``turn_digest`` of its last turn. Its
    members are the conversations that start with its prefix: ``n_convs`` is their count, ``conv_id`` is their
    minimum id, and ``parent_conv_id`` is the parent's ``conv_id``. ``n_children`` counts its children and
    ``n_leaves`` the leaves of its subtree, which includes the node itself. ``saved_tokens`` is the number of code
    points saved by storing each turn of the subtree once instead of once per member.
    """

    nodes: DataFrame
    ends: DataFrame
    turns: DataFrame

    def with_texts(self) -> DataFrame:
        """Return the nodes with the ``role`` and ``text`` of their last turn. Both are null for the root."""
        distinct_turns_df = self.turns.drop("turn").distinct()
        return self.nodes.join(
            distinct_turns_df, ["conv_id", "turn_digest"], "left"
        ).select(*self.nodes.columns, "role", "text")


def build_prefix_trie(
    turns: DataFrame,
    members: DataFrame | None = None,
    turns_per_run: int = TURNS_PER_RUN,
) -> PrefixTrie:
    """Build a trie from ``(conv_id, turn, role, text)`` rows. ``members`` may list conversations that have no turns.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and then by digest. Duplicate rows count as
    separate turns. A null role or text is treated as empty, and rows with a null ``conv_id`` are ignored. Texts of
    any length are compared in full by 128-bit digest and are never shuffled; all digests of a conversation are held
    in one row. Extra columns are ignored regardless of name. With no conversations the trie is empty and has no root.
    """
    if turns_per_run < _MIN_PATHS_PER_RUN:
        raise ValueError(f"turns_per_run must be at least {_MIN_PATHS_PER_RUN}")
    sanitized_cols = (
        sanitize_text(turns[name]).alias(name) for name in ("role", "text")
    )
    turns = turns.select(
        turns["conv_id"].cast("bigint"), "turn", *sanitized_cols
    ).withColumn("turn_digest", _turn_digest())

    # ``loads`` contains the conversation id, so partitioning on it spreads duplicate conversations across partitions.
    partitioned_df = _build_conversation_paths(turns, members).repartitionByRange(
        "digests", "loads"
    )
    pass_dfs = [
        _TrieBuildPass(turns_per_run, first=True, last=False).apply(partitioned_df)
    ]
    num_runs = math.inf
    while num_runs > 1:
        paths_df = pass_dfs[-1].where("strand IS NOT NULL").select("strand.*")
        num_paths, num_path_nodes = paths_df.selectExpr(
            "count(*)", "coalesce(sum(size(sizes) + 1), 0)"
        ).first()
        num_runs = max(
            min(
                math.ceil(num_path_nodes / turns_per_run),
                num_paths // (2 * _MIN_PATHS_PER_RUN),
            ),
            1,
        )
        partitioned_df = paths_df.repartitionByRange(num_runs, "digests", "loads")
        pass_dfs.append(
            _TrieBuildPass(turns_per_run, first=False, last=num_runs == 1).apply(
                partitioned_df
            )
        )

    closed_dfs = [
        pass_df.where("closed IS NOT NULL").select("closed.*") for pass_df in pass_dfs
    ]
    nodes_df = union_all(closed_dfs)
    parent_lookup_df = union_all(closed_dfs[1:]).selectExpr(
        "node AS parent", "conv_id AS parent_conv_id"
    )
    backfilled_df = lookup_join(
        nodes_df.where("parent_conv_id IS NULL").drop("parent_conv_id"),
        parent_lookup_df,
        "parent",
    )
    ends_df = pass_dfs[0].where("ending IS NOT NULL").select("ending.*")
    return PrefixTrie(
        nodes_df.where("parent_conv_id IS NOT NULL").unionByName(backfilled_df),
        ends_df,
        turns,
    )
