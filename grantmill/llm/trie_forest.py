"""Build a partial trie from one block of sorted paths using union-find.

Adjacent paths are linked by an edge whose depth is the length of their longest common prefix. Edges
are processed deepest first, and each union creates or extends the branching node at that depth. A
branch is a branching or terminal node together with the chain of single-child nodes above it.
"""

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema

DIGEST_BYTES = 16

_COUNT_COLUMNS = ("n_convs", "n_ends", "n_children", "n_leaves", "saved_below")

# A closed (complete) branch stores its key, per-node ``savings`` in bottom-up order, and its
# ``parent`` key if the parent is still open. An open node, which may extend beyond the block,
# stores its path and the rank of one of its conversations.
_FOREST_ARROW_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ("conv_id", *_COUNT_COLUMNS, "depth", "parent_conv_id", "rank"), pa.int64()
        ),
        **dict.fromkeys(("branch", "parent", "path"), pa.binary()),
        "savings": pa.list_(pa.int64()),
        "sizes": pa.list_(pa.int32()),
    }
)
FOREST_SCHEMA = from_arrow_schema(_FOREST_ARROW_SCHEMA)


@dataclass(slots=True)
class _Node:
    """Trie node for the first ``depth`` turns of ``path``.

    Counts include the paths that end at this node and its closed children.
    """

    depth: int
    path: bytes
    sizes: list[int]
    is_open: bool
    conv_id: int | None = None
    rank: int | None = None
    n_convs: int = 0
    n_ends: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_below: int = 0
    children: list[dict] = field(default_factory=list)

    def absorb(self, other: "_Node") -> None:
        """Merge another partial aggregate of the same node into this one."""
        if other.n_convs and (not self.n_convs or other.conv_id < self.conv_id):
            self.conv_id, self.rank = other.conv_id, other.rank
        for name in _COUNT_COLUMNS:
            setattr(self, name, getattr(self, name) + getattr(other, name))
        self.is_open |= other.is_open
        self.children += other.children

    def finish(self, parent_depth: int, rows: list[dict]) -> "_Node":
        """Append this node's block-local result to ``rows`` and return a partial parent node."""
        path = self.path[: self.depth * DIGEST_BYTES]
        key = hashlib.sha256(path).digest()[:DIGEST_BYTES]
        row = {name: getattr(self, name) for name in ("conv_id", *_COUNT_COLUMNS)}
        parent = _Node(parent_depth, self.path, self.sizes, self.is_open)
        for child in self.children:
            child |= (
                {"parent": key} if self.is_open else {"parent_conv_id": self.conv_id}
            )
        if self.is_open:
            row |= {"rank": self.rank, "path": path, "sizes": self.sizes[: self.depth]}
        else:
            savings = list(self._savings(parent_depth))
            n_leaves = max(self.n_leaves, 1)
            row |= {
                "branch": key,
                "depth": self.depth,
                "savings": savings,
                "n_leaves": n_leaves,
            }
            parent.conv_id, parent.rank, parent.n_convs = (
                self.conv_id,
                self.rank,
                self.n_convs,
            )
            parent.n_children, parent.n_leaves, parent.saved_below = (
                1,
                n_leaves,
                savings[-1],
            )
            parent.children.append(row)
        if self.n_convs:
            rows.append(row)
        return parent

    def _savings(self, parent_depth: int) -> Iterator[int]:
        saved_bytes = self.saved_below
        for depth in range(self.depth, parent_depth, -1):
            saved_bytes += (self.n_convs - 1) * self.sizes[depth - 1] if depth else 0
            yield saved_bytes


def grow_forest(block: pa.Table) -> pa.Table:
    """Build a block's partial trie and return its closed branches and open nodes.

    Input rows are conversations or open nodes. A row without counts is a boundary path from outside
    the block, and every node on that path stays open.
    """
    subtrees = [_entry_to_node(entry) for entry in block.sort_by("rank").to_pylist()]
    rows = []
    depths = [
        _count_common_turns(a.path, b.path) for a, b in zip(subtrees, subtrees[1:])
    ]
    parents = list(range(len(subtrees)))

    def find(idx: int) -> int:
        while parents[idx] != idx:
            parents[idx] = idx = parents[parents[idx]]
        return idx

    def roll_up(node: _Node, depth: int) -> _Node:
        return node.finish(depth, rows) if node.depth > depth else node

    for edge in sorted(range(len(depths)), key=lambda edge: -depths[edge]):
        left, right = find(edge), find(edge + 1)
        subtrees[left] = roll_up(subtrees[left], depths[edge])
        subtrees[left].absorb(roll_up(subtrees[right], depths[edge]))
        parents[right] = left
    roll_up(subtrees[0], 0).finish(-1, rows)
    return pa.Table.from_pylist(rows, _FOREST_ARROW_SCHEMA)


def _entry_to_node(entry: dict) -> _Node:
    counts = {name: entry.get(name) or 0 for name in _COUNT_COLUMNS}
    path_fields = len(entry["sizes"]), entry["path"], entry["sizes"]
    return _Node(
        *path_fields, not counts["n_convs"], entry["conv_id"], entry["rank"], **counts
    )


def _count_common_turns(left: bytes, right: bytes) -> int:
    return (
        len(left if left == right else os.path.commonprefix([left, right]))
        // DIGEST_BYTES
    )
