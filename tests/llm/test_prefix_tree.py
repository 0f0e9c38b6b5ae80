"""The tree of common beginnings equals one built turn by turn in plain Python."""

import hashlib
import random

import numpy as np
import pytest

from tallystream.llm.prefix_tree import prefix_tree, subtree_totals

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node int"


def plain_tree(rows, members=()):
    """Nodes as a dictionary from sequences of turns to members, summed up from the longest to the shortest."""
    talks = {m: [] for m in members}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "")):
        talks.setdefault(conv, []).append((role or "", text or ""))
    nodes = {}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    leaves, saved, children = {}, {}, {}
    for path in sorted(nodes, key=len, reverse=True):
        leaves[path] = leaves.get(path, 0) or 1
        saved[path] = saved.get(path, 0) + (len(nodes[path]) - 1) * (len(path[-1][1].split()) if path else 0)
        if path:
            up = path[:-1]
            leaves[up], saved[up] = leaves.get(up, 0) + leaves[path], saved.get(up, 0) + saved[path]
            children[up] = children.get(up, 0) + 1
    ends = lambda path: ",".join(map(str, sorted(m for m in nodes[path] if len(talks[m]) == len(path))))
    return sorted(((min(nodes[p]), len(p), min(nodes[p[:-1]]) if p else None, len(nodes[p]), children.get(p, 0), leaves[p], saved[p],
                    hashlib.sha256(ends(p).encode()).hexdigest()) for p in nodes), key=repr)


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(4)


def test_totals_within_a_task():
    draw = np.random.default_rng(3)
    for n in (1, 2, 60, 400):
        parent = np.array([max(0, i - 1 - int(draw.integers(0, 3))) for i in range(n)])
        depth, size, values = np.zeros(n, int), np.ones(n, int), draw.integers(0, 9, (n, 2))
        for i in range(1, n):
            depth[i] = depth[parent[i]] + 1
        want = values.copy()
        for i in range(n - 1, 0, -1):
            size[parent[i]] += size[i]
            want[parent[i]] += want[i]
        assert (subtree_totals(parent, depth, size, values) == want).all()


@pytest.mark.parametrize("component_nodes", [12, 10_000])
def test_equals_a_plain_tree(spark, rows_of, component_nodes):
    draw = random.Random(5)
    rows = []
    for conv in range(60):
        for turn in range(draw.choice([1, 2, 3, 6])):
            rows.append((conv, turn, "user", draw.choice(["a b", "c", "d e f"])))
    rows += [(100, turn, "user", f"made up {turn % 3}") for turn in range(150)]
    rows += [(101 + i, turn, "user", f"made up {turn % 3}") for i in range(3) for turn in range(40 * i)]
    members = spark.createDataFrame([(900,), (901,), (3,)], "conv_id long")
    found = prefix_tree(frame(spark, rows), members, component_nodes=component_nodes)
    assert rows_of(found) == plain_tree(rows, [900, 901])


def test_odd_rows(spark, rows_of):
    rows = [(1, None, None, None), (1, 0, "user", "hi"), (2, None, "", ""), (2, 0, "user", "hi"), (2, 0, "user", "hi"), (3, 5, "user", "x" * 300_000)]
    found = rows_of(prefix_tree(frame(spark, [*rows, (None, 1, "user", "nobody")])))
    assert found == plain_tree(rows)


def test_empty_table(spark):
    assert prefix_tree(frame(spark, [])).collect() == []
