"""The trie of conversations against plain dictionaries. All turns are made up."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from shoppulse.llm import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"


def expected_nodes(paths):
    members, below = defaultdict(list), defaultdict(list)
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[child] for child in below[node]) or 1
        saved[node] = own + sum(saved[child] for child in below[node])
        if node:
            below[node[:-1]].append(node)
        ends = ",".join(map(str, sorted(c for c in members[node] if paths[c] == node)))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below[node]),
                    leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(map(str, out))


def test_nodes_over_many_ranges(spark):
    pick = random.Random(5)
    paths = {k: tuple((pick.choice("ua"), pick.choice(["", "é", "hello"])) for _ in range(pick.randint(1, 6))) for k in range(400)}
    paths |= {k: (("u", "same"), ("a", "answer")) for k in range(1000, 3500)}  # more than one range holds
    paths[5000] = (("u", "long"),) * 300
    rows = [(c, turn, *step, "kept") for c, path in paths.items() for turn, step in enumerate(path)]
    pick.shuffle(rows)
    turns = prefix_trie.turns_of(spark.createDataFrame(rows, SCHEMA))
    found = prefix_trie.prefix_trie(turns)
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(str(tuple(row)) for row in found.collect()) == expected_nodes(paths)


def test_missing_values_and_conversations_without_turns(spark):
    rows = [(1, 1, "u", "b", ""), (1, None, None, None, ""), (2, 0, "", "", ""), (None, 0, "u", "x", ""), (3, 0, "u", "b", ""), (3, 0, "u", "b", "")]
    turns = prefix_trie.turns_of(spark.createDataFrame(rows, SCHEMA))
    turns = turns.unionByName(turns.where("conv_id = 3").select(F.lit(-4).cast("bigint").alias("conv_id"), F.slice("turns", 1, 0).alias("turns")))
    paths = {1: (("", ""), ("u", "b")), 2: (("", ""),), 3: (("u", "b"), ("u", "b")), -4: ()}
    assert sorted(str(tuple(row)) for row in prefix_trie.prefix_trie(turns).collect()) == expected_nodes(paths)


def test_no_conversations_have_no_root(spark):
    assert prefix_trie.prefix_trie(prefix_trie.turns_of(spark.createDataFrame([], SCHEMA))).count() == 0
