"""Exact duplicates, whitened embeddings and the tree of conversations against plain versions; all rows made up here."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagloom.llm import exact_duplicates, prefix_trie, whitening
from tagloom.llm.radix_tree import Node, insert

DOCS = "doc_id long, text string, hash string, keep_id string, row string"


@pytest.mark.parametrize("hash_of", [exact_duplicates.content_hash, lambda text: F.length(text) % 3])
def test_exact_duplicates_against_a_dictionary(spark, hash_of):
    """The second hash puts different texts together, which the comparison of the texts must tell apart."""
    rng = random.Random(1)
    texts = [None, "", " ", "\n \t", "a b", "a  b", "a\x0b\x0cb", " a b", "a\x1cb", "a b", "ab", "x" * 100_000]
    rows = [(i * 3 % 101, rng.choice(texts)) for i in range(101)] + [(None, "a b"), (None, "only here"), (7, "twice"), (7, "twice")]
    docs = spark.createDataFrame([(*r, "h", "k", "r") for r in rows], DOCS).repartition(5)
    plain = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in rows]
    want = []
    for i, t in plain:
        ids = [j for j, u in plain if u == t]
        keep = min((j for j in ids if j is not None), default=None)
        want.append((i, keep, len(ids), i == keep, hashlib.sha256(t.encode()).hexdigest()))
    got = [tuple(r) for r in exact_duplicates.duplicate_groups(docs, hash_of).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_keeping_the_first_of_each_text(spark):
    docs = spark.createDataFrame([(5, "a b", "h", "k", "r"), (3, "a  b", "h", "k", "3"), (None, "a b", "h", "k", "r"),
                                  (None, "c", "h", "k", "r"), (9, None, "h", "k", "r"), (9, "", "h", "k", "r")], DOCS)
    kept = exact_duplicates.keep_first(docs)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text or "", r.row) for r in kept.collect()} == {(3, "a  b", "3"), (None, "c", "r"), (9, "", "r")}
    assert exact_duplicates.keep_first(docs.limit(0)).count() == exact_duplicates.duplicate_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("rows, dims, top", [(1, 3, 5), (130, 4, 40), (500, 5, 2 ** 46), (64, 1, 0)])
def test_cross_products_are_exact(rows, dims, top):
    block = np.random.default_rng(rows).integers(-top, top + 1, (rows, dims))
    whole = np.column_stack((np.ones(rows, int), block)).astype(object)
    assert (whitening.moments(block) == whole.T @ whole).all()


def test_whitened_vectors_against_a_plain_version(spark):
    rng = np.random.default_rng(2)
    made = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) + 3).round(3)
    rows = [(i, v.tolist()) for i, v in enumerate(made)] + [(None, made[0].tolist()), (7, made[7].tolist())]
    odd = [(900, None), (901, []), (902, [1.0] * 5 + [None]), (903, [float("nan")] * 6), (904, [float("inf")] * 6),
           (905, [1.0] * 7), (906, [2.0 ** 41] * 6)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(4)
    model = whitening.fit(vectors, components=4)
    got = {(r.id, r.deviation): r.whitened for r in whitening.whiten(vectors, model).collect()}

    x = np.floor(np.array([v for _, v in rows]) * 64).astype(int)
    points = np.unique(x, axis=0)
    n, sums = len(points), points.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(points.T, bias=True))
    assert model.n == n and model.sums == sums.tolist()
    assert model.explained == pytest.approx((values[::-1] / values.sum())[:4])
    assert model.identity_error < 1e-9
    assert {i for i, _ in got} == {i for i, _ in rows}
    for (i, _), v in zip(rows, x):
        white = got[i, int(((n * v - sums) ** 2).sum())]
        assert np.abs(white) == pytest.approx(np.abs((v - sums / n) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])))
    white = np.array([got[i, int(((n * v - sums) ** 2).sum())] for (i, _), v in zip(rows[:400], x)])
    assert np.cov(white.T, bias=True) == pytest.approx(np.eye(4), abs=1e-9)


def test_whitening_with_little_to_learn(spark):
    def made(*rows):
        return spark.createDataFrame(list(rows), "vec_id long, embedding array<float>")
    assert whitening.fit(made()) is None
    assert whitening.whiten(made((1, None)), whitening.fit(made((1, None)))).count() == 0
    same = made((1, [1.0, 2.0]), (2, [1.0, 2.0]))
    assert [tuple(r) for r in whitening.whiten(same, whitening.fit(same)).orderBy("id").collect()] == [
        (1, 0, [None, None]), (2, 0, [None, None])]
    flat = made((1, [1.0, 2.0]), (2, [1.0, 4.0]))  # one of two dimensions varies
    white = [r.whitened for r in whitening.whiten(flat, whitening.fit(flat)).collect()]
    assert sorted(abs(w[0]) for w in white) == [1.0, 1.0] and [w[1] for w in white] == [None, None]


def test_radix_tree_holds_all_keys_in_every_layout():
    rng = random.Random(4)
    keys = {bytes(rng.choices(range(256), k=rng.randint(0, 3))) for _ in range(3_000)} | {b"aaaaaaaa", b"aaaab", b"aaaa"}
    keys |= {b"zz" + bytes([i]) for i in range(30)}
    root = Node(b"")
    for key in keys:
        insert(root, key, key)
    rooms, found, stack = set(), [], [(root, b"")]
    while stack:
        node, at = stack.pop()
        rooms.add(node.room)
        if node.value is not None:
            assert node.value == at
            found.append(at)
        stack += [(below, at + below.path) for below in node.children()]
    assert sorted(found) == sorted(keys) and rooms == {4, 16, 48, 256}


def plain_trie(conversations):
    """conversations: id -> list of (role, text)."""
    members = {}
    for c, turns in conversations:
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    below = {k: [j for j in members if len(j) == len(k) + 1 and j[:len(k)] == k] for k in members}

    def leaves(k):
        return sum(map(leaves, below[k])) or 1

    def saved(k):
        size = len(re.findall(r"[^\x20\x09-\x0D]+", k[-1][1])) if k else 0
        return size * (len(members[k]) - 1) + sum(map(saved, below[k]))

    whole = {}
    for c, turns in conversations:
        whole.setdefault(tuple(turns), []).append(c)
    return sorted((min(m), len(k), min(members[k[:-1]]) if k else None, len(m), len(below[k]), leaves(k), saved(k),
                   hashlib.sha256(",".join(map(str, sorted(whole.get(k, [])))).encode()).hexdigest())
                  for k, m in members.items())


@pytest.mark.parametrize("run_bytes", [1, 150, 2 ** 23])
def test_tree_of_conversations_against_a_plain_version(spark, run_bytes):
    """Short runs put most nodes on edges, a long one nearly none."""
    rng = random.Random(run_bytes)
    turns = [("user", "hello there"), ("assistant", "hello  there\nagain"), ("user", ""), ("", "one"), ("userhello", "there")]
    made = [(c * 40_000, [rng.choice(turns[:rng.choice([1, 2, 5])]) for _ in range(rng.choice([1, 1, 2, 3, 9]))])
            for c in range(150)]
    rows = [(c, t if t else None, role or None, text or None) for c, ts in made for t, (role, text) in enumerate(ts)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    sequences = prefix_trie.turn_sequences(table).unionByName(
        spark.createDataFrame([(-5, []), (11, None)], "conv_id long, turns array<binary>"))
    got = sorted((tuple(r) for r in prefix_trie.prefix_trie(sequences, run_bytes).collect()), key=repr)
    assert got == sorted(plain_trie([*made, (-5, []), (11, [])]), key=repr)


def test_one_long_conversation_and_none(spark):
    table = spark.createDataFrame([(1, t, "user", f"turn {t}") for t in range(3_000)] + [(None, 0, "user", "x")],
                                  "conv_id long, turn long, role string, text string")
    tree = prefix_trie.prefix_trie(prefix_trie.turn_sequences(table))
    assert tree.where("n_convs = 1 and n_leaves = 1 and saved_tokens = 0 and conv_id = 1").count() == 3_001
    assert prefix_trie.prefix_trie(prefix_trie.turn_sequences(table.limit(0))).count() == 0
