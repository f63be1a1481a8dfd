"""The tree of common beginnings of conversations.

Every turn becomes an id of fixed width, so a conversation is a byte string,
and conversations that begin alike share its first bytes. Equal conversations
are combined first. The rest is sorted over the cluster by those bytes and
cut into runs, and each run builds an adaptive radix tree. The tree branches
anywhere inside an id; nodes are reported only where a turn ends.

All nodes but those on a run's two edges lie in one run and are complete at
once. The edges are few. They are joined with those of other runs afterwards,
so a beginning that most conversations share never comes to one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.llm.radix_tree import Node, insert
from tagloom.llm.text import stored, whole_text, words
from tagloom.operators.joins import bounded_broadcast

DIGEST = 16               # bytes of a turn's id that stand for its role and text
WIDTH = DIGEST + 4        # then its number of words, so that the tree needs no table of turns
RUN_BYTES = 2 ** 23       # a run's conversations have about so many bytes, or are one longer one
BLOCK_BITS = 16           # equal conversations are combined by blocks of 2^16 neighbouring ids
NO_ENDS = hashlib.sha256().hexdigest()

BUILT = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string, words long, node binary, parent binary, edge binary")


def turn_id(role: Column, text: Column) -> Column:
    """The id of a turn: equal for equal role and text, null read as empty. Its end is the number of words."""
    role, text = whole_text(role), whole_text(text)
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * DIGEST)
    return F.unhex(F.concat(digest, F.lpad(F.hex(F.size(words(text))), 8, "0")))


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns): the ids of each conversation's turns in order.

    Takes rows of (conv_id, turn, role, text). A null turn number comes first,
    rows with equal numbers are ordered by their ids, and repeated rows are
    turns of their own. Rows without a conv_id are left out.
    """
    rows = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", turn_id(F.col("role"), F.col("text")).alias("id")).alias("t"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns")).select(
        "conv_id", F.col("turns.id").alias("turns"))


def _ends(key: bytes) -> list[bytes]:
    """A name for each beginning of a conversation, the empty one first."""
    digest, found = hashlib.sha256(), []
    found.append(digest.digest())
    for at in range(0, len(key), WIDTH):
        digest.update(key[at:at + WIDTH])
        found.append(digest.digest())
    return found


def _nodes(run: list[tuple[bytes, tuple[int, int, str]]]) -> Iterator[tuple]:
    """The nodes of one run of different, sorted keys with (conversations, smallest id, digest of ids).

    Complete nodes have all their figures. A node on an edge has those of the
    complete nodes below it, and comes once for each edge that it lies on, the
    second time without figures.
    """
    root = Node(b"")
    for key, value in run:
        insert(root, key, value)
    edges = [run[0][0], run[-1][0]][:len(run)]
    names = [_ends(key) for key in edges]
    found: dict[tuple[int, int], tuple] = {}
    path = bytearray()
    # What a place hands up: conversations, smallest id, then leaves, savings and open rows of complete nodes.
    # A row of a complete node stays open until its parent's smallest id is known.
    results: list[list] = []
    stack = [(root, 0, tuple(range(len(edges))), False)]
    while stack:
        node, start, on, left = stack.pop()
        if not left:
            path[start:] = node.path
            end = len(path)
            stack.append((node, start, on, True))
            for below in node.children():
                stack.append((below, end, tuple(e for e in on if edges[e][end:end + 1] == below.path[:1]), False))
            results.append([0, None, 0, 0, [], None])
            continue
        end = start + len(node.path)
        path[start:] = node.path
        here = results.pop()
        if node.value:
            count, first, here[5] = node.value
            here[0] += count
            here[1] = first if here[1] is None else min(first, here[1])
        lowest = start // WIDTH + 1 if start or node is not root else 0
        for depth in range(end // WIDTH, lowest - 1, -1):
            n, first, leaves, saved, rows, ends = here
            size = int.from_bytes(path[depth * WIDTH - 4:depth * WIDTH], "big") if depth else 0
            if on:
                name = names[on[0]][depth]
                for row in rows:
                    yield (*row[:2], None, *row[3:10], name, None)
                found[on[0], depth] = (first, depth, None, n, len(rows), leaves, saved, ends, size)
                here = [n, first, 0, 0, [], None]
            else:
                for row in rows:
                    row[2] = first
                    yield tuple(row)
                leaves, saved = leaves + (not rows), saved + size * (n - 1)
                here = [n, first, leaves, saved,
                        [[first, depth, None, n, len(rows), leaves, saved, ends, size, None, None, None]], None]
        if results:
            above = results[-1]
            above[0] += here[0]
            above[1] = here[1] if above[1] is None else min(above[1], here[1])
            above[2] += here[2]
            above[3] += here[3]
            above[4] += here[4]
    for e, key in enumerate(edges):
        for depth, name in enumerate(names[e]):
            size = int.from_bytes(key[depth * WIDTH - 4:depth * WIDTH], "big") if depth else 0
            row = found.get((e, depth), (None, depth, None, 0, 0, 0, 0, None, size))
            yield (*row, name, None, names[0][-1] + bytes([e]))


def _build(batches: Iterator[pa.RecordBatch], run_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cuts a sorted partition of (key, n, first, ids) into runs and gives the nodes of each."""
    schema = pa.schema([(c.split()[0], {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[c.split()[1]])
                        for c in BUILT.split(", ")])

    def keys() -> Iterator[tuple[bytes, tuple[int, int, str]]]:
        last, count, first, digest = None, 0, 0, None
        for batch in batches:
            for key, n, low, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if key != last:
                    if last is not None:
                        yield last, (count, first, digest.hexdigest())
                    last, count, first, digest = key, 0, low, hashlib.sha256()
                elif count:
                    digest.update(b",")
                digest.update(ids.encode())
                count += n
        if last is not None:
            yield last, (count, first, digest.hexdigest())

    def output(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def runs() -> Iterator[tuple]:
        run, size = [], 0
        for key, value in keys():
            run.append((key, value))
            size += len(key) + WIDTH
            if size >= run_bytes:
                yield from _nodes(run)
                run, size = [], 0
        if run:
            yield from _nodes(run)

    rows = []
    for row in runs():
        rows.append(row)
        if len(rows) == 10_000:
            yield output(rows)
            rows = []
    if rows:
        yield output(rows)


def _joined_edges(edges: DataFrame) -> DataFrame:
    """Complete nodes from the rows of all edges.

    An edge is a way down from the root. A node that lies on several edges
    belongs to the first of them; what belongs to an edge from some depth on
    is then added up along the edge, and these sums over all edges of a node
    make up everything below it.
    """
    node, edge = Window.partitionBy("node"), Window.partitionBy("edge").orderBy("depth")
    rows = (edges.select("*", (F.col("edge") == F.min("edge").over(node)).alias("own"))
            .withColumns({"conv_id": F.min("conv_id").over(node), "n_convs": F.sum("n_convs").over(node),
                          "ends_sha256": F.max("ends_sha256").over(node)}))
    rows = rows.withColumns({"parent_conv_id": F.lag("conv_id").over(edge),
                             "on_edge": F.coalesce(F.lead("own").over(edge), F.lit(False)).cast("long")})
    rows = rows.withColumns({c: F.sum(value).over(node) for c, value in (
        ("n_children", F.col("n_children") + F.col("on_edge")), ("n_leaves", F.col("n_leaves")),
        ("saved_tokens", F.col("saved_tokens")))})
    upwards = Window.partitionBy("edge").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({
        "n_leaves": F.sum(F.when(F.col("own"), F.col("n_leaves") + (F.col("n_children") == 0).cast("long"))
                          .otherwise(0)).over(upwards),
        "saved_tokens": F.sum(F.when(F.col("own"), F.col("saved_tokens") + F.col("words") * (F.col("n_convs") - 1))
                              .otherwise(0)).over(upwards)})
    return rows.withColumns({c: F.sum(c).over(node) for c in ("n_leaves", "saved_tokens")}).where("own")


def prefix_trie(sequences: DataFrame, run_bytes: int = RUN_BYTES) -> DataFrame:
    """One row per different beginning of the given conversations.

    ``sequences`` has (conv_id, turns) as ``turn_sequences`` gives them; turns
    may be empty. A node stands for the first ``depth`` turns, the root for
    none. Its members are all conversations that begin so.

    conv_id: the smallest member; parent_conv_id: that of the node one turn
    shorter, null for the root; n_convs: members; n_children: nodes one turn
    longer; n_leaves: nodes below without children, or 1 for such a node
    itself; saved_tokens: words that needn't be read again if every node is
    read once, here and below; ends_sha256: digest of the ids of the members
    that end here, in ascending order with commas between.

    Repeated conv_ids count as members each. Null turns count as none and null
    conv_ids are left out. No conversations give no nodes. ``run_bytes`` bounds
    the tree that one task holds at a time.
    """
    keys = sequences.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.coalesce(F.unhex(F.array_join(F.transform("turns", F.hex), "")), F.lit(b"")).alias("key"))
    same = stored(keys.groupBy("key", F.shiftright("conv_id", BLOCK_BITS).alias("block")).agg(
        F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")), "conversations")
    built = stored(same.repartitionByRange("key").sortWithinPartitions("key", "block")
                   .select("key", "n", "first", "ids").mapInArrow(lambda batches: _build(batches, run_bytes), BUILT),
                   "tree-nodes")
    edges = stored(_joined_edges(built.where(F.col("edge").isNotNull())), "tree-edges")
    inner = built.where(F.col("edge").isNull())
    names = edges.select(F.col("node").alias("parent"), F.col("conv_id").alias("edge_conv_id"))
    inner = inner.join(bounded_broadcast(names), "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "edge_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")]
    return inner.select(*columns).unionByName(edges.select(*columns))
