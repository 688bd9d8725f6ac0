"""A trie of conversations by shared first turns, built from adaptive radix trees.

A turn becomes an id of fixed width, a conversation the string of its turns' ids. The distinct strings are sorted over
all tasks and cut into chunks, each of which goes into a radix tree of its own. Byte depths that end a turn are the nodes
of the trie. Neighbouring chunks share only the nodes above the place where they were cut, and these are added up.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wortwerk.llm.tables import small, stored

WIDTH = 20               # bytes of a turn's id: a digest of role and text, then the text's size, both big-endian
CHUNK_BYTES = 1_000_000  # of conversation strings in one radix tree; a longer conversation stands alone
ID_BLOCK_BITS = 14       # conversation ids are listed in blocks of so many neighbouring numbers
EMPTY_DIGEST = hashlib.sha256().hexdigest()


class Few:
    """Up to 4, then up to 16 children: their first bytes in order, and the nodes beside them."""

    def __init__(self, most: int = 4):
        self.most, self.bytes, self.nodes = most, bytearray(), []

    def get(self, byte: int):
        at = self.bytes.find(byte)
        return None if at < 0 else self.nodes[at]

    def put(self, byte: int, node):
        """Add or replace a child and return the layout that now holds the children."""
        at = bisect_left(self.bytes, byte)
        if self.bytes[at:at + 1] == bytes((byte,)):
            self.nodes[at] = node
        elif len(self.nodes) == self.most:
            larger = Few(16) if self.most == 4 else Indexed()
            for old, child in self.items():
                larger = larger.put(old, child)
            return larger.put(byte, node)
        else:
            self.bytes.insert(at, byte)
            self.nodes.insert(at, node)
        return self

    def items(self):
        return zip(self.bytes, self.nodes, strict=True)


class Indexed:
    """Up to 48 children: a table of 256 bytes says where each one is."""

    def __init__(self):
        self.index, self.nodes = bytearray(256), []

    def get(self, byte: int):
        at = self.index[byte]
        return self.nodes[at - 1] if at else None

    def put(self, byte: int, node):
        if at := self.index[byte]:
            self.nodes[at - 1] = node
        elif len(self.nodes) == 48:
            larger = Direct()
            for old, child in self.items():
                larger.put(old, child)
            return larger.put(byte, node)
        else:
            self.nodes.append(node)
            self.index[byte] = len(self.nodes)
        return self

    def items(self):
        return ((byte, self.nodes[at - 1]) for byte, at in enumerate(self.index) if at)


class Direct:
    """Up to 256 children, each at the place of its byte."""

    def __init__(self):
        self.nodes = [None] * 256

    def get(self, byte: int):
        return self.nodes[byte]

    def put(self, byte: int, node):
        self.nodes[byte] = node
        return self

    def items(self):
        return ((byte, node) for byte, node in enumerate(self.nodes) if node)


class Node:
    """A node, the bytes on the edge that leads to it, and what is kept for the string that ends here."""

    __slots__ = ("edge", "children", "end")

    def __init__(self, edge: bytes, end=None):
        self.edge, self.children, self.end = edge, Few(), end


def shared_length(a: bytes, b: bytes) -> int:
    """Number of first bytes that are equal."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def insert(root: Node, key: bytes, end) -> None:
    """Keep ``end`` for a string, splitting an edge where the string leaves it."""
    node, at = root, 0
    while at < len(key):
        child = node.children.get(key[at])
        if child is None:
            node.children = node.children.put(key[at], Node(key[at:], end))
            return
        if not key.startswith(child.edge, at):
            shared = shared_length(child.edge, key[at:at + len(child.edge)])
            upper = Node(child.edge[:shared])
            child.edge = child.edge[shared:]
            upper.children.put(child.edge[0], child)
            node.children = node.children.put(key[at], upper)
            child = upper
        node, at = child, at + len(child.edge)
    node.end = end


def turn_nodes(root: Node):
    """(parent, id, end) of each node of the trie, parents first and in order of the strings.

    ``parent`` is the number of an earlier node, -1 at the root; ``id`` is that of the node's last turn.
    """
    yield -1, b"", root.end
    count, waiting = 1, [(child, 0, b"") for _, child in reversed(list(root.children.items()))]
    while waiting:
        node, parent, begun = waiting.pop()
        path = begun + node.edge
        full = len(path) // WIDTH * WIDTH
        for at in range(0, full, WIDTH):
            yield parent, path[at:at + WIDTH], node.end if at + WIDTH == len(path) else None
            parent, count = count, count + 1
        waiting += [(child, parent, path[full:]) for _, child in reversed(list(node.children.items()))]


_PART = ("node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, size long, ends_sha256 string, chunk long, border boolean")


def _measure(conversations: list[tuple], chunk: int) -> pa.RecordBatch:
    """The trie nodes of one chunk of (string, copies, smallest id, digest of the ids)."""
    root = Node(b"")
    for key, *end in conversations:
        insert(root, key, end)
    parents, ids, ends = map(list, zip(*turn_nodes(root), strict=True))
    n = len(parents)
    names, depth = [b""] * n, [0] * n
    for i in range(1, n):
        names[i] = hashlib.blake2b(names[parents[i]] + ids[i], digest_size=16).digest()
        depth[i] = depth[parents[i]] + 1
    members, least, children, leaves, saved = [0] * n, [None] * n, [0] * n, [0] * n, [0] * n
    sizes = [int.from_bytes(turn[16:]) for turn in ids]
    for i in range(n - 1, -1, -1):
        if ends[i]:
            members[i] += ends[i][0]
            least[i] = ends[i][1] if least[i] is None else min(least[i], ends[i][1])
        leaves[i] += not children[i]
        saved[i] += (members[i] - 1) * sizes[i]
        if (up := parents[i]) >= 0:
            members[up] += members[i]
            least[up] = least[i] if least[up] is None else min(least[up], least[i])
            children[up] += 1
            leaves[up] += leaves[i]
            saved[up] += saved[i]
    first = next(i for i in range(n) if ends[i])
    border = [i <= first for i in range(n)]
    at = n - 1
    while at >= 0:
        border[at], at = True, parents[at]
    up = [(names[p], least[p], border[p]) if p >= 0 else (None, None, False) for p in parents]
    return pa.record_batch({
        "node": pa.array(names, pa.binary()), "parent": pa.array([name if open_ else None for name, _, open_ in up], pa.binary()),
        "depth": depth, "conv_id": pa.array(least, pa.int64()),
        "parent_conv_id": pa.array([None if open_ else conv for _, conv, open_ in up], pa.int64()),
        "n_convs": members, "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "size": sizes,
        "ends_sha256": pa.array([end[2] if end else None for end in ends], pa.string()),
        "chunk": pa.array([chunk] * n, pa.int64()), "border": border})


def _chunk_nodes(distinct: DataFrame, chunk_bytes: int) -> DataFrame:
    def build(batches):
        chunk, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                held.append(row)
                size += len(row[0]) + WIDTH
                if size > chunk_bytes:
                    yield _measure(held, chunk)
                    chunk, held, size = chunk + 1, [], 0
        if held:
            yield _measure(held, chunk)

    return (distinct.select("key", "copies", "conv_id", "ends_sha256").repartitionByRange("key").sortWithinPartitions("key")
            .mapInArrow(build, _PART))


def _merge_border(border: DataFrame) -> DataFrame:
    """Add up the nodes that several chunks hold.

    Every chunk counts such a node as its own. From the second chunk on, its turn's size goes back to the savings of all
    nodes above it, it is no new child, and what was a leaf at a chunk's end may go on in the next.
    """
    by_node = Window.partitionBy("node").orderBy("chunk")
    again = (border.withColumn("before", F.lag("n_children").over(by_node)).where("before IS NOT NULL"))
    upwards = Window.partitionBy("chunk").orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, 0)
    counted = again.select(
        "node", F.sum("size").over(upwards).alias("saved_tokens"), (1 - F.count(F.lit(1)).over(upwards)).alias("below"),
        (-F.sum(F.when(F.col("before") == 0, 1).otherwise(0)).over(upwards)).alias("n_leaves"))
    changes = counted.select("node", F.when(F.col("below") < 0, -1).otherwise(0).cast("long").alias("n_children"), "n_leaves", "saved_tokens")
    return (border.unionByName(changes, allowMissingColumns=True).groupBy("node")
            .agg(F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                 *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
                 F.max("ends_sha256").alias("ends_sha256")))


def _id_digests(conversations: DataFrame) -> DataFrame:
    """(copies, conv_id, ends_sha256) per group of equal conversations: number, smallest id, digest of all ids in order."""
    def digest(batches):
        group, state = None, None

        def row():
            return pa.record_batch({"copies": [state[0]], "conv_id": [state[1]], "ends_sha256": [state[2].hexdigest()]})

        for batch in batches:
            for same, copies, least, ids in zip(*(batch.column(c).to_pylist() for c in ("same", "copies", "least", "ids")), strict=True):
                if same != group:
                    if state:
                        yield row()
                    group, state = same, [copies, least, hashlib.sha256(ids.encode())]
                else:
                    state[0] += copies
                    state[2].update(b"," + ids.encode())
        if state:
            yield row()

    listed = conversations.groupBy("same", F.shiftright("conv_id", ID_BLOCK_BITS).alias("block")).agg(
        F.count(F.lit(1)).alias("copies"), F.min("conv_id").alias("least"),
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))
    return (listed.repartition("same").sortWithinPartitions("same", "block")
            .mapInArrow(digest, "copies long, conv_id long, ends_sha256 string"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per distinct sequence of first turns: its members, shape and what keeping it once saves.

    ``turns`` has (conv_id, turn, role, text); other columns are ignored. Turns are ordered by ``turn``, null first and
    ties by content, and equal if role and text are; null counts as empty. Repeated rows are turns of their own. Rows
    without a conv_id belong to no conversation. ``conversations`` names ids that count even without turns. Empty
    tables give no rows, else the first is the root with depth 0.

    Columns: conv_id, the smallest member; depth; parent_conv_id; n_convs, the members; n_children; n_leaves below or at
    the node; saved_tokens, the UTF-8 bytes of last turns that members beyond the first repeat, summed over the subtree;
    ends_sha256, a digest of the ids of members that end here. A task holds the ids of one conversation's turns, never
    their texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn_id = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)), F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", turn_id.alias("id")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct(), allowMissingColumns=True)
    key = F.unhex(F.array_join(F.transform(F.array_sort(F.collect_list("turn")), lambda t: t["id"]), ""))
    strings = stored(rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(key.alias("key")).withColumn("same", F.md5("key")), "conversation-strings")
    nodes = stored(_chunk_nodes(strings.select("conv_id", "key").join(_id_digests(strings), "conv_id"), chunk_bytes), "trie-parts")

    merged = stored(_merge_border(nodes.where("border")), "trie-border")
    columns = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    whole = nodes.where("NOT border").select("parent", "parent_conv_id", *columns).unionByName(
        merged.select("parent", *columns), allowMissingColumns=True)
    above = small(merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")))
    return whole.join(above, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.lit(EMPTY_DIGEST)).alias("ends_sha256"))
