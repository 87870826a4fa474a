"""The tree of openings that conversations have in common."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.storage import stage
from cardlens.session import ship_package

#: Bytes of a turn's digest, and conversations in one row of those that end in a node which lies in several tasks.
DIGEST, CHUNK = 16, 1000
_NODE = ("conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, n_bytes long, "
         "ends_sha256 string, parent_conv_id long, node binary, parent binary, ends array<long>")
_NAMES = [column.split()[0] for column in _NODE.split(", ")]


def turn_digests(rows: DataFrame) -> DataFrame:
    """One row (``conv_id``, ``turns``) for each conversation, with a digest and the text's UTF-8 bytes for each turn.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are in
    order of ``turn`` (null first), then role and the text's digest; a repeated
    row is a turn of its own.  Null roles and texts are empty.  Rows without conv_id
    are left out.  Texts are not gathered, only about 50 bytes for each turn.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct(F.col("turn").isNotNull().alias("known"), "turn", role.alias("role"), digest.alias("digest"),
                    F.octet_length(text).alias("n_bytes"))
    gathered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return gathered.select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"], t["n_bytes"])).alias("turns"))


def _shared_turns(a: bytes, b: bytes) -> int:
    n = 0
    while len(a) > n < len(b) and a[n:n + DIGEST] == b[n:n + DIGEST]:
        n += DIGEST
    return n // DIGEST


class _Forest:
    """The nodes of sorted conversations: union-find over neighbours, the longest common openings first."""

    def __init__(self, keys: list[bytes], lengths: list[int]):
        self.first = list(range(len(keys)))                 # union-find: leads to the first conversation of a group
        self.last = list(range(len(keys)))                  # of a group's first conversation: its last one
        self.depth = list(lengths)                          # ... the depth of its top node
        self.below: list[list[int]] = [[] for _ in keys]    # ... the children of its top node
        self.nodes: list[tuple[int, int, int]] = []         # depth, first and last conversation; children before parents
        self.parent: list[int] = []
        edges = [(_shared_turns(a, b), i) for i, (a, b) in enumerate(zip(keys, keys[1:]))]
        for shared, i in sorted(edges, key=lambda e: -e[0]):
            left, right = self._find(i), i + 1
            self._rise(left, shared)
            self._rise(right, shared)
            small, large = sorted((self.below[left], self.below[right]), key=len)
            large += small
            self.first[right], self.last[left], self.below[left] = left, self.last[right], large
        if keys:
            self._rise(0, -1)

    def _find(self, i: int) -> int:
        while self.first[i] != i:
            self.first[i] = i = self.first[self.first[i]]
        return i

    def _rise(self, group: int, depth: int) -> None:
        """Finish the group's nodes below ``depth``."""
        while self.depth[group] > depth:
            node = len(self.nodes)
            self.nodes.append((self.depth[group], group, self.last[group]))
            self.parent.append(-1)
            for child in self.below[group]:
                self.parent[child] = node
            self.below[group] = [node]
            self.depth[group] -= 1


def _path(key: bytes) -> list[bytes]:
    """Digests of the openings of 0, 1, 2, ... turns."""
    running, out = hashlib.md5(), []
    for at in range(0, len(key) + 1, DIGEST):
        out.append(running.digest())
        running.update(key[at:at + DIGEST])
    return out


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one range of sorted conversations.

    Nodes that the range's first or last conversation goes through may have
    more conversations in other ranges.  They are open: they have a digest of
    their own, and carry what their finished children add up to.
    """
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    keys, ids, sizes = (pa.Table.from_batches(batches).column(c).to_pylist() for c in ("key", "conv_id", "sizes"))
    forest, final = _Forest(keys, [len(s) for s in sizes]), len(keys) - 1
    first_path, last_path = _path(keys[0]), _path(keys[-1])
    path_of = lambda node: first_path if node[1] == 0 else last_path if node[2] == final else None

    smallest = [max(ids)] * len(forest.nodes)
    children, leaves, saved, n_ends = ([0] * len(forest.nodes) for _ in range(4))
    for at, (node, parent) in enumerate(zip(forest.nodes, forest.parent)):
        depth, first, last = node
        # Conversations that end here are sorted before those that go on.
        while first + n_ends[at] <= last and len(sizes[first + n_ends[at]]) == depth:
            n_ends[at] += 1
        smallest[at] = min(smallest[at], ids[first]) if n_ends[at] else smallest[at]
        smallest[parent] = min(smallest[at], smallest[parent])
        if path_of(node) is None:
            leaves[at] = leaves[at] or 1
            saved[at] += (last - first) * sizes[first][depth - 1]
            children[parent] += 1
            leaves[parent] += leaves[at]
            saved[parent] += saved[at]

    out: list[tuple] = []
    for at, (node, parent) in enumerate(zip(forest.nodes, forest.parent)):
        depth, first, last = node
        path, ends = path_of(node), ids[first:first + n_ends[at]]
        n_bytes = sizes[first][depth - 1] if depth else 0
        row = (smallest[at], depth, last - first + 1, children[at], leaves[at], saved[at], n_bytes)
        above = path_of(forest.nodes[parent]) if depth else None
        above_digest = above[depth - 1] if above else None
        if path is None:
            ended = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
            out.append((*row, ended, None if above else smallest[parent], None, above_digest, None))
        else:
            for low in range(0, max(1, len(ends)), CHUNK):
                out.append((*row, None, None, path[depth], above_digest, ends[low:low + CHUNK]))
                row = (smallest[at], depth, 0, 0, 0, 0, n_bytes)
        if len(out) >= 10_000:
            yield _batch(out)
            out = []
    yield _batch(out)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 7 + [pa.string(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], _NAMES)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish the nodes that lie in several ranges; their rows come deepest first, those of one node together."""
    above: dict[bytes, list[int]] = {}
    node, total, ends = None, None, None

    def finish() -> tuple:
        smallest, depth, n, children, leaves, saved, n_bytes = total
        more = above.pop(node[0], [0, 0, 0])
        children, leaves, saved = children + more[0], leaves + more[1], saved + more[2]
        leaves, saved = leaves or 1, saved + (n - 1) * n_bytes
        if node[1] is not None:
            sums = above.setdefault(node[1], [0, 0, 0])
            for i, x in enumerate((1, leaves, saved)):
                sums[i] += x
        return smallest, depth, n, children, leaves, saved, n_bytes, ends.hexdigest(), None, *node, None

    for batch in batches:
        out = []
        for row in zip(*(batch.column(c).to_pylist() for c in _NAMES)):
            if node is None or row[9] != node[0]:
                if node is not None:
                    out.append(finish())
                node, total, ends, comma = row[9:11], list(row[:7]), hashlib.sha256(), ""
            else:
                total[0] = min(total[0], row[0])
                for i in range(2, 6):
                    total[i] += row[i]
            if row[11]:
                ends.update((comma + ",".join(map(str, row[11]))).encode())
                comma = ","
        yield _batch(out)
    if node is not None:
        yield _batch([finish()])


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each distinct opening of conversations: the nodes of the tree of their turns.

    ``conversations`` has ``conv_id`` and ``turns`` as ``turn_digests``
    returns them, one row for each conversation.  A node of depth d stands
    for all conversations that begin with the same d turns; the root, with
    depth 0, for all.  Returns

    - ``conv_id`` (the smallest), ``depth``, ``parent_conv_id`` and ``n_convs``;
    - ``n_children`` and ``n_leaves`` (nodes without children, itself included);
    - ``saved_tokens``: text bytes that needn't be processed again if each
      opening in the subtree is processed once;
    - ``ends_sha256`` of the ids of conversations that end here, in order.

    Conversations are sorted by their turns, so that those with a long
    common opening are neighbours.  In each range of that order, union-find
    joins neighbours from the longest common opening to the shortest, and
    what it joins is a node.  Only nodes on the path of a range's first or
    last conversation go on in other ranges.  Each range sends them on as one
    row for each, and one task merges these: two paths a range, however many
    conversations there are.  Of identical conversations it reads the ids,
    a thousand in a row, since their hash has to be taken in order.

    A conversation without turns ends in the root.  Null or repeated ids
    count as conversations.  An empty table has no root either.
    """
    ship_package(conversations.sparkSession)
    key = F.unhex(F.array_join("turns.digest", ""))
    ordered = (conversations.select("conv_id", key.alias("key"), F.col("turns.n_bytes").alias("sizes"))
               .repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id"))
    nodes = stage(ordered.mapInArrow(_grow, _NODE), "trie-ranges")
    shared = stage(nodes.where("node is not null").repartition(1).sortWithinPartitions(F.desc("depth"), "node", F.get("ends", F.lit(0)))
                   .mapInArrow(_merge, _NODE), "trie-edges")
    names = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("open_parent"))
    found = nodes.where("node is null").union(shared)
    named = found.where("parent is not null").join(names, "parent").withColumn("parent_conv_id", F.col("open_parent"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return found.where("parent is null").select(columns).union(named.select(columns))
