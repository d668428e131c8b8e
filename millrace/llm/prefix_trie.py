"""The tree of shared beginnings of conversations.

Every distinct beginning of a conversation (its first turns, each a role and a text) is a node. Nodes tell
how many conversations begin alike, and what is saved if a model reads each shared beginning once.

Equal conversations are counted first, and the distinct ones are sorted as sequences of turn digests. In
sorted order, two neighbours share as many turns as any two conversations across that place. Each task
takes a range of the order and joins neighbours in falling order of their shared turns, with union-find: a
merge is the node at which their ways part, and the turns below it are nodes with one child each. Only nodes
that a range shares with the one before or after it stay open. They are few (at most the turns of the first and last
conversation of each range), and are summed over the ranges at the end.

A conversation travels as 32 characters and a number for each of its turns, without its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.storage import materialize

#: Characters of one turn's digest within a path.
WIDTH = 32


def conversation_paths(turns: DataFrame, every: DataFrame | None, key: str, order: str, role: str, text: str) -> DataFrame:
    """``key, path, sizes``: each conversation's turn digests as one string, and the bytes of its texts."""
    who, said = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.md5(F.concat(F.length(who).cast("string"), F.lit(":"), who, said))
    turn = F.struct(F.col(order).isNotNull().alias("has_order"), F.col(order).alias("place"), digest.alias("digest"),
                    F.octet_length(said).cast("long").alias("size"))
    rows = turns.select(F.col(key).alias("key"), turn.alias("turn"))
    if every is not None:
        rows = rows.unionByName(every.select(F.col(key).alias("key")), allowMissingColumns=True)
    sequences = (rows.where(F.col("key").isNotNull()).groupBy("key")
                 .agg(F.array_sort(F.collect_list("turn")).alias("turns")))
    return sequences.select("key", F.array_join("turns.digest", "").alias("path"), F.col("turns.size").alias("sizes"))


@dataclass
class _Group:
    """Conversations that share the beginning ``depth``, the node not closed yet."""

    depth: int
    count: int
    lowest: int
    sizes: list[int]
    path: str
    sequence: str | None          # set if a conversation ends at this node
    first: bool                   # holds the first or the last conversation of the range
    last: bool
    children: int = 0
    leaves: int = 0
    saved: int = 0
    inner: bool = False           # a turn follows in some conversation
    waiting: list[list] = field(default_factory=list)  # rows of children, which lack their parent


NODE = ("depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, sequence string,"
        "node string, parent_conv_id long, parent string")


class _Range:
    """The nodes of one range of sorted conversations."""

    def __init__(self, paths: list[str], sizes: list[list[int]], counts: list[int], lowest: list[int],
                 before: str | None, after: str | None):
        self.rows: list[list] = []
        self.shared_before = -1 if before is None else shared_turns(before, paths[0])
        self.shared_after = -1 if after is None else shared_turns(paths[-1], after)
        end = len(paths) - 1
        self.groups = [
            _Group(len(path) // WIDTH, count, low, size, path, hashlib.md5(path.encode()).hexdigest(), i == 0, i == end,
                   inner=i == end and self.shared_after == len(path) // WIDTH)
            for i, (path, size, count, low) in enumerate(zip(paths, sizes, counts, lowest))]
        self.leader = list(range(len(paths)))
        shared = [shared_turns(a, b) for a, b in zip(paths, paths[1:])]
        for i in sorted(range(end), key=lambda i: -shared[i]):
            self._merge(self._find(i), self._find(i + 1), shared[i])
        top = self.groups[self._find(0)]
        self._climb(top, 0)
        self._close(top)
        self.rows += top.waiting

    def _find(self, i: int) -> int:
        leader = self.leader
        while leader[i] != i:
            leader[i] = leader[leader[i]]
            i = leader[i]
        return i

    def _merge(self, left: int, right: int, depth: int) -> None:
        a, b = self.groups[left], self.groups[right]
        self._climb(a, depth)
        self._climb(b, depth)
        if len(a.waiting) < len(b.waiting):
            a, b, left, right = b, a, right, left
        self.leader[right] = left
        a.count += b.count
        a.lowest = min(a.lowest, b.lowest)
        a.sequence = a.sequence or b.sequence
        a.first, a.last, a.inner = a.first or b.first, a.last or b.last, a.inner or b.inner
        a.children += b.children
        a.leaves += b.leaves
        a.saved += b.saved
        a.waiting += b.waiting
        self.groups[right] = None

    def _climb(self, group: _Group, depth: int) -> None:
        """Close nodes until the group's open one is at ``depth``."""
        while group.depth > depth:
            self._close(group)
            group.children = int(not (group.first and group.depth <= self.shared_before))
            group.depth -= 1
            group.sequence, group.inner = None, True

    def _close(self, group: _Group) -> None:
        """Give the open node its row, and its children their parent.

        Counts of a node that other ranges share are those of this range. The range in which it occurs first
        takes away its one reading, so that sums over the ranges are right.
        """
        known_before = group.first and group.depth <= self.shared_before
        size = group.sizes[group.depth - 1] if group.depth else 0
        group.saved += (group.count - (not known_before)) * size
        group.leaves += not group.inner
        shared = known_before or group.last and group.depth <= self.shared_after
        node = f"{group.depth}:{hashlib.md5(group.path[:group.depth * WIDTH].encode()).hexdigest()}" if shared else None
        for row in group.waiting:
            row[-2:] = (None, node) if shared else (group.lowest, None)
        self.rows += group.waiting
        group.waiting = [[group.depth, group.lowest, group.count, group.children, group.leaves, group.saved,
                          group.sequence, node, None, None]]


def shared_turns(a: str, b: str) -> int:
    """Number of turns that two paths have in common at their start."""
    at, end = 0, min(len(a), len(b))
    while at < end and a[at:at + WIDTH] == b[at:at + WIDTH]:
        at += WIDTH
    return at // WIDTH


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of each range; rows come sorted by range, then path, framed by their neighbours without a count."""
    def nodes(rows: list[tuple]) -> pa.RecordBatch:
        before = rows[0][1] if rows[0][3] is None else None
        after = rows[-1][1] if rows[-1][3] is None else None
        own = [row[1:] for row in rows if row[3] is not None]
        built = _Range(*map(list, zip(*own)), before, after).rows
        names = [part.split()[0] for part in NODE.split(",")]
        kinds = [pa.int64()] * 6 + [pa.string()] * 2 + [pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*built), kinds)], names)

    held: list[tuple] = []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if held and held[-1][0] != row[0]:
                yield nodes(held)
                held = []
            held.append(row)
    if held:
        yield nodes(held)


def prefix_trie(turns: DataFrame, every: DataFrame | None = None, key: str = "conv_id", order: str = "turn",
                role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and where each conversation ends.

    Nodes have ``conv_id`` (the lowest of the conversations that begin so), ``depth``, ``parent_conv_id`` (null
    for the root), ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (bytes read again without the
    tree, over the node and all below it) and ``sequence``, which is null where no conversation ends. The second
    table has ``conv_id, sequence`` for every conversation.

    Turns are taken by ``order``, null first; turns of the same order are taken in an order that depends on
    their content only. A null role or text counts as empty, and rows without a key are left out. ``every``
    may name conversations that have no turns; they end at the root. Without conversations both tables are empty.
    """
    spark = turns.sparkSession
    paths = materialize(conversation_paths(turns, every, key, order, role, text), spark, "conversation-paths")
    distinct = paths.groupBy("path").agg(F.first("sizes").alias("sizes"), F.count(F.lit(1)).alias("count"),
                                         F.min("key").cast("long").alias("lowest"))
    ranges = materialize(distinct.repartitionByRange("path").select(F.spark_partition_id().alias("range"), "*"),
                         spark, "path-ranges")
    by_range = Window.orderBy("range")  # one row for each range
    ends = (ranges.groupBy("range").agg(F.min("path").alias("first"), F.max("path").alias("last"))
            .select("range", F.lag("last").over(by_range).alias("before"), F.lead("first").over(by_range).alias("after")))
    frame = (ends.select("range", F.explode(F.array("before", "after")).alias("path")).where(F.col("path").isNotNull()))
    rows = (ranges.unionByName(frame, allowMissingColumns=True).select("range", "path", "sizes", "count", "lowest")
            .repartition("range").sortWithinPartitions("range", "path"))
    nodes = materialize(rows.mapInArrow(_range_nodes, NODE), spark, "range-nodes")
    shared = (nodes.where(F.col("node").isNotNull()).groupBy("node", "depth")
              .agg(F.min("conv_id").alias("conv_id"), *(F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
                   F.max("sequence").alias("sequence"), F.max("parent_conv_id").alias("parent_conv_id"), F.max("parent").alias("parent")))
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("shared_parent"))
    # most rows have no shared parent and need no join
    whole = nodes.where(F.col("node").isNull()).unionByName(shared)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "sequence"]
    joined = (whole.where(F.col("parent").isNotNull()).drop("parent_conv_id").join(parents, "parent")
              .withColumnRenamed("shared_parent", "parent_conv_id"))
    tree = whole.where(F.col("parent").isNull()).select(columns).unionByName(joined.select(columns))
    return tree, paths.select(F.col("key").cast("long").alias("conv_id"), F.md5("path").alias("sequence"))


def member_digests(members: DataFrame, group: str = "sequence", key: str = "conv_id") -> DataFrame:
    """``group, digest``: SHA-256 of each group's keys, in rising order and joined by commas.

    Keys pass a task one by one in sorted order, so a group may have any size.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, digest = None, None
        for batch in batches:
            done: list[tuple[str, str]] = []
            for own, member in zip(*(column.to_pylist() for column in batch.columns)):
                if own != name:
                    if name is not None:
                        done.append((name, digest.hexdigest()))
                    name, digest = own, hashlib.sha256(b"%d" % member)
                else:
                    digest.update(b",%d" % member)
            yield pa.RecordBatch.from_pylist([{group: a, "digest": b} for a, b in done],
                                             pa.schema([(group, pa.string()), ("digest", pa.string())]))
        if name is not None:
            yield pa.RecordBatch.from_pylist([{group: name, "digest": digest.hexdigest()}])

    return (members.select(group, key).repartition(group).sortWithinPartitions(group, key)
            .mapInArrow(run, f"{group} string, digest string"))
