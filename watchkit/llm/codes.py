"""Compress vectors to one small code per part, with codebooks learned on metric trees.

Every vector is cut into equal parts. A codebook per part is learned by k-means
over all vectors; a part is then stored as the number of its nearest entry.

Tasks keep blocks of vectors, each with one metric tree per part. A tree is built
from the middle: anchors spread over the block take the points nearest to them,
anchors with many points are divided again in the same way, and the balls around
them are joined pairwise up to a single one. Every ball keeps the sum and the
number of its points. In a round of k-means the entries that may be nearest to
some point of a ball are passed down to its halves, which rule out more of them.
A ball left with a single entry adds its sum to it as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchkit.llm.storage import stored
from watchkit.runtime import read_table

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
BLOCK_VECTORS = 4096
#: Points of a ball that is not divided.
LEAF_POINTS = 128
#: Components may have this size at most after scaling, so that squared distances stay exact.
LARGEST = 1 << 28


def anchored(points: np.ndarray, anchors: int) -> np.ndarray:
    """Give each point to one of the anchors, which are chosen far apart; returns the anchors' numbers."""
    owner, pivots = np.zeros(len(points), np.int64), [points[0]]
    distance = np.sqrt(((points - points[0]) ** 2).sum(1))
    while len(pivots) < anchors and distance.max() > 0:
        pivot = points[distance.argmax()]
        # A point nearer to its anchor than half the way from there to the new one stays.
        half = np.sqrt(((np.array(pivots) - pivot) ** 2).sum(1)) / 2
        open_ = np.flatnonzero(distance >= half[owner])
        new = np.sqrt(((points[open_] - pivot) ** 2).sum(1))
        won = open_[new < distance[open_]]
        owner[won], distance[won] = len(pivots), new[new < distance[open_]]
        pivots.append(pivot)
    return owner


class Tree:
    """Balls of points. Each covers a range of ``order`` and has its halves in ``halves`` (-1: none)."""

    def __init__(self, points: np.ndarray):
        self.halves: list[tuple[int, int]] = []
        self.members: list[np.ndarray | None] = []
        self.radius: list[float] = []
        self.totals: list[np.ndarray] = []  # the number of points, then their sum
        self.points = points
        root = self.build(np.arange(len(points)))
        self.order, self.ranges = np.empty(len(points), np.int64), np.zeros((len(self.halves), 2))
        at, waiting = 0, [root]
        while waiting:  # a ball's points lie side by side
            ball = waiting.pop()
            n = int(self.totals[ball][0])
            self.ranges[ball] = at, at + n
            if self.members[ball] is None:
                waiting += self.halves[ball][::-1]
            else:
                self.order[at : at + n] = self.members[ball]
                at += n

    def add(self, halves, members, radius, totals) -> int:
        self.halves.append(halves)
        self.members.append(members)
        self.radius.append(radius)
        self.totals.append(totals)
        return len(self.halves) - 1

    def build(self, members: np.ndarray) -> int:
        points = self.points[members]
        totals = np.append(len(points), points.sum(0))
        radius = np.sqrt(((points - totals[1:] / totals[0]) ** 2).sum(1).max())
        if len(points) <= LEAF_POINTS or radius == 0:
            return self.add((-1, -1), members, radius, totals)
        owner = anchored(points, int(np.ceil(np.sqrt(len(points)))))
        groups = np.split(members[np.argsort(owner, kind="stable")], np.cumsum(np.bincount(owner))[:-1])
        return self.join([self.build(group) for group in groups if len(group)])

    def join(self, balls: list[int]) -> int:
        """Join the two balls that fit into the smallest common one, until one is left."""
        balls = np.array(balls)
        centre = np.array([self.totals[b][1:] / self.totals[b][0] for b in balls])
        radius = np.array([self.radius[b] for b in balls])
        width = np.sqrt(((centre[:, None] - centre) ** 2).sum(2)) + radius[:, None] + radius
        np.fill_diagonal(width, np.inf)
        for _ in range(len(balls) - 1):
            i, j = np.unravel_index(width.argmin(), width.shape)
            totals = self.totals[balls[i]] + self.totals[balls[j]]
            middle = totals[1:] / totals[0]
            radius[i] = max(np.sqrt(((centre[k] - middle) ** 2).sum()) + radius[k] for k in (i, j))
            balls[i], centre[i] = self.add((balls[i], balls[j]), None, radius[i], totals), middle
            width[j] = width[:, j] = np.inf
            left = np.isfinite(width[i])
            width[i, left] = width[left, i] = np.sqrt(((centre[left] - middle) ** 2).sum(1)) + radius[left] + radius[i]
        return int(balls[i]) if len(balls) > 1 else int(balls[0])

    def packed(self) -> bytes:
        """One row per ball: range, halves, radius, totals. The root is the last one."""
        return np.column_stack([self.ranges, self.halves, self.radius, self.totals]).tobytes()


def owners(balls: np.ndarray, points: np.ndarray, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ranges of points in tree order with their totals and nearest entry, which together cover all points.

    ``points`` are in tree order. Ties go to the entry with the lower number.
    """
    between = np.sqrt(((entries[:, None] - entries).astype(float) ** 2).sum(2))
    number = np.arange(len(entries))
    ball, listed = np.array([len(balls) - 1]), np.ones((1, len(entries)), bool)
    while len(ball):
        row = balls[ball]
        centre = row[:, 6:] / row[:, 5:6]
        distance = np.where(listed, ((centre[:, None] - entries) ** 2).sum(2), np.inf)
        best = distance.argmin(1)
        least = distance.min(1)[:, None]
        # How much farther than the best entry a point of the ball must at least be, beyond rounding.
        reach = 2 * row[:, 4:5] * between[best]
        beaten = distance - least > reach + 1e-9 * (least + reach + 1)
        beaten |= (between[best] == 0) & (number > best[:, None])
        listed &= ~beaten
        owned, leaf = listed.sum(1) == 1, row[:, 2] < 0
        yield row[owned, :2].astype(np.int64), row[owned, 5:].astype(np.int64), best[owned]

        at = np.flatnonzero(leaf & ~owned)
        if len(at):
            size = row[at, 5].astype(np.int64)
            place = np.repeat(row[at, 0].astype(np.int64) - np.cumsum(size) + size, size) + np.arange(size.sum())
            nearest, error = np.zeros(len(place), np.int64), np.full(len(place), np.iinfo(np.int64).max)
            for entry in np.flatnonzero(listed[at].any(0)):
                some = np.flatnonzero(np.repeat(listed[at, entry], size))
                new = ((points[place[some]] - entries[entry]) ** 2).sum(1)
                nearer = new < error[some]
                nearest[some[nearer]], error[some[nearer]] = entry, new[nearer]
            yield np.column_stack([place, place + 1]), np.insert(points[place], 0, 1, axis=1), nearest

        down = ~owned & ~leaf
        ball, listed = row[down, 2:4].astype(np.int64).ravel(), np.repeat(listed[down], 2, axis=0)


def usable(vectors: DataFrame) -> DataFrame:
    """The rows whose ``embedding`` holds finite numbers only."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return vectors.where(F.coalesce(finite, F.lit(False)))


def as_integers(embeddings: pa.Array, width: int, scale: int) -> np.ndarray:
    numbers = np.floor(embeddings.flatten().to_numpy(zero_copy_only=False).astype(float) * scale).reshape(-1, width)
    if np.abs(numbers).max(initial=0) >= LARGEST:
        raise ValueError(f"vector components must be smaller than {LARGEST // scale}")
    return numbers.astype(np.int64)


def tree_blocks(vectors: DataFrame, width: int, parts: int, scale: int) -> DataFrame:
    """Blocks of ``vec_id, label, embedding`` rows, each with its vectors as integers and a tree per part."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_VECTORS):
                block = batch.slice(first, BLOCK_VECTORS)
                numbers = as_integers(block.column("embedding"), width, scale)
                trees = [Tree(part) for part in np.split(numbers, parts, axis=1)]
                lists = [pa.ListArray.from_arrays([0, block.num_rows], block.column(c)) for c in ("vec_id", "label")]
                packed = [numbers.tobytes(), np.array([t.order for t in trees]).tobytes()]
                columns = [*lists, *(pa.array([p], pa.binary()) for p in packed), pa.array([[t.packed() for t in trees]], pa.list_(pa.binary()))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "vectors", "orders", "trees"])

    kinds = {c: vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    shape = f"vec_id array<{kinds['vec_id']}>, label array<{kinds['label']}>, vectors binary, orders binary, trees array<binary>"
    return vectors.select("vec_id", "label", "embedding").mapInArrow(grow, shape)


def opened(batch: pa.RecordBatch, codebooks: np.ndarray) -> Iterator[tuple[int, np.ndarray, list[tuple]]]:
    """Each block's row, vectors, and order, balls and points in tree order of every part."""
    parts, _, size = codebooks.shape
    for row in range(batch.num_rows):
        numbers = np.frombuffer(batch.column("vectors")[row].as_py(), np.int64).reshape(-1, parts * size)
        orders = np.frombuffer(batch.column("orders")[row].as_py(), np.int64).reshape(parts, -1)
        balls = [np.frombuffer(t, np.float64).reshape(-1, 6 + size) for t in batch.column("trees")[row].as_py()]
        yield row, numbers, [(o, b, x[o]) for o, b, x in zip(orders, balls, np.split(numbers, parts, axis=1))]


def entry_totals(codebooks: np.ndarray):
    """A task that adds up the number and the sum of the parts nearest to each entry."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, size = codebooks.shape
        totals = np.zeros((parts, entries, 1 + size), np.int64)
        for batch in batches:
            for _, _, trees in opened(batch, codebooks):
                for part, (_, balls, points) in enumerate(trees):
                    for _, found, entry in owners(balls, points, codebooks[part]):
                        np.add.at(totals[part], entry, found)
        cells = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(totals.ravel()[cells])], ["cell", "total"])

    return add


def learned_codebooks(blocks: DataFrame, codebooks: np.ndarray, rounds: int) -> np.ndarray:
    """Move every entry to the mean of its parts, rounded down, ``rounds`` times; unused entries stay."""
    parts, entries, size = codebooks.shape
    for _ in range(rounds):
        sums = blocks.mapInArrow(entry_totals(codebooks), "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total"))
        totals = np.zeros(parts * entries * (1 + size), np.int64)
        for row in sums.collect():  # as many rows as the codebooks have numbers, at most
            totals[row["cell"]] = row["total"]
        totals = totals.reshape(parts, entries, 1 + size)
        codebooks = np.where(totals[..., :1] > 0, totals[..., 1:] // np.maximum(totals[..., :1], 1), codebooks)
    return codebooks


def coded(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id, label, code, error`` of every vector; ``code`` has one byte per part."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, numbers, trees in opened(batch, codebooks):
                codes, error = np.zeros((len(numbers), len(trees)), np.uint8), np.zeros(len(numbers), np.int64)
                for part, (order, balls, points) in enumerate(trees):
                    nearest = np.zeros(len(order), np.int64)
                    for ranges, _, entry in owners(balls, points, codebooks[part]):
                        size = ranges[:, 1] - ranges[:, 0]
                        place = np.repeat(ranges[:, 0] - np.cumsum(size) + size, size) + np.arange(size.sum())
                        nearest[place] = np.repeat(entry, size)
                    codes[order, part] = nearest
                    error[order] += ((points - codebooks[part][nearest]) ** 2).sum(1)
                columns = [batch.column(c)[row].values for c in ("vec_id", "label")]
                columns += [pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    kinds = {c: blocks.schema[c].dataType.elementType.simpleString() for c in ("vec_id", "label")}
    return blocks.mapInArrow(assign, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code binary, error long")


def compressed(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> tuple[DataFrame, np.ndarray]:
    """Code every vector of ``vec_id, label, embedding`` rows; returns the codes and the codebooks.

    Components are multiplied by ``scale`` and rounded down. Codebooks start with
    the vectors of the smallest ids and may have 256 entries at most. Left out
    are rows whose vector is null, holds nulls or numbers that are not finite, or
    is not as long as that of the smallest id. Without vectors there are no codes
    and the codebooks are empty. Other columns are ignored.
    """
    kept = usable(vectors)
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").collect()
    width = len(first[0][0]) if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    first = [r[0] for r in first if len(r[0]) == width]
    start = as_integers(pa.array(first, pa.list_(pa.float64())), width, scale).reshape(-1, parts, width // parts)
    blocks = stored(tree_blocks(kept.where(F.size("embedding") == width), width, parts, scale), "vector_trees")
    codebooks = learned_codebooks(blocks, start.transpose(1, 0, 2), rounds)
    return coded(blocks, codebooks), codebooks


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings with their errors, alone and by label, and a digest of the codebooks."""
    codes, codebooks = compressed(read_table(spark, data_dir, "embeddings"))
    codes = stored(codes, "vector_codes")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    labels = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
