"""Compressing vectors to a few bytes: each part of a vector becomes the number of a codebook entry.

The codebooks are fitted by rounds of assigning every part to its nearest entry and moving each
entry to the mean of its parts, in whole numbers, so that every run gives the same codes.

Vectors are kept in shards, each with a metric tree per part. A tree is built from the middle out:
anchors far from each other collect the points around them; their balls are joined upwards, two at
a time, and cut downwards in the same way. A ball caches the sum and the number of its points. In a
round the entries that can't be nearest to any point of a ball are struck from its list, and its
halves inherit what is left. A ball with one entry left is counted by its cached sum, without a look
at its points.

Only the codebooks (entries x components) and their sums pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.tables import read_table
from keyflow.session import stage

# Vectors that share their trees, and points that a ball may hold without being cut again.
SHARD_ROWS = 8192
LEAF_POINTS = 64
# Scaled components beyond this count as this, so that distances fit into 64 bits.
LARGEST = 1 << 26
NODE = np.dtype([("start", "i4"), ("end", "i4"), ("left", "i4"), ("right", "i4"), ("radius", "f8")])


def _anchors(points: np.ndarray, k: int) -> np.ndarray:
    """The anchor that each point belongs to, its nearest one of about ``k``.

    Each new anchor is the point that lies furthest from its own. It only looks at points that can
    be nearer to it: those further from their anchor than half the way between both anchors.
    """
    owner = np.zeros(len(points), np.int64)
    anchors = [points[0]]
    far = np.linalg.norm(points - points[0], axis=1)
    while len(anchors) < k:
        at = int(far.argmax())
        if far[at] == 0:
            break
        new = points[at]
        half = np.linalg.norm(np.array(anchors) - new, axis=1) / 2
        seen = np.flatnonzero(far >= half[owner])
        near = np.linalg.norm(points[seen] - new, axis=1)
        won = near < far[seen]
        owner[seen[won]], far[seen[won]] = len(anchors), near[won]
        anchors.append(new)
    return owner


class BallTree:
    """A binary tree of balls over whole-number points, which it puts into an order of its own.

    ``order`` lists the points so that each ball holds a range of it. ``nodes`` are the balls, the
    whole set last, with ``centres`` and ``sums`` beside them.
    """

    def __init__(self, order: np.ndarray, nodes: np.ndarray, centres: np.ndarray, sums: np.ndarray) -> None:
        self.order, self.nodes, self.centres, self.sums = order, nodes, centres, sums

    @classmethod
    def build(cls, points: np.ndarray) -> BallTree:
        """The tree over ``points`` (one row each, one at least)."""
        floats = points.astype(float)
        order: list[np.ndarray] = []
        nodes: list[tuple] = []
        centres: list[np.ndarray] = []
        sums: list[np.ndarray] = []
        inside: list[np.ndarray] = []
        done = 0

        def add(members: np.ndarray, left: int, right: int, start: int) -> int:
            total = points[members].sum(axis=0)
            centre = total / len(members)
            radius = np.sqrt(((floats[members] - centre) ** 2).sum(axis=1).max())
            nodes.append((start, start + len(members), left, right, radius))
            centres.append(centre)
            sums.append(total)
            inside.append(members)
            return len(nodes) - 1

        def grow(members: np.ndarray) -> int:
            nonlocal done
            owner = _anchors(floats[members], int(np.sqrt(len(members)))) if len(members) > LEAF_POINTS else None
            if owner is None or not owner.any():
                order.append(members)
                done += len(members)
                return add(members, -1, -1, done - len(members))
            return join([members[owner == a] for a in np.unique(owner)])

        def join(groups: list[np.ndarray]) -> int:
            """Pairs the balls whose common ball is smallest, up to one, then lays them out in order."""
            centre = np.array([floats[g].mean(axis=0) for g in groups])
            radius = np.array([np.linalg.norm(floats[g] - c, axis=1).max() for g, c in zip(groups, centre, strict=True)])
            size = np.array([len(g) for g in groups], float)
            made: list = list(range(len(groups)))
            width = np.linalg.norm(centre[:, None] - centre, axis=2) + radius[:, None] + radius
            np.fill_diagonal(width, np.inf)
            for _ in range(len(groups) - 1):
                i, j = sorted(divmod(int(width.argmin()), len(groups)))
                made[i] = (made[i], made[j])
                joint = (size[i] * centre[i] + size[j] * centre[j]) / (size[i] + size[j])
                radius[i] = max(np.linalg.norm(joint - centre[k]) + radius[k] for k in (i, j))
                centre[i], size[i] = joint, size[i] + size[j]
                width[j], width[:, j] = np.inf, np.inf
                held = np.isfinite(width[i])
                width[i, held] = width[held, i] = (np.linalg.norm(centre[held] - joint, axis=1) + radius[held] + radius[i])
            return lay_out(made[0], groups)

        def lay_out(shape, groups: list[np.ndarray]) -> int:
            # Children come before their parents, without recursion into lopsided shapes.
            stack, built = [(shape, False)], []
            while stack:
                part, ready = stack.pop()
                if ready:
                    right, left = built.pop(), built.pop()
                    built.append(add(np.concatenate([inside[left], inside[right]]), left, right, nodes[left][0]))
                elif isinstance(part, tuple):
                    stack += [(part, True), (part[1], False), (part[0], False)]
                else:
                    built.append(grow(groups[part]))
            return built[0]

        grow(np.arange(len(points)))
        return cls(np.concatenate(order), np.array(nodes, NODE), np.array(centres), np.array(sums))

    def assign(self, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest entry of each point (ties to the lower number), and each entry's sum and count of points."""
        codes = np.zeros(len(points), np.int64)
        sums, counts = np.zeros_like(entries), np.zeros(len(entries), np.int64)
        reach = 2 * int(max(np.abs(points).max(), np.abs(entries).max()))
        # Products of whole numbers are exact in floating point, and faster, while they stay below 2**53.
        kind = float if reach * reach * points.shape[1] < 1 << 53 else np.int64
        places, spots = entries.astype(kind), entries.astype(float)
        squares = (places ** 2).sum(axis=1)
        loose = []
        stack = [(len(self.nodes) - 1, np.arange(len(entries)))]
        while stack:
            at, held = stack.pop()
            start, end, left, right, radius = self.nodes[at]
            gap = ((spots[held] - self.centres[at]) ** 2).sum(axis=1)
            best = int(gap.argmin())
            apart = np.sqrt(((spots[held] - spots[held[best]]) ** 2).sum(axis=1))
            # An entry leads nowhere in the ball if the plane half-way to the best one misses the ball.
            held = held[gap - gap[best] <= 2 * radius * apart + 1e-9 * (gap + radius * apart + 1)]
            members = self.order[start:end]
            if len(held) == 1:
                codes[members] = held[0]
                sums[held[0]] += self.sums[at]
                counts[held[0]] += end - start
            elif left < 0:
                gaps = squares[held] - 2 * (points[members].astype(kind) @ places[held].T)
                codes[members] = held[gaps.argmin(axis=1)]
                loose.append(members)
            else:
                stack += [(left, held), (right, held)]
        if loose:
            found = np.concatenate(loose)
            counts += np.bincount(codes[found], minlength=len(entries))
            for i, column in enumerate(points[found].T):
                sums[:, i] += np.bincount(codes[found], column, len(entries)).astype(np.int64)
        return codes, sums, counts

    FIELDS = (("order", "i8"), ("nodes", NODE), ("centres", "f8"), ("sums", "i8"))

    def to_row(self) -> dict[str, bytes]:
        return {name: np.ascontiguousarray(getattr(self, name), kind).tobytes() for name, kind in self.FIELDS}

    @classmethod
    def from_row(cls, row: dict[str, bytes]) -> BallTree:
        order, nodes, centres, sums = (np.frombuffer(row[name], kind) for name, kind in cls.FIELDS)
        return cls(order, nodes, centres.reshape(len(nodes), -1), sums.reshape(len(nodes), -1))


@dataclass
class Shard:
    """Vectors with their ids and labels, and one tree per part."""

    ids: pa.Array
    labels: pa.Array
    points: np.ndarray
    trees: list[BallTree]


TREE = "struct<order: binary, nodes: binary, centres: binary, sums: binary>"


def _parts(points: np.ndarray, parts: int) -> list[np.ndarray]:
    return [np.ascontiguousarray(p) for p in np.array_split(points, parts, axis=1)]


def _shards(vectors: DataFrame, parts: int) -> DataFrame:
    """``vectors`` (id, label, whole-number components) in shards with their trees."""
    binary = pa.binary()
    tree = pa.struct([(name, binary) for name, _ in BallTree.FIELDS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rows_at_once(batches, SHARD_ROWS):
            points = table["point"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
            trees = [BallTree.build(p).to_row() for p in _parts(points, parts)]
            rows = [[table[c].to_pylist()] for c in ("id", "label")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[0], pa.list_(pa.int64())), pa.array(rows[1], pa.list_(table["label"].type)),
                 pa.array([points.astype("<i4").tobytes()], binary), pa.array([trees], pa.list_(tree))],
                names=["ids", "labels", "points", "trees"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select("id", "label", "point").mapInArrow(
        run, f"ids array<long>, labels array<{label}>, points binary, trees array<{TREE}>")


def _rows_at_once(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.Table]:
    """The rows of all batches, ``n`` at a time."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        while rows >= n:
            table = pa.Table.from_batches(held)
            yield table.slice(0, n)
            held, rows = table.slice(n).to_batches(), rows - n
    if rows:
        yield pa.Table.from_batches(held)


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    for batch in batches:
        for i in range(batch.num_rows):
            ids = batch.column("ids")[i].values
            points = np.frombuffer(batch.column("points")[i].as_py(), "<i4").astype(np.int64).reshape(len(ids), -1)
            yield Shard(ids, batch.column("labels")[i].values, points,
                        [BallTree.from_row(t) for t in batch.column("trees")[i].as_py()])


def _improve(shards: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks after one round; an entry without parts stays as it is."""
    widest = max(b.shape[1] for b in books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = [np.zeros_like(b) for b in books], [np.zeros(len(b), np.int64) for b in books]
        for shard in _read_shards(batches):
            for k, (points, tree) in enumerate(zip(_parts(shard.points, len(books)), shard.trees, strict=True)):
                _, more, found = tree.assign(points, books[k])
                sums[k] += more
                counts[k] += found
        for k in range(len(books)):
            used = np.flatnonzero(counts[k])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), k, np.int32)), pa.array(used.astype(np.int32)), pa.array(counts[k][used]),
                 pa.array(sums[k][used].tolist(), pa.list_(pa.int64()))], names=["part", "entry", "n", "sums"])

    found = (shards.select("ids", "labels", "points", "trees").mapInArrow(run, "part int, entry int, n long, sums array<long>")
             .groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.get("sums", F.lit(i))) for i in range(widest)))
                                           .alias("sums")).collect())
    books = [b.copy() for b in books]
    for row in found:
        book = books[row.part]
        book[row.entry] = [s // row.n for s in row.sums[:book.shape[1]]]
    return books


def _encode(shards: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """id, label, code and error of every vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _read_shards(batches):
            codes, error = np.zeros((len(shard.ids), len(books)), np.uint8), np.zeros(len(shard.ids), np.int64)
            for k, (points, tree) in enumerate(zip(_parts(shard.points, len(books)), shard.trees, strict=True)):
                found, _, _ = tree.assign(points, books[k])
                codes[:, k] = found
                error += ((points - books[k][found]) ** 2).sum(axis=1)
            text = codes.tobytes().hex()
            wide = 2 * len(books)
            yield pa.RecordBatch.from_arrays(
                [shard.ids, shard.labels, pa.array([text[i:i + wide] for i in range(0, len(text), wide)]), pa.array(error)],
                names=["id", "label", "code", "error"])

    label = shards.schema["labels"].dataType.elementType.simpleString()
    return shards.select("ids", "labels", "points", "trees").mapInArrow(
        run, f"id long, label {label}, code string, error long")


def compress_vectors(vectors: DataFrame, *, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
                     id_column: str = "vec_id", vector_column: str = "embedding",
                     label_column: str = "label") -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of ``vectors``, and the codebooks they refer to (one array of entries per part).

    A component x counts as floor(``scale`` * x). The codebooks start from the vectors with the
    smallest ids, ``entries`` (256 at most) or as many as there are. Returned columns: id, label,
    code (two hexadecimal digits a part) and error (the squared distance to the coded vector).

    Rows whose vector is null or empty, holds a null, NaN or infinite component, or has another
    length than the vector with the smallest id are left out. Repeated rows and ids are coded one by
    one; a row without id is coded but starts no entry. Scaled components beyond 2**26 count as
    that. Without any vector, both results are empty.
    """
    x = F.col("_x")
    named = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"),
                           F.col(vector_column).cast("array<double>").alias("_x"))
    good = named.where(F.size(x) > 0).where(F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    bound = F.lit(float(LARGEST))
    whole = good.select("id", "label", F.transform(x, lambda v: F.greatest(-bound, F.least(bound, F.floor(v * scale).cast("double")))
                                                   .cast("long")).alias("point"))
    first = [r.point for r in whole.where("id is not null").orderBy("id", "point").limit(entries).collect()]
    length = len(first[0]) if first else 0
    shards = stage(_shards(whole.where(F.size("point") == length), parts), "vector-shards")
    books = _parts(np.array([p for p in first if len(p) == length], np.int64), parts) if first else []
    for _ in range(rounds if books else 0):
        books = _improve(shards, books)
    return _encode(shards, books), books


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components in decimal, by part, entry and position."""
    return hashlib.sha256(",".join(str(v) for b in books for v in b.ravel().tolist()).encode()).hexdigest()


def coded_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte codes of ``embeddings``, their errors, and the errors of all vectors with the same label."""
    codes, books = compress_vectors(read_table(spark, folder, "embeddings"))
    codes = stage(codes, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
            .select(F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")))
