"""Near-duplicate vectors by an inverted multi-index.

The two halves of the vectors get a codebook each; a pair of codewords is a
cell of the product grid, and every vector is stored in one cell. To find its
neighbours a vector visits cells in the order of their distance, the two
distance lists being merged as in a multi-sequence traversal, and stops after
the number of cells that reaches the target recall. That number is measured
beforehand for partners at every similarity from the threshold up. All pairs
met are verified by their cosine in double precision.

Codebooks are fitted on at most ``SAMPLE`` vectors; every vector is indexed.
Equal vectors with one label are compared as one and counted as many. Large
cells are compared in blocks, which send back link counts and a spanning
forest, not pairs.

Vectors are linked only within a label. Without a label, or when NULL, empty,
zero or holding a NULL or non-finite component, they are linked with nothing;
vectors of different lengths are never linked. Ids should be unique.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from eventgate.llm.components import connected_components
from eventgate.llm.staging import staged

SAMPLE = 20_000
TARGET_RECALL = 0.98
CELL_VECTORS = 32  # wanted in each cell of one label
BLOCK_VECTORS = 256
ROUTED_TOGETHER = 1024  # vectors whose distances to all codewords are held at once
RANKED_CELLS = 4 << 20  # cells held at once while they are put in order
_CLUSTERING_STEPS = 12


@F.arrow_udf(BinaryType())
def _packed(vectors: pa.Array) -> pa.Array:
    """The components as 64-bit floats in one binary value, or NULL for a vector without a direction."""
    packed = []
    for vector in vectors:
        values = np.array(vector.values.to_numpy(zero_copy_only=False), np.float64) if vector.is_valid else np.zeros(0)
        scale = np.abs(values).max(initial=0)
        usable = scale > 0 and np.isfinite(values).all()
        packed.append((values / scale / np.linalg.norm(values / scale)).tobytes() if usable else None)
    return pa.array(packed, pa.binary())


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)


class MultiIndex:
    def __init__(self, sample: np.ndarray, codewords: int, threshold: float):
        self.length = sample.shape[1]
        self.half = self.length // 2
        chance = np.random.default_rng(7)
        self.books = []
        for points in (sample[:, : self.half], sample[:, self.half :]):
            centres = points[chance.choice(len(points), min(codewords, len(points)), replace=False)]
            for _ in range(_CLUSTERING_STEPS):
                nearest = np.concatenate([_distances(points[k : k + ROUTED_TOGETHER], centres).argmin(axis=1) for k in range(0, len(points), ROUTED_TOGETHER)])
                sums = np.zeros_like(centres)
                np.add.at(sums, nearest, points)
                sizes = np.bincount(nearest, minlength=len(centres))
                centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
            self.books.append(centres)
        self.width = len(self.books[0])
        self.visited = self._cells_for(sample[:2000], threshold, chance)
        # The k-th codeword of one half and the m-th of the other come after k * m nearer cells.
        first = np.arange(1, self.width + 1)
        reach = np.minimum(self.visited // first, self.width)
        self.pairs = np.repeat(first - 1, reach), np.concatenate([np.arange(count) for count in reach])

    def _cells_for(self, points: np.ndarray, threshold: float, chance: np.random.Generator) -> int:
        """How many cells to visit to meet the target share of partners at or above the threshold."""
        cosine = chance.uniform(threshold, 1, len(points))[:, None]
        aside = chance.normal(size=points.shape)
        aside -= (aside * points).sum(1)[:, None] * points
        aside /= np.maximum(np.linalg.norm(aside, axis=1), 1e-12)[:, None]
        partners = cosine * points + np.sqrt(1 - cosine**2) * aside
        nearer = [self._nearer_cells(point, partner) for point, partner in zip(points, partners, strict=True)]
        return int(np.quantile(nearer, TARGET_RECALL, method="higher")) + 1

    def _halves(self, points: np.ndarray) -> list[np.ndarray]:
        """Distances of the vectors' halves to the codewords of each book."""
        return [_distances(part, book) for part, book in zip((points[:, : self.half], points[:, self.half :]), self.books, strict=True)]

    def _nearer_cells(self, point: np.ndarray, partner: np.ndarray) -> int:
        """How many cells lie nearer to the vector than its partner's, counted without ranking them."""
        first, second = (distances[0] for distances in self._halves(point[None]))
        own = [distances[0].argmin() for distances in self._halves(partner[None])]
        left = first[own[0]] + second[own[1]] - first
        return int(np.searchsorted(np.sort(second), left - 1e-12).sum())

    def visits(self, points: np.ndarray) -> np.ndarray:
        """The nearest cells of each vector, nearest first; the first is its own."""
        together = max(1, RANKED_CELLS // len(self.pairs[0]))
        return np.concatenate([self._ranked(points[k : k + together]) for k in range(0, len(points), together)])

    def _ranked(self, points: np.ndarray) -> np.ndarray:
        first, second = self._halves(points)
        order = first.argsort(axis=1), second.argsort(axis=1)
        first, second = np.take_along_axis(first, order[0], 1), np.take_along_axis(second, order[1], 1)
        sums = first[:, self.pairs[0]] + second[:, self.pairs[1]]
        nearest = sums.argsort(axis=1, kind="stable")[:, : self.visited]
        return np.take_along_axis(order[0], self.pairs[0][nearest], 1) * self.width + np.take_along_axis(order[1], self.pairs[1][nearest], 1)


def _route(index: MultiIndex | None) -> object:
    @F.arrow_udf(ArrayType(IntegerType()))
    def route(vectors: pa.Array) -> pa.Array:
        rows = vectors.to_pylist()
        fits = [k for k, row in enumerate(rows) if index is not None and len(row) == 8 * index.length]
        visits: list[list[int]] = [[-1]] * len(rows)  # other lengths share one cell, where all are compared
        for start in range(0, len(fits), ROUTED_TOGETHER):
            part = fits[start : start + ROUTED_TOGETHER]
            points = np.frombuffer(b"".join([rows[k] for k in part])).reshape(len(part), -1)
            for k, cells in zip(part, index.visits(points).tolist(), strict=True):
                visits[k] = cells
        return pa.array(visits, pa.list_(pa.int32()))

    return route.asNondeterministic()


_LINKED = StructType([StructField("node", LongType()), StructField("links", LongType()), StructField("root", LongType())])


def _compare(threshold: float) -> object:
    def unpack(block: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[int]]]:
        vectors = block.field("vector").to_pylist()
        return (
            block.field("node").to_numpy(), block.field("copies").to_numpy(),
            np.frombuffer(b"".join(vectors)).reshape(len(vectors), -1), block.field("visits").to_pylist(),
        )

    def linked(seekers: pa.Array, stored: pa.Array, cell: int) -> list[dict]:
        seeker, seeker_copies, points, seeker_visits = unpack(seekers)
        node, copies, others, visits = unpack(stored)
        similar = (points @ others.T >= threshold) & (seeker[:, None] != node)
        rows, columns = np.nonzero(similar)
        # A pair that meets in both directions counts where the smaller id seeks.
        once = [seeker[r] < node[c] or seeker_visits[r][0] not in visits[c] for r, c in zip(rows, columns, strict=True)]
        rows, columns = rows[once], columns[once]
        if not len(rows):
            return []
        names, at = np.unique(np.concatenate([seeker[rows], node[columns]]), return_inverse=True)
        left, right = at[: len(rows)], at[len(rows) :]
        links = np.bincount(left, copies[columns], len(names)) + np.bincount(right, seeker_copies[rows], len(names))
        root = np.arange(len(names))
        while True:
            lowest = np.minimum(root[left], root[right])
            before = root.copy()
            np.minimum.at(root, left, lowest)
            np.minimum.at(root, right, lowest)
            if (root == before).all():
                break
        return [{"node": int(n), "links": int(k), "root": int(names[r])} for n, k, r in zip(names, links, root, strict=True)]

    @F.arrow_udf(ArrayType(_LINKED))
    def compare(seekers: pa.Array, stored: pa.Array, cells: pa.Array) -> pa.Array:
        found = [linked(a.values, b.values, c.as_py()) for a, b, c in zip(seekers, stored, cells, strict=True)]
        return pa.array(found, pa.list_(pa.struct([("node", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])))

    return compare.asNondeterministic()


def _blocks(rows: DataFrame, name: str) -> DataFrame:
    """Rows of one label, vector length and cell gathered in blocks of about ``BLOCK_VECTORS``."""
    place = ["label", "length", "cell"]
    sizes = staged(rows.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks")), "sizes")
    numbered = rows.join(sizes, place).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    return numbered.groupBy(*place, "block").agg(F.collect_list(F.struct("node", "copies", "vector", "visits")).alias(name)).drop("block")


def near_vectors(
    table: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label", threshold: float = 0.93
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every vector.

    ``n_links`` counts the other vectors whose cosine reaches the threshold; a
    component is named by its smallest id, the vector that is kept.
    """
    rows = staged(
        table.select(
            F.col(f"`{vec_id}`").cast("long").alias("vec_id"), F.col(f"`{label}`").alias("label"), _packed.asNondeterministic()(F.col(f"`{embedding}`")).alias("vector")
        ),
        "vectors",
    )
    usable = rows.filter("label IS NOT NULL AND vector IS NOT NULL")
    classes = staged(usable.groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "classes")

    sample = [bytes(row.vector) for row in classes.select("vector", "node").orderBy(F.xxhash64("node")).limit(SAMPLE).collect()]
    lengths = [len(vector) for vector in sample]
    common = max(set(lengths), key=lengths.count, default=0)
    points = np.frombuffer(b"".join([vector for vector in sample if len(vector) == common])).reshape(-1, common // 8) if common else None
    index = None
    if common > 8:
        largest = classes.groupBy("label").count().agg(F.max("count")).first()[0]
        index = MultiIndex(points, int(np.clip(np.sqrt(largest / CELL_VECTORS), 1, 1024)), threshold)

    routed = staged(classes.withColumn("length", F.length("vector")).withColumn("visits", _route(index)("vector")), "routed")
    stored = _blocks(routed.withColumn("cell", F.col("visits")[0]), "stored")
    seekers = _blocks(routed.withColumn("cell", F.explode("visits")), "seekers")
    met = seekers.join(stored, ["label", "length", "cell"])
    links = staged(met.select(F.explode(_compare(threshold)("seekers", "stored", "cell")).alias("x")).select("x.*"), "links")

    components = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    named = classes.join(counts, "node", "left").join(components, "node", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    found = usable.join(staged(named, "named"), ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.filter("label IS NULL OR vector IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
