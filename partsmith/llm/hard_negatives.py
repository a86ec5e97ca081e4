"""Find the rows of other labels that an anchor vector scores nearly as high as its positives, exactly.

Comparing every anchor with every row in full is avoided by segment summaries.  Each
vector is cut into segments, and the mean and the deviation of each are stored.  For
two vectors, the products of the means give the middle of an interval that holds their
inner product, and the products of the deviations its width.  Rows whose interval
can't reach an anchor's best are dropped; the rest is compared by shorter segments,
and what is left at the end by exact scores.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partsmith.session import checkpoint_dir

#: Rows in a shard, and anchors in a block.
SHARD_ROWS, BLOCK_ANCHORS = 4096, 128
#: Segments at the first level, and how many each is cut into at the next.
FIRST_SEGMENTS, FINER = 4, 4
#: Bounds are widened by this part of the two vectors' lengths, more than rounding can make up.
SLACK = 1e-9


class Vectors:
    """Vectors with the means and deviations of their segments, level by level."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, weights: np.ndarray):
        self.ids, self.labels, self.weights = ids, labels, weights
        values, size = weights.astype(np.float64), weights.shape[1]
        self.lengths = np.sqrt((values**2).sum(axis=1))
        self.largest = float(np.abs(values).max(initial=0))
        self.levels, segments = [], FIRST_SEGMENTS
        while segments * 2 <= size:
            starts = np.linspace(0, size, segments, endpoint=False).astype(int)
            counts = np.diff([*starts, size])
            means = np.add.reduceat(values, starts, axis=1) / counts
            rest = values - np.repeat(means, counts, axis=1)
            # Both are scaled by the segment's length, so that their products add up to scores.
            self.levels.append((means * np.sqrt(counts), np.sqrt(np.add.reduceat(rest**2, starts, axis=1))))
            segments *= FINER

    def survivors(self, anchor: Vectors, row: int, rows: np.ndarray, wanted: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Those of the ``rows`` that are ``wanted`` by the bounds of their scores at every level, and their exact scores."""
        for (means, deviations), (own_means, own_deviations) in zip(self.levels, anchor.levels):
            middle = means[rows] @ own_means[row]
            width = deviations[rows] @ own_deviations[row] + SLACK * self.lengths[rows] * anchor.lengths[row]
            rows = rows[wanted(middle - width, middle + width)]
        # Floating point is exact for products like these, and faster.
        kind = np.float64 if self.largest * anchor.largest * self.weights.shape[1] < 2**53 else np.int64
        return rows, (self.weights[rows].astype(kind) @ anchor.weights[row].astype(kind)).astype(np.int64)

    def first(self, rows: np.ndarray, scores: np.ndarray, k: int) -> Iterator[tuple[int, int]]:
        """Ids and scores of the ``k`` highest; ties go to the smaller id."""
        top = np.lexsort((self.ids[rows], -scores))[:k]
        return zip(self.ids[rows[top]].tolist(), scores[top].tolist())


def at_least_best(lower: np.ndarray, upper: np.ndarray, sure: np.ndarray, k: int) -> np.ndarray:
    """Which rows may be among the ``k`` best, when those that are ``sure`` to count have at least their lower bounds."""
    known = lower[sure]
    return upper >= np.partition(known, -k)[-k] if len(known) >= k else np.ones(len(lower), bool)


def pack(vectors: DataFrame, size: int, terms: int, extra: str = "") -> DataFrame:
    """Rows (``id``, ``label``, ``weights``) as ``Vectors`` of about ``size`` rows, in one binary column.

    With ``extra``, each element also holds the values of that column as a list.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).to_pydict() if (batches := list(batches)) else {"id": []}
        if rows["id"]:
            weights = np.zeros((len(rows["id"]), terms), np.int64)
            for row, values in zip(weights, rows["weights"]):
                row[: len(values)] = values
            packed = Vectors(np.array(rows["id"]), np.array(rows["label"]), weights), rows.get(extra)
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(packed)], pa.binary())], names=["packed"])

    return vectors.repartition(max(1, -(-vectors.count() // size))).mapInArrow(run, "packed binary").checkpoint()


def compare(shards: DataFrame, blocks: DataFrame, find: Callable[..., Iterator[tuple]], schema: str) -> DataFrame:
    """What ``find(shard, block, row, extra)`` gives for every shard and every row of every block of anchors."""
    names = [part.split(" ")[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            last = shard = None
            for packed, anchors in zip(*batch.columns):
                if last is None or packed != last:
                    last, shard = packed, pickle.loads(packed.as_py())[0]
                block, extra = pickle.loads(anchors.as_py())
                found = [x for row in range(len(block.ids)) for x in find(shard, block, row, extra and extra[row])]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], names=names)

    # The anchors go to all shards in blocks, so neither side need fit anywhere as a whole.
    return shards.crossJoin(blocks.withColumnRenamed("packed", "anchors")).mapInArrow(run, schema)


def first_rows(df: DataFrame, keys: list[str], score: str, row_id: str, k: int) -> DataFrame:
    """``df`` with ``rank`` (from 1), only the ``k`` highest scores of each key; ties go to the smaller id."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), row_id))
    return df.withColumn("rank", place).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    ``vectors`` and ``anchors`` have the columns ``id``, ``label`` and ``weights`` (array of
    whole numbers, whose products must add up to less than 2^63).  An anchor's positives
    are the ``positives`` rows of its label with the highest inner products.  For each
    of them, the first ``negatives`` rows of other labels follow whose score is from ``low`` to
    ``high`` percent of the positive's.  Ties go to the smaller id.

    Rows with a null id, label or vector take no part; rows with the anchor's own id aren't its
    positives or negatives; terms that a vector lacks weigh 0.  Anchors and positives that are repeated count
    once, other repeated rows as often as they occur.  A positive without such rows,
    and an anchor without positives, have no row; an empty table gives an empty result.
    """
    checkpoint_dir(vectors.sparkSession)
    own = ["id", "label", "weights"]
    vectors, anchors = (df.select(own).dropna() for df in (vectors, anchors))
    anchors = anchors.groupBy("id").agg(F.min(F.struct("label", "weights")).alias("x")).select("id", "x.*")
    terms = vectors.agg(F.max(F.size("weights"))).first()[0] or 0
    terms = max(terms, anchors.agg(F.max(F.size("weights"))).first()[0] or 0)
    shards = pack(vectors, SHARD_ROWS, terms)

    def find_positives(shard: Vectors, block: Vectors, row: int, extra: None) -> Iterator[tuple]:
        anchor = block.ids[row].item()
        rows = np.flatnonzero((shard.labels == block.labels[row]) & (shard.ids != anchor))
        wanted = lambda lower, upper: at_least_best(lower, upper, np.ones(len(lower), bool), positives)
        return ((anchor, *best) for best in shard.first(*shard.survivors(block, row, rows, wanted), positives))

    found = compare(shards, pack(anchors, BLOCK_ANCHORS, terms), find_positives, "anchor_id bigint, positive_id bigint, positive_score bigint")
    best = first_rows(found, ["anchor_id"], "positive_score", "positive_id", positives)
    targets = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set(F.struct("positive_id", "positive_score")).alias("targets"))

    def find_negatives(shard: Vectors, block: Vectors, row: int, targets: list[dict]) -> Iterator[tuple]:
        anchor = block.ids[row].item()
        # Whole numbers from low to high percent; there are none if the positive's score is negative.
        ranges = [(t["positive_id"], t["positive_score"], -(-low * t["positive_score"] // 100), high * t["positive_score"] // 100) for t in targets]

        def wanted(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
            keep = np.zeros(len(lower), bool)
            for _, _, least, most in ranges:
                sure = (lower >= least) & (upper <= most)
                keep |= (upper >= least) & (lower <= most) & at_least_best(lower, upper, sure, negatives)
            return keep

        rows = np.flatnonzero((shard.labels != block.labels[row]) & (shard.ids != anchor))
        rows, scores = shard.survivors(block, row, rows, wanted)
        for positive, score, least, most in ranges:
            inside = (scores >= least) & (scores <= most)
            for negative in shard.first(rows[inside], scores[inside], negatives):
                yield anchor, positive, score, *negative

    blocks = pack(anchors.join(targets, "id").checkpoint(), BLOCK_ANCHORS, terms, "targets")
    schema = "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"
    mined = first_rows(compare(shards, blocks, find_negatives, schema), ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return mined.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
