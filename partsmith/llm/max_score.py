"""Find each query vector's highest inner products among all vectors, exactly, by MaxScore.

A vector's components are the weights of its terms.  Candidates are packed into
shards, and each shard keeps a posting list for every term, with the strongest
weights at its ends.  For a query, the most that a term can add is known from these
ends.  The terms that can add least are non-essential as long as all of them together
can't reach the query's k-th best score so far.  The essential terms' postings are
added up for all candidates; the others are probed term by term, and only for
candidates that can still compete.  The shards' best are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partsmith.session import checkpoint_dir

#: Vectors in a shard of candidates and in a block of queries.
SHARD_VECTORS, BLOCK_VECTORS = 4096, 1024
#: Blocks of queries that a task runs against its shard, whose posting lists are built once for them.
TASK_BLOCKS = 4
#: Non-essential terms that are probed before candidates are dropped again.
PROBES = 8


def pack(vectors: DataFrame, size: int, name: str, together: int = 1) -> DataFrame:
    """Rows (``id``, ``weights``) packed to tables of about ``size`` rows, in one binary column ``name``; ``together`` of them share a partition."""
    parts = max(1, -(-vectors.count() // size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows is not None and rows.num_rows:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema) as writer:
                writer.write_table(rows)
            yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=[name])

    return vectors.repartition(parts).mapInArrow(run, f"{name} binary").checkpoint().coalesce(-(-parts // together))


def unpack(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ids and weights (row, term) of a packed table; shorter vectors end in zeros."""
    rows = pa.ipc.open_stream(data).read_all().combine_chunks()
    lists = rows.column("weights").combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    weights = np.zeros((len(sizes), max(sizes, default=0)), np.int64)
    weights[np.arange(weights.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return rows.column("id").to_numpy(), weights


class Shard:
    """Posting lists of some vectors."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.postings = ids[by_id], np.ascontiguousarray(weights[by_id].T)
        ends = np.argsort(self.postings, axis=1, kind="stable")
        self.weakest, self.strongest = ends[:, :PROBES], ends[:, -PROBES:]
        self.least, self.most = self.postings.min(axis=1), self.postings.max(axis=1)

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the k best candidates for a query, without itself; ties go to the smaller id."""
        bounds = np.maximum(query * self.most, query * self.least)
        terms = np.argsort(-bounds, kind="stable")
        rest = np.cumsum(bounds[terms][::-1])[::-1]  # what each term and those after it can add
        # The ends of the strongest lists give a first score to beat.
        heads = np.unique(np.where(query[terms[:PROBES], None] > 0, self.strongest[terms[:PROBES]], self.weakest[terms[:PROBES]]))
        heads = heads[self.ids[heads] != query_id]
        scores = np.sort(query @ self.postings[:, heads])
        beat = scores[-k] if len(scores) >= k else np.iinfo(np.int64).min
        essential = int((rest >= beat).sum())
        scores = query[terms[:essential]] @ self.postings[terms[:essential]]
        rows = np.flatnonzero(self.ids != query_id)
        scores = scores[rows]
        for at in range(essential, len(terms) + PROBES, PROBES):
            live = scores + (rest[at] if at < len(terms) else 0) >= beat
            rows, scores = rows[live], scores[live]
            if at < len(terms):
                some = terms[at : at + PROBES]
                scores = scores + query[some] @ self.postings[np.ix_(some, rows)]
        top = np.lexsort((self.ids[rows], -scores))[:k]
        return rows[top], scores[top]


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """query_id, rank (from 1), id and score of the ``k`` highest inner products for each query.

    Both tables have the columns ``id`` and ``weights`` (array of whole numbers, whose
    products must add up to less than 2^63).  A candidate with the query's own id is
    left out; ties go to the smaller id; a query without candidates has no row.  Terms
    that a vector lacks weigh 0.  Ids should be distinct.
    """
    checkpoint_dir(vectors.sparkSession)
    # The queries go to all shards in blocks, so neither side need fit anywhere as a whole.
    pairs = pack(vectors, SHARD_VECTORS, "shard").crossJoin(pack(queries, BLOCK_VECTORS, "block", TASK_BLOCKS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            last, shard, lists = None, None, None
            for packed, block in zip(*batch.columns):
                if last is None or packed != last:
                    last, shard, lists = packed, unpack(packed.as_py()), None
                ids, weights = unpack(block.as_py())
                terms = max(weights.shape[1], shard[1].shape[1])
                wide = lambda x: np.pad(x, ((0, 0), (0, terms - x.shape[1])))
                weights, candidates = wide(weights), wide(shard[1])
                # Floating point is exact for such products, and faster.
                exact = float(np.abs(weights).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * terms < 2**53
                kind = np.float64 if exact else np.int64
                if lists is None or lists.postings.dtype != kind or len(lists.postings) != terms:
                    lists = Shard(shard[0], candidates.astype(kind))
                for query_id, query in zip(ids.tolist(), weights.astype(kind)):
                    rows, scores = lists.best(query_id, query, k)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), query_id)), pa.array(lists.ids[rows]), pa.array(scores.astype(np.int64))], names=["query_id", "id", "score"])

    best = pairs.mapInArrow(run, "query_id bigint, id bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def whole_weights(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """``id`` and ``weights``: components times ``scale``, rounded down; vectors that are null or hold a null or non-finite component are left out."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    weights = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(F.col(vector_col).isNotNull() & finite).select(F.col(id_col).alias("id"), weights.alias("weights"))
