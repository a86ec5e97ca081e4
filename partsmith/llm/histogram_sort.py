"""Deal a table into shards of nearly equal bytes by histogram sort.

Rows get a sort key, a hash of their id, so a shard is a random part of the table in
a fixed order.  The borders between shards are found by counting, without sorting:
each round counts the exact bytes between candidate borders, in all partitions at
once, and then only the intervals that hold a border are divided further.  Once every
border is near enough to its target, each row's shard is known and rows move once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partsmith.session import checkpoint_dir

#: Bits of the sort key that a round of counting divides intervals by; keys have 60 bits.
ROUND_BITS, KEY_BITS = 12, 60
#: How far a border may be from its target, as a part of a shard's bytes.
TOLERANCE = 0.0005
#: Bytes that a row takes besides its text.
ROW_BYTES = 8


def sort_key(id_col: str) -> Column:
    """A hash of the id with ``KEY_BITS`` bits."""
    return F.shiftrightunsigned(F.xxhash64(id_col), 64 - KEY_BITS)


def find_splitters(sized: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """The first key of each shard but shard 0, from the columns ``key`` and ``size``.

    The driver gets at most 2^ROUND_BITS counts for each border and round, whatever the table's size.
    """
    total = sized.agg(F.sum("size")).first()[0] or 0
    targets = [total * (i + 1) / shards for i in range(shards - 1)]
    # Of each border: the interval that holds it, as its key's upper bits, and the bytes before that.
    holds: dict[int, tuple[int, float]] = {i: (0, 0) for i in range(len(targets))}
    splitters = [0] * len(targets)
    shift = KEY_BITS
    while holds:
        wide, shift = shift, shift - ROUND_BITS
        at = F.shiftright("key", shift)
        inside = F.shiftright("key", wide).isin(sorted({start for start, _ in holds.values()}))
        counts = sized.where(inside).groupBy(at.alias("at")).agg(F.sum("size").alias("size")).orderBy("at").collect()
        for i, (start, before) in list(holds.items()):
            own = [row for row in counts if row["at"] >> (wide - shift) == start]
            for row in own:
                if before + row["size"] >= targets[i]:
                    break
                before += row["size"]
            else:
                splitters[i] = start + 1 << wide
                del holds[i]
                continue
            after = before + row["size"]
            near = min(targets[i] - before, after - targets[i])
            if near <= tolerance * total / shards or shift == 0:
                splitters[i] = row["at"] + (after - targets[i] < targets[i] - before) << shift
                del holds[i]
            else:
                holds[i] = row["at"], before
    return splitters


def shard_by_bytes(df: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``df`` with size, shard (from 0) and slot (from 0 without gaps in each shard).

    A row's size is that of its text in UTF-8 (null: none) plus ``ROW_BYTES``.  Shards
    differ by a small part of their bytes, or by one row where rows are larger than
    that.  Rows that have the same id go to the same shard.  Columns with one of the names
    are replaced; an empty table gives an empty result.

    Slots are counted within pieces of a shard, after the pieces before, so no task
    sorts a whole shard.
    """
    checkpoint_dir(df.sparkSession)
    own = [name for name in df.columns if name not in ("size", "shard", "slot")]
    sized = df.select(*own, (F.coalesce(F.octet_length(text_col), F.lit(0)) + F.lit(ROW_BYTES)).cast("bigint").alias("size"), sort_key(id_col).alias("__key"))
    keys = sized.select(F.col("__key").alias("key"), "size").checkpoint()
    splitters = find_splitters(keys, shards)

    shard = lambda key: sum((F.when(key >= first, 1).otherwise(0) for first in splitters), F.lit(0)).cast("int")
    piece = lambda key: F.shiftright(key, KEY_BITS - ROUND_BITS)
    # One row for each piece: 2^ROUND_BITS and one more for each border.
    pieces = keys.groupBy(shard(F.col("key")).alias("shard"), piece(F.col("key")).alias("__piece")).count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1))
    offsets = pieces.select("shard", "__piece", F.coalesce(before, F.lit(0)).alias("__before"))
    placed = sized.withColumns({"shard": shard(F.col("__key")), "__piece": piece(F.col("__key"))})
    in_piece = F.row_number().over(Window.partitionBy("shard", "__piece").orderBy("__key", id_col))
    numbered = placed.withColumn("__in_piece", in_piece).join(F.broadcast(offsets), ["shard", "__piece"])
    return numbered.select(*own, "size", "shard", (F.col("__before") + F.col("__in_piece") - 1).cast("bigint").alias("slot"))
