"""Lookup joins that survive skewed probe keys.

The probe side of a text lookup can be dominated by a few keys (a placeholder
sentence such as ``None.`` may carry a large share of all rows).  A plain
shuffle join would send all of them to one task.  So ``lookup_join`` looks up
the hot keys apart: a first, cheap count over hashes of the probe key finds the keys
with at least ``hot_threshold`` rows and a thousandth of all rows (so at most
a thousand keys are fetched to the driver).  Their lookup rows (one per
key, since the lookup side is unique) are broadcast.  So rows with a hot key, or
without a key, stay in the tasks that read them and are never shuffled.  All others join as usual;
adaptive execution (``spark.sql.adaptive.skewJoin.enabled``) splits whatever skew
remains.  The lookup side is joined by its own key alone, so a table that was just
grouped by that key isn't shuffled again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Probe rows per key from which a key is treated as hot.
HOT_KEY_ROWS = 100_000
# Share of all rows from which a key is treated as hot; also bounds their number.
HOT_KEY_SHARE = 0.001


def hot_keys(df: DataFrame, key: str, hot_threshold: int = HOT_KEY_ROWS) -> list:
    """Values of ``key`` with at least ``hot_threshold`` rows and ``HOT_KEY_SHARE`` of all rows.

    Hashes are counted first, so texts aren't shuffled; only the hot keys reach the driver.
    """
    least = max(hot_threshold, df.count() * HOT_KEY_SHARE)
    hashes = df.where(F.col(key).isNotNull()).groupBy(F.xxhash64(key).alias("hash")).count()
    often = [r["hash"] for r in hashes.where(F.col("count") >= least).collect()]
    if not often:
        return []
    counts = df.where(F.xxhash64(key).isin(*often)).groupBy(key).count()
    return [r[key] for r in counts.where(F.col("count") >= least).collect()]


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    hot_threshold: int = HOT_KEY_ROWS,
    salts: int | None = None,
    hot: list | None = None,
) -> DataFrame:
    """Left join ``left`` to ``right``, which must be unique on ``right_key``.

    Every left row appears exactly once; right columns are null on a miss or
    a null key.  The right key column is not kept.  ``hot`` is a precomputed
    list of hot keys (``hot_keys``); when omitted it is computed here.
    ``left`` is read once for the rows that are looked up by broadcast and once for the others, so
    it is best a saved table.  With ``salts``, the former are dealt to so many tasks, for a
    table that lies in few partitions.
    """
    rk = "__lookup_key"
    found = [c for c in right.columns if c != right_key]
    r = right.withColumnRenamed(right_key, rk)
    lk = F.col(left_key)
    if hot is None:
        hot = hot_keys(left, left_key, hot_threshold)
    apart = lk.isNull() | lk.isin(*hot)
    others = left.where(lk.isNotNull())
    if hot:
        # A join and not a filter, which Spark would repeat on one of several reads of the lookup side, so that each is shuffled.
        keys = left.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, hot))).alias(rk))
        others = others.join(F.broadcast(keys), lk == F.col(rk), "left_anti")
    met = others.join(r, lk == F.col(rk), "left").select(*left.columns, *found)
    rest = left.where(apart).repartition(salts) if salts else left.where(apart)
    if not hot:
        # Only rows without a key are left, so the lookup side isn't read again.
        return met.unionByName(rest.select("*", *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in found]))
    frequent = r.where(F.col(rk).isin(*hot))
    return met.unionByName(rest.join(F.broadcast(frequent), lk == F.col(rk), "left").select(*left.columns, *found))
