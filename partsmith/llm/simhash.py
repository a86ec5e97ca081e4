"""Link near-duplicate texts whose SimHash fingerprints differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partsmith.llm.batches import add_columns
from partsmith.llm.components import connected_components
from partsmith.operators.joins import lookup_join
from partsmith.session import checkpoint_dir

#: Hash seed of the shingles.
SEED = 42
#: Upper-case ASCII letters become lower-case.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str, shingle_words: int) -> int:
    """The 64-bit SimHash of ``text``: a bit is 1 if it is set in over half of the shingles' hashes."""
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[shingle_words - 1 :] if len(words) > shingle_words else ends[-1:]
    first = np.concatenate(([0], ends[: len(last) - 1] + 1))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first.tolist(), last.tolist())], np.uint64)
    counts = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def add_fingerprints(df: DataFrame, shingle_words: int, text_col: str = "text") -> DataFrame:
    """``df`` with ``fingerprint``, a long that holds the 64 bits; a null or empty text has 0."""
    signed = lambda text: int(np.uint64(fingerprint(text or "", shingle_words)).view(np.int64))
    return add_columns(df, [text_col], "fingerprint bigint", lambda: lambda texts: ([signed(t) for t in texts],))


def ball(width: int, radius: int) -> list[int]:
    """All signed 64-bit masks with at most ``radius`` of the lowest ``width`` bits set."""
    masks = [sum(1 << bit for bit in bits) for n in range(radius + 1) for bits in combinations(range(width), n)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def half_variants(prints: DataFrame, distance: int) -> DataFrame:
    """``variant`` and ``fingerprint``: each half of a fingerprint with every change of half of half the distance.

    Of two fingerprints within ``distance`` bits, one half differs in at most half of
    them, so the two have a variant of that half in common.
    """
    low = F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("fingerprint", 32)
    masks = F.array(*map(F.lit, ball(32, (distance // 2 + 1) // 2)))
    # Lower halves get odd numbers and upper halves even ones, so the two never meet.
    own = lambda half, side: F.transform(masks, lambda m: F.shiftleft(half.bitwiseXOR(m), 1) + side)
    return prints.select(F.explode(F.concat(own(low, 1), own(high, 0))).alias("variant"), "fingerprint")


def spanning_links(pairs: np.ndarray) -> list[tuple[int, int]]:
    """Those of the pairs (two rows) that join what the pairs before them don't."""
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while (y := above.setdefault(x, x)) != x:
            above[x] = x = above[y]
        return x

    links = []
    for a, b in pairs.T.tolist():
        if (x := top(a)) != (y := top(b)):
            above[x] = y
            links.append((a, b))
    return links


def compare_neighbours(variants: DataFrame, distance: int, nearest: int) -> DataFrame:
    """Verified links (``a``, ``b``) between fingerprints that share a variant, and those in crowds.

    Each fingerprint is compared with the ``nearest`` ones before it that have the same
    variant.  Of the links found in a batch, only those that join something new are
    returned.  Where more than ``nearest`` share a variant, the comparison isn't complete:
    all of these fingerprints are returned as links to themselves.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            seen = len(keys)
            keys = np.concatenate((keys, batch.column(0).to_numpy()))
            prints = np.concatenate((prints, batch.column(1).to_numpy()))
            pairs, crowd, at = [], prints[:0], np.arange(seen, len(keys))
            for lag in range(1, nearest + 1):
                at = at[at >= lag]
                at = at[keys[at] == keys[at - lag]]
                if not len(at):
                    break
                near = at[np.bitwise_count((prints[at] ^ prints[at - lag]).view(np.uint64)) <= distance]
                pairs.append(np.stack((prints[near], prints[near - lag])))
            else:  # what is left has ``nearest`` fingerprints before it, and all of them are a crowd
                edges = np.bincount(at - nearest, minlength=len(keys) + 1) - np.bincount(at + 1, minlength=len(keys) + 1)
                crowd = np.unique(prints[np.flatnonzero(np.cumsum(edges) > 0)])
            links = spanning_links(np.unique(np.concatenate(pairs, axis=1), axis=1)) if pairs else []
            a, b = np.concatenate((np.array(links, np.int64).reshape(-1, 2), np.stack((crowd, crowd), axis=1))).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
            keys, prints = keys[-nearest:], prints[-nearest:]

    ordered = variants.repartition("variant").sortWithinPartitions("variant", "fingerprint")
    return ordered.mapInArrow(run, "a bigint, b bigint").distinct()


def link_fingerprints(prints: DataFrame, distance: int, nearest: int = 1024) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct fingerprints within ``distance`` bits of each other, directly or by steps of such links.

    Comparing all pairs would take too long in crowds, where more than ``nearest``
    fingerprints share a variant of a half.  So the fingerprints in crowds emit whole
    variants, with every change of half the distance.  All that share one are within the distance of each other, and a
    chain through them is enough.
    """
    found = compare_neighbours(half_variants(prints, distance), distance, nearest).checkpoint()
    whole = F.transform(F.array(*map(F.lit, ball(64, distance // 2))), lambda m: F.col("fingerprint").bitwiseXOR(m))
    crowds = found.where("a = b").select(F.col("a").alias("fingerprint")).distinct()
    same = Window.partitionBy("variant").orderBy("fingerprint")
    chains = (
        crowds.repartition("fingerprint")
        .select(F.explode(whole).alias("variant"), "fingerprint")
        .select(F.col("fingerprint").alias("a"), F.lag("fingerprint").over(same).alias("b"))
        .where("b is not null")
    )
    return found.where("a != b").unionByName(chains.distinct())


def group_near_duplicates(df: DataFrame, shingle_words: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``fingerprint`` and ``component_id`` for each row.

    The component is named by the smallest ``id_col`` among all rows that can be
    reached by links between fingerprints that differ in at most ``distance`` bits,
    which must be even.  Null and empty texts have fingerprint 0 and are linked like others;
    repeated rows stay; other columns are not read; an empty table gives an empty result.

    The ball of half the distance around a 64-bit fingerprint has 2,081 variants at
    distance 4.  To shuffle fewer, the balls are first taken around both halves (66
    variants), and whole balls only around fingerprints in crowds.
    """
    checkpoint_dir(df.sparkSession)
    prints = add_fingerprints(df.select(id_col, text_col), shingle_words, text_col).select(id_col, "fingerprint").checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first"))
    groups = connected_components(link_fingerprints(distinct.select("fingerprint"), distance))
    known = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")).checkpoint()
    names = known.groupBy("component").agg(F.min("first").alias("component_id"))
    # A component can hold much of the table, and so can a fingerprint: both joins spread such keys over tasks.
    named = lookup_join(known, names, "component", "component").select("fingerprint", "component_id")
    return lookup_join(prints, named, "fingerprint", "fingerprint").select(id_col, "fingerprint", "component_id")
