"""The annotation store: constituency trees keyed by exact text.

Parsing itself is outside Spark's scope; trees arrive in a parse log (one row
per attempt).  These operators keep the current store, attach trees to texts,
list the texts that still need a parser run, and can give such texts a
rule-based stand-in tree.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partsmith.functions.text import TOKEN_PATTERN
from partsmith.functions.trees import let, pack_tree, unpack_tree
from partsmith.operators.catalog import new_rows
from partsmith.operators.joins import lookup_join
from partsmith.operators.lookups import unique_lookup

# Buckets of texts in which changes of the parse log are noticed.
TREE_BUCKETS = 1 << 20


def parse_latest(parse_log: DataFrame) -> DataFrame:
    """One row per distinct text with a successful parse: its latest tree.

    Failed attempts (null tree) never replace a tree but count in
    ``n_attempts``; of attempts at the same time, the greatest ``parse_id``
    counts.  The log is read once: one aggregation keeps each text's latest
    attempt whole.  It is combined map-side, so a text parsed very many times
    sends one tree per task through the shuffle.
    """
    has_tree = F.col("tree").isNotNull()
    attempt = F.when(has_tree, F.struct("tree", "parser", "parsed_at"))
    latest = F.max_by(attempt, F.when(has_tree, F.struct("parsed_at", "parse_id")))
    texts = parse_log.groupBy("text").agg(F.count(F.lit(1)).alias("n_attempts"), latest.alias("_latest"))
    return texts.where(F.col("_latest").isNotNull()).select("text", "_latest.tree", "_latest.parser", "_latest.parsed_at", "n_attempts")


def latest_trees(parse_log: DataFrame, read: Callable[[Column], Column]) -> DataFrame:
    """``text, tree`` of ``parse_latest`` with ``read`` of the tree in its place, for steps that need nothing else of the annotation store."""
    trees = parse_log.where(F.col("tree").isNotNull()).select("text", read(F.col("tree")).alias("tree"), "parsed_at", "parse_id")
    return trees.groupBy("text").agg(F.max_by("tree", F.struct("parsed_at", "parse_id")).alias("tree"))


def parse_store_upsert(parse_log: DataFrame, new_attempts: DataFrame) -> DataFrame:
    """The annotation store once ``new_attempts`` are merged into the log.

    An attempt is one ``parse_id``, so merging a batch again changes nothing.  Failed
    attempts stay in the log and count as soon as their text has a tree.
    """
    return parse_latest(parse_log.unionByName(new_rows(parse_log, new_attempts, "parse_id")))


def text_bucket(text: Column) -> Column:
    """The bucket of texts in which ``tree_marks`` keeps a text's trees."""
    return F.pmod(F.xxhash64(text), F.lit(TREE_BUCKETS)).cast("int")


def tree_marks(parse_log: DataFrame) -> DataFrame:
    """``bucket`` of texts with trees in the log, with two sums of hashes that change with any of its trees.

    No text or tree is shuffled, and there are at most ``TREE_BUCKETS`` rows."""
    attempt = F.xxhash64("text", "tree", "parsed_at", "parse_id")
    marks = parse_log.where(F.col("tree").isNotNull()).select(text_bucket(F.col("text")).alias("bucket"), attempt.alias("hash"))
    return marks.groupBy("bucket").agg(F.sum(F.shiftright("hash", 32)).alias("mark"), F.sum(F.col("hash").bitwiseAND(F.lit(0xFFFFFFFF))).alias("mark2"))


def changed_trees(old: DataFrame, new: DataFrame) -> DataFrame:
    """``bucket`` of the texts whose trees may differ between two parse logs, given by their ``tree_marks``."""
    return new.join(old, ["bucket", "mark", "mark2"], "left_anti").select("bucket")


def attach_tree(df: DataFrame, text_col: str, store: DataFrame, out_col: str = "tree", **join_opts) -> DataFrame:
    """Add ``out_col``: the store's tree for ``text_col``, matched exactly.

    The lookup never adds or drops rows, whatever the key skew.
    """
    right = store.select(F.col("text"), pack_tree(F.col("tree")).alias(out_col))
    return lookup_join(df, right, text_col, "text", **join_opts).withColumn(out_col, unpack_tree(F.col(out_col)))


def parse_attach(sentences: DataFrame, store: DataFrame, **join_opts) -> DataFrame:
    """Sentences with their stored tree and a ``has_tree`` flag."""
    out = attach_tree(sentences, "sentence", store, **join_opts)
    return out.withColumn("has_tree", F.col("tree").isNotNull())


def parse_misses(texts: DataFrame, store: DataFrame, parse_log: DataFrame) -> DataFrame:
    """Distinct texts with no stored tree, with their use and failure counts.

    ``texts`` has one column ``text`` with one row per use (sentence or unit).
    """
    uses = texts.where(F.col("text").isNotNull()).groupBy("text").agg(F.count(F.lit(1)).alias("n_uses"))
    missing = uses.join(store.select("text"), "text", "left_anti")
    failed = (
        parse_log.where(F.col("tree").isNull())
        .groupBy("text")
        .agg(F.count(F.lit(1)).alias("failed"))
    )
    return missing.join(failed, "text", "left").select(
        "text", "n_uses", F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed")
    )


# --- rule-based stand-in annotation ---------------------------------------

def _rng(a: Column, b: Column) -> Column:
    """Integers in [a, b) as an array (empty when b <= a)."""
    return F.when(b > a, F.sequence(a, b - 1)).otherwise(F.array().cast("array<int>"))


def _node(up, label, lo, hi) -> Column:
    """A node over the tokens [lo, hi), whose parent comes ``up`` nodes before it; null for a child of the top S."""
    return F.struct(
        (F.lit(up) if up is None else up).cast("int").alias("up"),
        (label if isinstance(label, Column) else F.lit(label)).alias("label"),
        lo.cast("int").alias("lo"),
        hi.cast("int").alias("hi"),
    )


def shallow_tree(tokens: Column) -> Column:
    """A stand-in tree over tagged tokens (array<struct<word, tag>>).

    A boundary is a CC token right after a ',' or ':' token; both, and a last
    token tagged '.', hang directly from the top S.  Other runs of tokens are
    clauses: tokens before the first MD or VB* form an NP, the rest a VP
    (empty phrases left out).  With a boundary each clause is wrapped in its
    own S under the top S.  Nodes come out in preorder with their
    part-of-speech nodes; each is built with the distance to its parent, so
    the work grows with the number of tokens.  Arrays used inside per-element functions are bound
    once per row (``let``).
    """
    empty_nodes = F.array().cast("array<struct<up:int,label:string,lo:int,hi:int>>")

    def build(tags):
        n = F.size(tags)
        idx = _rng(F.lit(0), n)

        def tag_at(i):
            return F.get(tags, i)

        def is_boundary(i):
            return F.coalesce((tag_at(i) == "CC") & (i > 0) & tag_at(i - 1).isin(",", ":"), F.lit(False))

        def is_special(i):
            last_dot = F.coalesce((i == n - 1) & (tag_at(i) == "."), F.lit(False))
            return is_boundary(i) | is_boundary(i + 1) | last_dot

        def phrase(label, lo, hi, up):
            """A phrase with its part-of-speech nodes; nothing if it has no token."""
            tokens = F.transform(_rng(lo, hi), lambda i: _node(i - lo + 1, tag_at(i), i, i + 1))
            return F.when(hi > lo, F.concat(F.array(_node(up, label, lo, hi)), tokens)).otherwise(empty_nodes)

        def clause_nodes(lo, hi, wrapped):
            verb = F.get(F.filter(_rng(lo, hi), lambda i: (tag_at(i) == "MD") | tag_at(i).startswith("VB")), 0)
            np_hi = F.coalesce(verb, hi)
            # After the clause's own S come the NP and its tokens, then the VP.
            before_vp = F.when(np_hi > lo, np_hi - lo + 2).otherwise(1)
            return F.concat(
                phrase("NP", lo, np_hi, F.lit(1) if wrapped else None),
                phrase("VP", np_hi, hi, before_vp if wrapped else None),
            )

        def with_special(special, has_b):
            starts_expr = F.filter(
                idx, lambda i: (i == 0) | F.get(special, i) | F.coalesce(F.get(special, i - 1), F.lit(False))
            )

            def with_starts(starts):
                segs = F.transform(
                    starts,
                    lambda st, j: F.struct(
                        st.alias("lo"),
                        F.coalesce(F.get(starts, j + 1), n).alias("hi"),
                        F.get(special, st).alias("special"),
                    ),
                )

                def seg_nodes(g):
                    lo, hi = g["lo"], g["hi"]
                    return F.when(g["special"], F.array(_node(None, tag_at(lo), lo, lo + 1))).otherwise(
                        F.when(has_b, F.concat(F.array(_node(None, "S", lo, hi)), clause_nodes(lo, hi, True))).otherwise(
                            clause_nodes(lo, hi, False)
                        )
                    )

                flat_expr = F.concat(
                    F.array(_node(None, "ROOT", F.lit(0), n), _node(None, "S", F.lit(0), n)),
                    F.flatten(F.transform(segs, seg_nodes)),
                )
                # ROOT is node 0 and the top S node 1.
                return F.transform(
                    flat_expr,
                    lambda x, p: F.struct(
                        p.alias("id"),
                        F.when(p < 2, p - 1).otherwise(F.coalesce(p - x["up"], F.lit(1))).alias("parent"),
                        x["label"].alias("label"),
                        x["lo"].alias("lo"),
                        x["hi"].alias("hi"),
                    ),
                )

            return let(starts_expr, with_starts)

        return let(
            F.transform(idx, is_special),
            lambda special: let(F.exists(idx, is_boundary), lambda has_b: with_special(special, has_b)),
        )

    nodes = let(tokens["tag"], build)
    return F.struct(tokens.alias("tokens"), nodes.alias("nodes"))


def tag_tokens(texts: DataFrame, tag_lexicon: DataFrame) -> DataFrame:
    """``text, tokens`` for distinct texts, each token tagged from the word-to-tag lexicon.

    Tokens are runs of word characters (any script) or single other non-space
    characters; the tag is looked up by lower-cased word, default 'NN'.
    """
    tags = unique_lookup(tag_lexicon, "word", "tag").select(F.col("word").alias("_lower"), "tag")
    raw = F.regexp_extract_all("text", F.lit(TOKEN_PATTERN), F.lit(0))
    said = texts.select("text", F.posexplode_outer(raw).alias("_pos", "word")).withColumn("_lower", F.lower("word"))
    token = F.struct("_pos", "word", F.coalesce("tag", F.lit("NN")).alias("tag"))
    tagged = said.join(tags, "_lower", "left").groupBy("text").agg(F.collect_list(F.when(F.col("_pos").isNotNull(), token)).alias("tokens"))
    return tagged.select("text", F.transform(F.array_sort("tokens"), lambda t: F.struct(t["word"].alias("word"), t["tag"].alias("tag"))).alias("tokens"))


def shallow_annotate(texts: DataFrame, tag_lexicon: DataFrame) -> DataFrame:
    """Give each distinct text a rule-based stand-in tree (``text, tree``)."""
    distinct = texts.select("text").where(F.col("text").isNotNull()).distinct()
    tagged = tag_tokens(distinct, tag_lexicon)
    return tagged.select("text", shallow_tree(F.col("tokens")).alias("tree"))
