"""Expressions over flat constituency trees.

A tree is ``struct<tokens: array<struct<word, tag>>, nodes: array<struct<id,
parent, label, lo, hi>>>`` with nodes in preorder.  Spark has no recursive
type, so walks are folds (``aggregate``) over the node array; they stay in the
JVM and need no Python.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from partsmith.schemas import CONTENT_TAG_PATTERN, SUBJECT_PATH_LABELS

# The fields of a tree's tokens and nodes.
TREE_FIELDS = {"tokens": ["word", "tag"], "nodes": ["id", "parent", "label", "lo", "hi"]}
TREE_NUMBERS = {"id", "parent", "lo", "hi"}


def _in(c: Column, values: list[str]) -> Column:
    return c.isin(*values)


def let(value: Column, body) -> Column:
    """``body(v)`` with ``v`` = ``value`` computed once per row.

    An expression referenced inside a lambda is evaluated again for every
    element; passing it through a one-element ``transform`` binds it once.
    """
    return F.get(F.transform(F.array(value), body), 0)


def words(tree: Column) -> Column:
    """All token words of a tree, in order."""
    return tree["tokens"]["word"]


def span_words(ws: Column, lo: Column, hi: Column) -> Column:
    """The words in the token span [lo, hi)."""
    return F.slice(ws, lo + 1, F.greatest(hi - lo, F.lit(0)))


def top_node(tree: Column) -> Column:
    """The node with id 1 (the only child of ROOT), or null."""
    return F.get(F.filter(tree["nodes"], lambda n: n["id"] == 1), 0)


def top_label(tree: Column) -> Column:
    """Label of the top node; null without a tree or node 1."""
    return top_node(tree)["label"]


def direct_cc_count(tree: Column) -> Column:
    """Number of 'CC' nodes directly under the top node (0 without a tree)."""
    n = F.size(F.filter(tree["nodes"], lambda x: (x["parent"] == 1) & (x["label"] == "CC")))
    return F.coalesce(n, F.lit(0)).cast("int")


def top_children_pieces(tree: Column) -> Column:
    """Direct children of the top node in id order, as (label, text) pieces.

    The text of a piece is its tokens joined by single spaces.
    """
    kids = F.array_sort(F.filter(tree["nodes"], lambda x: x["parent"] == 1))
    return let(
        words(tree),
        lambda ws: F.transform(
            kids,
            lambda k: F.struct(
                k["label"].alias("split_label"),
                F.array_join(span_words(ws, k["lo"], k["hi"]), " ").alias("split_text"),
            ),
        ),
    )


def top_part(tree: Column) -> Column:
    """``sent_label`` and ``pieces`` of a sentence's tree: the top label, and the top's children if a conjunction is among them."""
    return F.struct(top_label(tree).alias("sent_label"), F.when(direct_cc_count(tree) >= 1, top_children_pieces(tree)).alias("pieces"))


def pack_words(ws: Column) -> Column:
    """Words as one text, which takes a third of an array's space in a shuffle; as they are where spaces wouldn't tell them apart."""
    def pack(ws):
        plain = F.coalesce((F.size(ws) > 0) & F.forall(ws, lambda w: w.isNotNull() & ~w.contains(" ")), F.lit(False))
        return F.struct(F.when(plain, F.array_join(ws, " ")).alias("joined"), F.when(~plain, ws).alias("apart"))

    return let(ws, pack)


def unpack_words(packed: Column) -> Column:
    """``pack_words`` undone."""
    return F.coalesce(F.split(packed["joined"], " "), packed["apart"])


def pack_span(lo: Column, hi: Column) -> Column:
    """A token span as one number."""
    return F.shiftleft(lo.cast("bigint"), 32) + hi


def span_lo(span: Column) -> Column:
    """The first token of a packed span."""
    return F.shiftright(span, 32).cast("int")


def span_hi(span: Column) -> Column:
    """The end of a packed span, which isn't part of it."""
    return span.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")


def pack_tree(tree: Column) -> Column:
    """A tree with one text for each field of its tokens and nodes, which takes a fraction of the space in a shuffle; as it is where spaces wouldn't tell the values apart."""
    fields = [(name, tree[part][name]) for part, names in TREE_FIELDS.items() for name in names]
    said = lambda value: ~F.exists(value.cast("array<string>"), lambda x: x.isNull() | x.contains(" "))
    plain = F.coalesce(reduce(and_, [F.size(tree["tokens"]) > 0, F.size(tree["nodes"]) > 0, *(said(value) for _, value in fields)]), F.lit(False))
    flat = F.struct(*[F.array_join(value.cast("array<string>"), " ").alias(name) for name, value in fields])
    return F.when(tree.isNotNull(), F.struct(F.when(plain, flat).alias("flat"), F.when(~plain, tree).alias("apart")))


def unpack_tree(packed: Column) -> Column:
    """``pack_tree`` undone."""
    flat = packed["flat"]
    value = lambda name: F.split(flat[name], " ").cast("array<int>" if name in TREE_NUMBERS else "array<string>")
    zipped = {part: F.arrays_zip(*[value(name).alias(name) for name in names]) for part, names in TREE_FIELDS.items()}
    return F.when(flat.isNotNull(), F.struct(*[value.alias(part) for part, value in zipped.items()])).otherwise(packed["apart"])


def subject_span(tree: Column) -> Column:
    """Token span of the subject: the last NP on the ROOT/S/NP path.

    The walk starts at ROOT and repeatedly steps into the lowest-id child whose
    label is ROOT, S or NP.  Because nodes are in preorder, the first such
    child met after the current node is the lowest-id one, and nodes after it
    that hang from the old current node are never entered (no backtracking).
    Returns struct(cur, lo, hi) with lo = -1 when the path holds no NP.
    """
    init = F.struct(F.lit(0).alias("cur"), F.lit(-1).alias("lo"), F.lit(-1).alias("hi"))

    def step(acc, n):
        enter = (n["parent"] == acc["cur"]) & _in(n["label"], SUBJECT_PATH_LABELS)
        is_np = n["label"] == "NP"
        return F.when(
            enter,
            F.struct(
                n["id"].alias("cur"),
                F.when(is_np, n["lo"]).otherwise(acc["lo"]).alias("lo"),
                F.when(is_np, n["hi"]).otherwise(acc["hi"]).alias("hi"),
            ),
        ).otherwise(acc)

    return F.aggregate(F.filter(tree["nodes"], lambda n: n["id"] > 0), init, step)


def subject_words(tree: Column) -> Column:
    """Words of the subject (empty array when the path has no NP)."""
    return let(
        subject_span(tree),
        lambda sp: F.when(sp["lo"] >= 0, span_words(words(tree), sp["lo"], sp["hi"])).otherwise(
            F.array().cast("array<string>")
        ),
    )


def subject_nouns(tree: Column) -> Column:
    """The subject's words whose tag contains 'NN' (empty array when the path has no NP)."""
    nouns = lambda span: F.filter(F.slice(tree["tokens"], span["lo"] + 1, F.greatest(span["hi"] - span["lo"], F.lit(0))), lambda t: t["tag"].contains("NN"))
    return let(subject_span(tree), lambda span: F.when(span["lo"] >= 0, nouns(span)["word"]).otherwise(F.array().cast("array<string>")))


def subject_text(tree: Column) -> Column:
    """The subject's words joined by single spaces, or ''."""
    return F.array_join(subject_words(tree), " ")


def reachable_ids(tree: Column) -> Column:
    """Ids of nodes that, with all their ancestors, are labelled ROOT, S or NP."""
    init = F.array().cast("array<int>")

    def step(acc, n):
        ok = _in(n["label"], SUBJECT_PATH_LABELS) & (
            (n["parent"] < 0) | F.array_contains(acc, n["parent"])
        )
        return F.when(ok, F.array_append(acc, n["id"])).otherwise(acc)

    return F.aggregate(tree["nodes"], init, step)


def innermost_subject_nps(tree: Column) -> Column:
    """Reachable NP nodes with no reachable NP below them."""
    def innermost(nps):
        return F.filter(
            nps,
            lambda n: ~F.exists(
                nps,
                lambda m: (m["id"] > n["id"]) & (m["lo"] >= n["lo"]) & (m["hi"] <= n["hi"]),
            ),
        )

    return let(
        reachable_ids(tree),
        lambda reach: let(
            F.filter(tree["nodes"], lambda n: (n["label"] == "NP") & F.array_contains(reach, n["id"])), innermost
        ),
    )


def words_outside(ws: Column, spans: Column) -> Column:
    """The words in none of the packed ``spans``."""
    return F.filter(ws, lambda w, i: ~F.exists(spans, lambda s: (i >= span_lo(s)) & (i < span_hi(s))))


def stripped_spans(tree: Column) -> Column:
    """The spans that ``stripped_words`` leaves out, packed."""
    return F.transform(innermost_subject_nps(tree), lambda n: pack_span(n["lo"], n["hi"]))


def stripped_words(tree: Column) -> Column:
    """Words left after removing every innermost subject-position NP."""
    return let(stripped_spans(tree), lambda spans: words_outside(words(tree), spans))


def content_words(tree: Column) -> Column:
    """Words whose tag contains NN, VB, JJ or RB anywhere (case-sensitive)."""
    kept = F.filter(tree["tokens"], lambda t: t["tag"].rlike(CONTENT_TAG_PATTERN))
    return kept["word"]
