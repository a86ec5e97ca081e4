"""Bracketed trees, as in '(ROOT (S (NP (DT The) (NN server)) ...))', to the flat tree struct."""

from __future__ import annotations

import re

_TOKEN = re.compile(r"\(|\)|[^\s()]+")


def parse_bracketed(text: str) -> dict:
    """``{'tokens': [{word, tag}], 'nodes': [{id, parent, label, lo, hi}]}`` in preorder.

    A node whose only content is a word is a part-of-speech node; its word is
    a token.
    """
    items = _TOKEN.findall(text)
    pos = 0
    tokens: list[dict] = []
    nodes: list[dict] = []

    def node(parent: int) -> None:
        nonlocal pos
        assert items[pos] == "("
        pos += 1
        label = items[pos]
        pos += 1
        me = {"id": len(nodes), "parent": parent, "label": label, "lo": len(tokens), "hi": None}
        nodes.append(me)
        if items[pos] not in ("(", ")"):
            tokens.append({"word": items[pos], "tag": label})
            pos += 1
        while items[pos] == "(":
            node(me["id"])
        assert items[pos] == ")"
        pos += 1
        me["hi"] = len(tokens)

    node(-1)
    return {"tokens": tokens, "nodes": nodes}


def leaves(tree: dict) -> list[str]:
    return [t["word"] for t in tree["tokens"]]
