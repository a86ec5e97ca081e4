"""Format conversations as token ids with a loss mask, and read them back.

A turn becomes ``<|im_start|>`` role ``<|im_sep|>`` text ``<|im_end|>``.  The three
control strings are reserved ids just above the vocabulary.  Role and text are
encoded on their own and spliced between them, so no content can ever yield a
control id.  So that the written form is safe too, control strings that occur in
content are escaped: each ``<`` and ``|`` with only backslashes between them get one
backslash more, which reading takes away.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from partsmith.llm.batches import add_columns
from partsmith.llm.byte_bpe import read_ranks, vocabulary

#: The reserved ids, counted from the size of the vocabulary.
CONTROLS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
#: The role whose texts are learned.
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    """``text`` without any ``<|``."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turns(df: DataFrame, ranks_file: str, role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``df``, a row for each turn, with ids (binary: little-endian unsigned 32-bit) and loss_mask (binary: a byte for each id).

    The mask is 1 on the text of the assistant's turns: its edges are marked +1 and
    -1, and their prefix sum is the mask.  A conversation's ids are those of its turns
    in order, so one of any length stays spread over tasks.  Null roles and texts are
    empty; repeated rows stay; an empty table gives an empty result.
    """
    ranks = read_ranks(ranks_file)

    def make():
        bpe = vocabulary(ranks)
        start, sep, end = ((len(bpe.token_bytes) + i).to_bytes(4, "little") for i in range(len(CONTROLS)))

        def work(roles, texts):
            ids, masks = [], []
            for role, text in zip(roles, texts):
                head = start + bpe.encode(escape(role or "")) + sep
                body = bpe.encode(escape(text or ""))
                edges = np.zeros((len(head) + len(body)) // 4 + 1, np.int8)
                if role == LEARNED_ROLE:
                    edges[len(head) // 4] += 1
                    edges[-1] -= 1
                ids.append(head + body + end)
                masks.append(np.cumsum(edges, dtype=np.int8).tobytes())
            return ids, masks

        return work

    return add_columns(df, [role_col, text_col], "ids binary, loss_mask binary", make)


def read_turns(df: DataFrame, ranks_file: str) -> DataFrame:
    """``df`` with what its ids and loss_mask say: role, text, loss_text (null if nothing is learned) and formatted_chars."""
    ranks = read_ranks(ranks_file)

    def make():
        bpe = vocabulary(ranks)
        first = len(bpe.token_bytes)
        text_of = lambda ids: unescape(bpe.decode(ids.astype("<u4").tobytes()).decode())

        def work(all_ids, masks):
            roles, texts, learned, chars = [], [], [], []
            for raw, mask in zip(all_ids, masks):
                ids, mask = np.frombuffer(raw, "<u4"), np.frombuffer(mask, np.int8).astype(bool)
                control = np.flatnonzero(ids >= first)
                role, text = ids[control[0] + 1 : control[1]], ids[control[1] + 1 : control[2]]
                roles.append(text_of(role))
                texts.append(text_of(text))
                learned.append(text_of(ids[mask]) if mask.any() else None)
                plain = bpe.decode(ids[ids < first].astype("<u4").tobytes()).decode()
                chars.append(len(plain) + sum(len(CONTROLS[i - first]) for i in ids[control]))
            return roles, texts, learned, chars

        return work

    return add_columns(df, ["ids", "loss_mask"], "role string, text string, loss_text string, formatted_chars bigint", make)


def digest_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Per conversation: n_turns, turns_sha256, loss_chars, loss_sha256 and formatted_chars of turns as ``read_turns`` gives them.

    Turns count in the order of ``turn_col``, null first; ties go by role, then text.  A
    digest runs over a conversation from its first turn to its last, so a
    conversation's turns meet in one task, sorted; they stream through it and none is kept.
    """
    kind = turns.schema[conv_col].dataType.simpleString()
    schema = f"`{conv_col}` {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, said, learned, n = None, None, None, [0, 0, 0]

        def row() -> dict:
            return {conv_col: key, "n_turns": n[0], "turns_sha256": said.hexdigest(), "loss_chars": n[1], "loss_sha256": learned.hexdigest(), "formatted_chars": n[2]}

        for batch in batches:
            done = []
            for conv, role, text, loss, chars in zip(*(c.to_pylist() for c in batch.columns)):
                if said is None or conv != key:
                    if said is not None:
                        done.append(row())
                    key, said, learned, n = conv, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                said.update(f"{role}\n{text}\n".encode())
                learned.update((loss or "").encode())
                n = [n[0] + 1, n[1] + len(loss or ""), n[2] + chars]
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=arrow)
        if said is not None:
            yield pa.RecordBatch.from_pylist([row()], schema=arrow)

    arrow = to_arrow_schema(StructType.fromDDL(schema))
    ordered = turns.repartition(F.col(conv_col)).sortWithinPartitions(conv_col, turn_col, "role", "text")
    return ordered.select(conv_col, "role", "text", "loss_text", "formatted_chars").mapInArrow(run, schema)
