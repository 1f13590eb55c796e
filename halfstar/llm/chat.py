"""Formatting of conversations for training, with a loss mask over tokens.

A conversation is rendered as one text, in which control strings open a
turn, end its role and end the turn. The text is encoded once, with the
character span of every token. The spans of the assistant's texts and of
the tokens are both sorted, so a binary search finds the tokens inside
each of them; those bear the loss.

Control strings inside roles and texts are escaped: ``<|`` gains a
backslash, ``<|`` with backslashes between gains one more, and reading
back takes one away. The control strings are tokens of their own, so no
token reaches across the border of a text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
FORMATTED = "conversation {kind}, formatted string, token_ids array<int>, token_starts array<int>, token_ends array<int>, loss_mask array<boolean>"


def escaped(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def rendered(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray, np.ndarray]:
    """The conversation as one text, and the sorted starts and ends of the assistant's texts in it."""
    parts, starts, ends, length = [], [], [], 0
    for role, text in turns:
        head, body = f"{START}{escaped(role)}{TEXT}", escaped(text)
        if role == "assistant" and body:
            starts.append(length + len(head))
            ends.append(length + len(head) + len(body))
        parts += [head, body, END]
        length += len(head) + len(body) + len(END)
    return "".join(parts), np.array(starts, np.int64), np.array(ends, np.int64)


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The turns (role, text) of a rendered conversation."""
    turns = []
    for turn in formatted.split(START)[1:]:
        role, text = turn.removesuffix(END).split(TEXT, 1)
        turns.append((unescaped(role), unescaped(text)))
    return turns


def loss_texts(formatted: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> list[str]:
    """The unescaped stretches of text under the loss mask, in order.

    Tokens that share a character, as the bytes of one letter do, count it once.
    """
    starts, ends = starts[mask], ends[mask]
    if not len(starts):
        return []
    apart = np.flatnonzero(starts[1:] > ends[:-1]) + 1
    first, last = np.concatenate(([0], apart)), np.append(apart, len(starts)) - 1
    return [unescaped(formatted[a:b]) for a, b in zip(starts[first], ends[last])]


def loss_mask(token_starts: np.ndarray, token_ends: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which tokens lie inside one of the sorted spans, found by binary search for the spans' borders."""
    first = np.searchsorted(token_starts, starts, side="left")
    last = np.searchsorted(token_ends, ends, side="right")
    change = np.zeros(len(token_starts) + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, last, -1)
    return np.cumsum(change[:-1]) > 0


@cache
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import AddedToken, Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([AddedToken(t, normalized=False) for t in (START, TEXT, END)])
    return tokenizer


def _formatted(path: str, kind: pa.DataType):
    def formatted(conversations: list, turns: list[list[tuple[str, str]]]) -> pa.RecordBatch:
        tokenizer = _tokenizer(path)
        texts = [rendered(t) for t in turns]
        columns = [[] for _ in range(4)]
        for (text, starts, ends), found in zip(texts, tokenizer.encode_batch([t for t, *_ in texts], add_special_tokens=False)):
            spans = np.array(found.offsets, np.int32).reshape(-1, 2)
            mask = loss_mask(spans[:, 0], spans[:, 1], starts, ends)
            for column, values in zip(columns, (found.ids, spans[:, 0].copy(), spans[:, 1].copy(), mask)):
                column.append(values)
        kinds = [pa.list_(pa.int32())] * 3 + [pa.list_(pa.bool_())]
        arrays = [pa.array(conversations, kind), pa.array([t for t, *_ in texts], pa.string())]
        arrays += [pa.array(c, k) for c, k in zip(columns, kinds)]
        names = ["conversation", "formatted", "token_ids", "token_starts", "token_ends", "loss_mask"]
        return pa.RecordBatch.from_arrays(arrays, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations, turns, size = [], [], 0
        for batch in batches:
            for conversation, role, text in zip(*(batch.column(n).to_pylist() for n in ("conversation", "role", "text"))):
                if not conversations or conversation != conversations[-1]:
                    if size > 1 << 20:
                        yield formatted(conversations, turns)
                        conversations, turns, size = [], [], 0
                    conversations.append(conversation)
                    turns.append([])
                turns[-1].append((role or "", text or ""))
                size += len(text or "") + 50
        if conversations:
            yield formatted(conversations, turns)

    return run


def format_conversations(
    turns: DataFrame, tokenizer: str, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Render and encode every conversation and mark the tokens of the assistant's texts.

    ``turns`` has one row a turn. Returns per conversation: its id, the
    ``formatted`` text, the tokens' ids, starts and ends in it (in code
    points) and the loss mask over them. Turns are ordered by their number,
    null first, then by role and text; repeated rows are turns of their own.
    Null roles and texts are empty; rows with a null id form one
    conversation. Any role but ``assistant`` bears no loss. A conversation
    is one training example and is held whole, one at a time, in its task.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    kind = turns.schema[conversation].dataType
    rows = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
        F.col(role).cast("string").alias("role"), F.col(text).cast("string").alias("text"),
    )
    ordered = rows.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text")
    return ordered.mapInArrow(_formatted(tokenizer, to_arrow_type(kind)), FORMATTED.format(kind=kind.simpleString()))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from hashlib import sha256

    for batch in batches:
        rows = []
        arrays = [batch.column(n) for n in ("formatted", "token_starts", "token_ends", "loss_mask")]
        for formatted, starts, ends, mask in zip(*arrays):
            turns = read_back(formatted.as_py())
            spans = [np.asarray(a.values.to_numpy(zero_copy_only=False)) for a in (starts, ends, mask)]
            texts = loss_texts(formatted.as_py(), *spans)
            whole = "".join(f"{role}\n{text}\n" for role, text in turns).encode()
            loss = "".join(texts)
            rows.append((len(turns), sha256(whole).hexdigest(), len(loss), sha256(loss.encode()).hexdigest(), len(formatted.as_py())))
        names = ["turns", "turns_sha256", "loss_characters", "loss_sha256", "formatted_characters"]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 5, kinds)]
        yield pa.RecordBatch.from_arrays([batch.column("conversation"), *columns], ["conversation", *names])


def summarize_conversations(formatted: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, all read back from the rendered text and the mask.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn;
    ``loss_sha256`` covers the unescaped text under the loss mask.
    """
    kind = formatted.schema["conversation"].dataType.simpleString()
    return formatted.mapInArrow(
        _summaries,
        f"conversation {kind}, turns long, turns_sha256 string, loss_characters long, loss_sha256 string, formatted_characters long",
    )
