"""Chat transcripts as training texts with a loss mask on the assistant's words."""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from balancete.llm.corpus import by_document

#: A turn is START role TEXT text END. Every control string starts with "<|", which no escaped text has.
START, TEXT, END = "<|turn|>", "<|says|>", "<|done|>\n"
TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.S)


def escape(text: str) -> str:
    """Put a backslash into each "<|"; those that look escaped get one more, so it can be undone."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The whole conversation, and where the assistant's texts lie in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = START + escape(role) + TEXT, escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that :func:`render` was given."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def masked_tokens(offsets: np.ndarray, spans: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens have loss, and the characters [start, end) of each that count.

    Token and turn spans are both in order, so a binary search finds the first
    and last token of each turn. A token that reaches over a turn's edge counts
    with the part inside.
    """
    cut, loss = offsets.copy(), np.zeros(len(offsets), bool)
    for start, end in spans:
        first, last = np.searchsorted(offsets[:, 1], start, "right"), np.searchsorted(offsets[:, 0], end, "left")
        loss[first:last] = end > start
        cut[first:last] = np.clip(offsets[first:last], start, end)
    return loss, cut[loss]


def loss_text(formatted: str, loss_spans: list[int]) -> str:
    """All text under the loss mask, unescaped; characters that several tokens share come once."""
    runs: list[list[int]] = []
    for start, end in zip(loss_spans[::2], loss_spans[1::2]):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(end, runs[-1][1])
        else:
            runs.append([start, end])
    return "".join(unescape(formatted[a:b]) for a, b in runs)


@lru_cache(maxsize=2)
def tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def format_conversations(turns: DataFrame, vocabulary: str) -> DataFrame:
    """One training text for each conv_id of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, formatted, token_ids, loss_tokens (places of the tokens
    with loss) and loss_spans (start and end of the characters that count in
    each of them). The text is encoded once as a whole. Rows are in order of
    turn, then role and text; null roles and texts are empty, null turns come
    first, and rows with a null conv_id are one conversation. A conversation
    is one text and so is made by one task.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def row(conv_id, rows):
        formatted, spans = render([(r["role"], r["text"]) for r in rows])
        encoded = tokenizer(vocabulary).encode(formatted, add_special_tokens=False)
        loss, cut = masked_tokens(np.array(encoded.offsets, np.int64).reshape(-1, 2), spans)
        return conv_id, formatted, encoded.ids, np.flatnonzero(loss).tolist(), cut.ravel().tolist()

    schema = "conv_id long, formatted string, token_ids array<int>, loss_tokens array<int>, loss_spans array<int>"
    return by_document(grouped, ["conv_id", "turns"], schema, row)


def digests(formatted: DataFrame) -> DataFrame:
    """Turns and loss text as read back from formatted conversations, as lengths and SHA-256 digests."""

    def row(conv_id, text, loss_spans):
        turns, loss = read_turns(text), loss_text(text, loss_spans)
        said = "".join(f"{role}\n{words}\n" for role, words in turns)
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        return conv_id, len(turns), sha(said), len(loss), sha(loss), len(text)

    schema = (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
    return by_document(formatted, ["conv_id", "formatted", "loss_spans"], schema, row)
