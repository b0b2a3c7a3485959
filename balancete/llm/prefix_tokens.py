"""Exact token counts at every prefix of a text, for byte-level BPE vocabularies."""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import accumulate

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.llm.corpus import by_document

#: The vocabulary's split pattern, with white space as Unicode defines it.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Two or more characters of white space with a word behind them.
WIDE_GAP = regex.compile(r"\p{White_Space}{2,}(?=\P{White_Space})")
#: A space that is not alone between two words.
LOOSE_SPACE = regex.compile(r"\A | \Z|\p{White_Space} | \p{White_Space}")
#: Distinct pieces whose counts a worker keeps; beyond that it starts anew.
KEPT_PIECES = 400_000
#: Bytes by whose end the longest possible token is looked up.
ENDING = 4


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class PrefixCounter:
    """Token counts of all prefixes under the vocabulary in ``path``.

    A piece's prefixes are solved from left to right: the tokens of a prefix
    are those of a shorter one and one last token, and exactly one last token
    is such that merging leaves it and the token before it as they are. So
    each prefix needs only the last token of the shorter ones.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.ranks = {(raw(a), raw(b)): i for i, (a, b) in enumerate(merges)}
        self.tokens = {bytes([b]) for b in range(256)} | {a + b for a, b in self.ranks}
        #: The length of the longest token with an ending.
        self.longest: dict[bytes, int] = {}
        for token in sorted(self.tokens, key=len):
            if len(token) >= ENDING:
                self.longest[token[-ENDING:]] = len(token)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.at_special = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.pieces: dict[str, bytes] = {}
        self.after_space = AfterSpace(self)
        self.side_by_side: dict[tuple[bytes, bytes], bool] = {}

    def merged(self, piece: bytes) -> list[bytes]:
        """The piece's tokens by applying merges in order of rank."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        rank, none = self.ranks.get, len(self.ranks)
        ranks = [rank(pair, none) for pair in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), none)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), none)
        return parts

    def stay_apart(self, a: bytes, b: bytes) -> bool:
        """Whether merging a + b gives just a and b."""
        known = self.side_by_side[a, b] = self.merged(a + b) == [a, b]
        return known

    def piece_counts(self, piece: bytes) -> list[int]:
        """Token counts of the prefixes of 0, 1, ... bytes of one piece."""
        counts, last, tokens, apart, longest = [0], [b""], self.tokens, self.side_by_side, self.longest.get
        for end in range(1, len(piece) + 1):
            reach = longest(piece[end - ENDING : end], ENDING - 1) if end >= ENDING else end
            for start in range(end - reach if reach < end else 0, end):
                token = piece[start:end]
                if token not in tokens:
                    continue
                if start:
                    if (fits := apart.get((last[start], token))) is None:
                        fits = self.stay_apart(last[start], token)
                    if not fits:
                        continue
                counts.append(counts[start] + 1)
                last.append(token)
                break
        return counts

    def piece_steps(self, piece: str) -> bytes:
        """How the count changes with each character of a piece, as signed bytes."""
        if (known := self.pieces.get(piece)) is None:
            if len(self.pieces) >= KEPT_PIECES:
                self.pieces.clear()
            counts = self.piece_counts(piece.encode())
            if not piece.isascii():
                counts = [counts[i] for i in accumulate((len(c.encode()) for c in piece), initial=0)]
            known = bytes([(b - a) & 255 for a, b in zip(counts, counts[1:])])
            self.pieces[piece] = known
        return known

    def plain_steps(self, text: str) -> bytes:
        """:meth:`steps` of a text without special tokens."""
        if not text or LOOSE_SPACE.search(text):
            return self.cut_steps(text)
        first, *rest = text.split(" ")
        return self.cut_steps(first) + b"".join(map(self.after_space.__getitem__, rest))

    def cut_steps(self, text: str) -> bytes:
        steps = b"".join(map(self.piece_steps, PIECES.findall(text)))
        # White space before a word is cut one character early, but a text
        # that ends with it has it as one piece.
        for gap in WIDE_GAP.finditer(text):
            at = gap.end() - 1
            whole = self.piece_steps(gap[0])[-1]
            change = (whole - steps[at] + 128) % 256 - 128
            if change:
                own = np.frombuffer(steps, np.int8).copy()
                own[at] += change
                own[at + 1] -= change
                steps = own.tobytes()
        return steps

    def steps(self, text: str) -> bytes:
        """One signed byte for each character: by how much it changes the token count."""
        if not self.at_special or not any(s in text for s in self.special):
            return self.plain_steps(text)
        out, start = [], 0
        for found in self.at_special.finditer(text):
            before = text[start : found.start()]
            # until it is complete, a special token is ordinary text
            partial = np.frombuffer(self.plain_steps(before + found[0][:-1]), np.int8)
            whole = np.frombuffer(self.plain_steps(before), np.int8).sum(dtype=int) + 1
            out += [partial.tobytes(), np.int8(whole - partial.sum(dtype=int)).tobytes()]
            start = found.end()
        return b"".join([*out, self.plain_steps(text[start:])])


class AfterSpace(dict):
    """Steps of a space and the text up to the next one; no piece crosses a single space."""

    def __init__(self, counter: PrefixCounter):
        self.cut_steps, self.piece_steps = counter.cut_steps, counter.piece_steps

    def __missing__(self, text: str) -> bytes:
        if len(self) >= KEPT_PIECES:
            self.clear()
        # a space and letters are one piece
        cut = self.piece_steps if text.isascii() and text.isalpha() else self.cut_steps
        steps = self[text] = cut(" " + text)
        return steps


@lru_cache(maxsize=2)
def counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def counts(steps: bytes) -> np.ndarray:
    """Token counts of the prefixes of 0, 1, ... characters."""
    return np.concatenate([[0], np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)])


def tokens_of_prefix(steps: bytes, characters: int) -> int:
    """Tokens of the first ``characters`` characters."""
    return int(np.frombuffer(steps[:characters], np.int8).sum(dtype=np.int64))


def longest_prefix(steps: bytes, budget: int) -> int:
    """Characters of the longest prefix of at most ``budget`` tokens."""
    return int(np.flatnonzero(counts(steps) <= budget)[-1])


def token_prefixes(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, n_bytes, n_tokens and prefix_steps of each row of ``docs`` (doc_id, text).

    ``prefix_steps`` has one signed byte for each character; with it,
    :func:`tokens_of_prefix` and :func:`longest_prefix` answer questions on
    truncation and budgets without encoding again. ``vocabulary`` is the path
    of a byte-level BPE vocabulary (tokenizers' JSON format) on every node;
    its special strings count as one token where a text holds them. Null
    texts count as empty: no bytes, no tokens.
    """

    def row(doc_id, text):
        steps = counter(vocabulary).steps(text or "")
        return doc_id, len((text or "").encode()), tokens_of_prefix(steps, len(steps)), steps

    schema = "doc_id long, n_bytes long, n_tokens long, prefix_steps binary"
    return by_document(docs, ["doc_id", F.col("text").cast("string")], schema, row)
