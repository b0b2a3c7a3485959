"""Quality rules on documents and on the lines that a host repeats across them."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from balancete.llm.corpus import by_document, text_bytes
from balancete.workspace import stored

WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
#: Lower-cases A-Z and makes all digits alike, so "Page 3" and "page 12" are one line.
SAME_LINE = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ123456789", b"abcdefghijklmnopqrstuvwxyz" + b"0" * 9)
DIGIT_RUN = b"00"

PROFILE = (
    "doc_id long, host long, text_key long, n_words long, word_chars long, n_symbols long, "
    "n_dup_lines long, n_repeat_words long, lines array<long>, line_words array<int>"
)


def repeated_words(words: list[bytes]) -> int:
    """Words inside 3-word windows that occur twice or more, the first included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times, covered, end = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            covered += start + 3 - max(start, end)
            end = start + 3
    return covered


def normalised_line(words: list[bytes]) -> bytes:
    """The line's words without case, spacing and the value of numbers."""
    line = b" ".join(words).translate(SAME_LINE)
    while DIGIT_RUN in line:
        line = line.replace(DIGIT_RUN, b"0")
    return line


def profile(doc_id, host, text) -> tuple:
    """One document's counts, and hash and word count of each line that has a word."""
    text = text or b""
    words = text.split()
    lines, sizes, seen, repeats = [], [], set(), 0
    for line in text.split(b"\n"):
        if own := line.split():
            repeats += line in seen
            seen.add(line)
            lines.append(_signed(xxh64_intdigest(normalised_line(own))))
            sizes.append(len(own))
    bare = text.translate(None, WHITE_SPACE)
    return (
        doc_id, host, _signed(xxh64_intdigest(text)), len(words), len(bare.decode(errors="replace")),
        len(text) - len(text.translate(None, SYMBOLS)), repeats, repeated_words(words), lines, sizes,
    )


def _signed(value: int) -> int:
    return value - (value >> 63 << 64)


def check_documents(
    docs: DataFrame,
    min_host_documents: int = 10,
    max_host_share: float = 0.05,
    min_share_left: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Counts and a verdict for each row of ``docs`` (doc_id, text, source).

    A line is boilerplate where more than ``max_host_share`` of one host's
    (``source``) distinct texts have it, and more than ``min_host_documents``,
    whatever its case, spacing and numbers. As a share, the limit means the
    same for a small and a large crawl of a host. Copies of one whole text count once, as copies are no reason to
    lose a text. Boilerplate lines are removed, and a document that keeps
    less than ``min_share_left`` of its words is rejected. ``base_failed``
    marks documents that are too short or repeat themselves.

    Null and empty texts have no words and fail; null hosts are one host.
    Every row gets its own result, also with a null or repeated doc_id.
    """
    counts = stored(
        by_document(docs, ["doc_id", F.xxhash64("source").alias("host"), text_bytes()], PROFILE, profile)
        .withColumn("row", F.monotonically_increasing_id()),
        "line-profile",
    )
    lines = counts.select(
        "row", "host", "text_key", F.explode(F.arrays_zip("lines", "line_words")).alias("at")
    ).select("row", "host", "text_key", F.col("at.lines").alias("line"), F.col("at.line_words").alias("size"))
    hosts = stored(
        counts.select("host", "text_key").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("texts")), "host-texts"
    )
    boilerplate = stored(
        lines.select("host", "line", "text_key").distinct()
        .groupBy("host", "line").agg(F.count(F.lit(1)).alias("documents"))
        .where(F.col("documents") > min_host_documents)
        .join(hosts, "host").where(F.col("documents") > max_host_share * F.col("texts")).select("host", "line"),
        "boilerplate",
    )
    removed = lines.join(boilerplate, ["host", "line"]).groupBy("row").agg(F.sum("size").alias("removed"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    left = F.col("n_words") - F.col("n_boilerplate_words")
    return (
        counts.join(removed, "row", "left")
        .withColumn("n_boilerplate_words", F.coalesce("removed", F.lit(0)))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            failed.alias("base_failed"),
            (~failed & (left >= min_share_left * F.col("n_words"))).alias("kept"),
            "n_boilerplate_words",
        )
    )
