"""Documents made up for the tests of the corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, lang string, n_words string, block int"
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices(SYLLABLES, k=pick.randint(1, 3))) for _ in range(n)]


@pytest.fixture(scope="session")
def documents(spark):
    """Copies, shared passages, short, empty, null and very long texts; ids out of order, null and repeated.

    Two more columns have names that the operators use for their own ones.
    """
    passage = " ".join(words(99, 40))
    texts = {
        9: " ".join(words(1, 120)), 3: " ".join(words(1, 120)), 4: " ".join(words(1, 119) + ["edit"]),
        5: " ".join(words(5, 60)) + "\n" + passage + "  \t" + " ".join(words(6, 9)), 6: passage,
        7: "", 8: None, 10: " \n\t ", 11: "One two", 12: "é ü　\x1c ß <|endoftext|> end", 13: " ".join(words(7, 30_000)),
        14: "same line\n" * 30, 15: " ".join(words(8, 13)), 16: " ".join(words(8, 12)), 17: "#$% * a|b <c>\n\n" + " ".join(words(9, 70)),
    }
    rows = [(i, t, None if i % 5 == 0 else f"host{i % 3}", "xx", "clash", 1) for i, t in texts.items()]
    rows += [(None, passage, "host1", "xx", None, None), (6, passage, "host0", "xx", None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
