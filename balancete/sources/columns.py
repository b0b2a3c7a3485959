"""Finding columns by header name, for files whose layout varies.

Header names are compared after normalisation: trimmed, upper-cased, with
'_' and spaces removed. Positions count from 1 and are NULL for columns that a
header lacks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Registry key header candidates, in order of preference (exact mode).
REGISTRY_KEY_NAMES = ("REGISTROOPERADORA", "REGISTROANS", "CDOP", "CODIGO", "ANS", "REGISTRO")
# Substring rules: key (substring mode), tax id, legal name, state (substring mode).
KEY_SUBSTRINGS = ("REGISTRO", "CDOP")
CNPJ_SUBSTRINGS = ("CNPJ",)
NAME_SUBSTRINGS = ("RAZAO", "NOME")
STATE_SUBSTRINGS = ("UF",)


def normalized(header) -> Column:
    """The names of a header (array of text) as they are compared."""
    return F.transform(header, lambda name: F.regexp_replace(F.upper(F.trim(name)), "[_ ]", ""))


def position_of(names: Column, *wanted: str) -> Column:
    """Position of the first of ``wanted`` that is among the normalised ``names``."""
    return F.coalesce(*[F.nullif(F.array_position(names, F.lit(w)), F.lit(0)) for w in wanted]).cast("int")


def first_containing(names: Column, *parts: str) -> Column:
    """Position of the first of the normalised ``names`` that contains any of ``parts``."""
    places = F.sequence(F.lit(1), F.size(names))
    return F.get(F.filter(places, lambda i: F.element_at(names, i).rlike("|".join(parts))), 0).cast("int")


def registry_positions(header, mode: str = "exact") -> dict[str, Column]:
    """Where a registry file has its key, tax id, legal name, category and state.

    ``exact``: the key is the first present of REGISTRY_KEY_NAMES and the
    state the column named exactly UF. ``substring``: the first column
    containing REGISTRO or CDOP, and the first containing UF. In both modes
    the tax id and the legal name are the first columns containing CNPJ and
    RAZAO or NOME.
    """
    names = normalized(header)
    if mode not in ("exact", "substring"):
        raise ValueError(f"unknown mode {mode!r}")
    exact = mode == "exact"
    return {
        "registro_ans": position_of(names, *REGISTRY_KEY_NAMES) if exact else first_containing(names, *KEY_SUBSTRINGS),
        "cnpj": first_containing(names, *CNPJ_SUBSTRINGS),
        "razao_social": first_containing(names, *NAME_SUBSTRINGS),
        "modalidade": position_of(names, "MODALIDADE"),
        "uf": position_of(names, "UF") if exact else first_containing(names, *STATE_SUBSTRINGS),
    }
