"""Plain-Python statements of the consolidation rules, used as brute-force
checks of jobs whose result SQL cannot state (files, archives)."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

KEY = re.compile(r"^([0-9]+)(\.0+)?$")
AMOUNT = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
INT_MAX = 2**31 - 1


def spaces_trim(s: str) -> str:
    return s.strip(" ")


def coerce_key(text):
    if text is None:
        return None
    m = KEY.match(spaces_trim(text))
    if not m:
        return None
    v = int(m.group(1))
    return v if v <= INT_MAX else None


def parse_amount(text) -> Decimal:
    if text is None:
        return Decimal("0.00")
    t = spaces_trim(text).replace(",", ".")
    if not AMOUNT.match(t):
        return Decimal("0.00")
    return Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def year_of(name: str) -> int:
    m = re.search(r"20[0-9]{2}", name)
    return int(m.group(0)) if m else 2025


def quarter_of(name: str) -> str:
    u = name.upper()
    for q in ("1T", "2T", "3T", "4T"):
        if q in u:
            return q
    return "3T"


def is_expense(desc) -> bool:
    if desc is None:
        return False
    u = desc.upper()
    return "EVENTO" in u or "SINISTRO" in u


def first_registry_lines(registry_rows):
    """{key: (cnpj, razao_social, modalidade, uf)} from (row_no, key, cnpj, razao, modalidade, uf)."""
    best = {}
    for row_no, key, cnpj, razao, modalidade, uf in registry_rows:
        k = coerce_key(key)
        if k is None:
            continue
        if k not in best or row_no < best[k][0]:
            best[k] = (row_no, cnpj, razao, modalidade, uf)
    return {k: v[1:] for k, v in best.items()}
