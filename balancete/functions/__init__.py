"""Column expressions: parsing, tax-id checks, rendering."""

from balancete.functions.cnpj import cnpj_failure, digits_only, is_valid_cnpj, repaired_cnpj
from balancete.functions.common import (
    exact_variance_parts,
    money,
    rounded_mean,
    rounded_pct_change,
    sample_stddev,
)
from balancete.functions.parsing import (
    amount_failure_kind,
    amount_is_number,
    coerce_key,
    file_name,
    is_expense_description,
    parse_amount,
    parse_flexible_date,
    period_index,
    quarter_end,
    quarter_from_name,
    quarter_label,
    quarter_number,
    quarter_start_date,
    year_from_name,
)
from balancete.functions.text import folded, format_brl, nfc, nfkc, normalized_name, period_label, sql_literal

__all__ = [
    "amount_failure_kind",
    "amount_is_number",
    "cnpj_failure",
    "coerce_key",
    "digits_only",
    "exact_variance_parts",
    "file_name",
    "folded",
    "format_brl",
    "is_expense_description",
    "is_valid_cnpj",
    "money",
    "nfc",
    "nfkc",
    "normalized_name",
    "parse_amount",
    "parse_flexible_date",
    "period_index",
    "period_label",
    "quarter_end",
    "quarter_from_name",
    "quarter_label",
    "quarter_number",
    "quarter_start_date",
    "repaired_cnpj",
    "rounded_mean",
    "rounded_pct_change",
    "sample_stddev",
    "sql_literal",
    "year_from_name",
]
