"""Column expressions: every cleaning and formatting rule is a native Spark expression."""

from fuelgrid.functions.text import fold_text, null_tokens_to_null, trim_ws, upper_trim
from fuelgrid.functions.taxid import (
    clean_tax_id,
    format_tax_id,
    tax_id_check_digits_ok,
    tax_id_digits,
    tax_id_number,
    tax_id_outcome,
)
from fuelgrid.functions.parse import (
    parse_coordinate,
    parse_date_dmy,
    parse_decimal,
    parse_month,
    parse_number,
    parse_snapshot_date,
    clean_postal_code,
    pad_postal_code,
)
from fuelgrid.functions.domains import (
    ACTIVE_STATUSES,
    DISTRIBUTION_SEGMENTS,
    STATE_CODES,
    STATE_NAMES,
    REGION_STATES,
    region_of,
    state_code_of_name,
)
from fuelgrid.functions.format import capacity_thousands_label, dotted_thousands
from fuelgrid.functions.geo import haversine_km

__all__ = [
    "ACTIVE_STATUSES",
    "DISTRIBUTION_SEGMENTS",
    "REGION_STATES",
    "STATE_CODES",
    "STATE_NAMES",
    "capacity_thousands_label",
    "clean_postal_code",
    "clean_tax_id",
    "dotted_thousands",
    "fold_text",
    "format_tax_id",
    "haversine_km",
    "null_tokens_to_null",
    "pad_postal_code",
    "parse_coordinate",
    "parse_date_dmy",
    "parse_decimal",
    "parse_month",
    "parse_number",
    "parse_snapshot_date",
    "region_of",
    "state_code_of_name",
    "tax_id_check_digits_ok",
    "tax_id_digits",
    "tax_id_number",
    "tax_id_outcome",
    "trim_ws",
    "upper_trim",
]
