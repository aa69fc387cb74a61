"""Column expressions for survey data (all built-in Spark expressions)."""

from kulima.functions.text import (
    ALL_FARMERS,
    all_digits,
    blank_to_null,
    consent_given,
    first_number,
    gender_group,
    gps_text,
    is_female,
    lower_trim,
    name_key,
    normalize_text,
    parse_decimal,
    parse_dmy,
    phone_key,
    phone_national,
    promoter_answer,
    split_options,
    utc_date,
)
from kulima.functions.units import (
    kg_factor,
    season_std,
    to_acres,
    to_hectares,
    to_hectares_metric,
    to_kg,
)
from kulima.functions.values import (
    SENTINEL_CODES,
    guarded_positive_ratio,
    is_code,
    no_codes,
    product_zero,
    safe_ratio,
    sum_or_null,
    sum_zero,
    zero_if_null,
)
