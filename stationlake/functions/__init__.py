"""Column expressions shared by the operators: all built-in Spark functions."""

from stationlake.functions.lookups import (
    continent_of,
    country_name_of,
    season_of,
    unit_of,
)
from stationlake.functions.text import (
    is_blank,
    is_decimal_number,
    strip_spaces,
)
from stationlake.functions.values import (
    average_of_tenths,
    converted_value,
    parse_obs_date,
    tenths,
    year_of_date_text,
)

__all__ = [
    "average_of_tenths",
    "continent_of",
    "converted_value",
    "country_name_of",
    "is_blank",
    "is_decimal_number",
    "parse_obs_date",
    "season_of",
    "strip_spaces",
    "tenths",
    "unit_of",
    "year_of_date_text",
]
