"""Domain constants: loaded countries, core elements, units and sentinels.

These values define which observations the pipeline keeps and how it labels
them. Each public function accepts overrides, so a deployment can load other
countries or elements without code changes.
"""

from __future__ import annotations

# Loaded countries: two-letter station-ID prefix, country name, continent.
# These are the 26 codes loaded by default. Two labels differ from FIPS 10-4,
# which the prefixes otherwise follow: there, CL is not Chile (Chile is CI)
# and SG is Senegal (Singapore is SN). The labels are kept as they are so that
# existing reports and dashboards keep their country names.
COUNTRIES: tuple[tuple[str, str, str], ...] = (
    ("US", "United States", "North America"),
    ("CA", "Canada", "North America"),
    ("MX", "Mexico", "North America"),
    ("BR", "Brazil", "South America"),
    ("AR", "Argentina", "South America"),
    ("CL", "Chile", "South America"),
    ("UK", "United Kingdom", "Europe"),
    ("GM", "Germany", "Europe"),
    ("FR", "France", "Europe"),
    ("IT", "Italy", "Europe"),
    ("SP", "Spain", "Europe"),
    ("SW", "Sweden", "Europe"),
    ("NO", "Norway", "Europe"),
    ("SF", "South Africa", "Africa"),
    ("NI", "Nigeria", "Africa"),
    ("EG", "Egypt", "Africa"),
    ("KE", "Kenya", "Africa"),
    ("MO", "Morocco", "Africa"),
    ("IN", "India", "Asia"),
    ("CH", "China", "Asia"),
    ("JA", "Japan", "Asia"),
    ("SG", "Singapore", "Asia"),
    ("SA", "Saudi Arabia", "Asia"),
    ("TU", "Turkey", "Asia"),
    ("AS", "Australia", "Oceania"),
    ("NZ", "New Zealand", "Oceania"),
)

COUNTRY_CODES: tuple[str, ...] = tuple(code for code, _, _ in COUNTRIES)
COUNTRY_NAMES: dict[str, str] = {code: name for code, name, _ in COUNTRIES}
CONTINENTS_BY_CODE: dict[str, str] = {code: cont for code, _, cont in COUNTRIES}
CONTINENTS: tuple[str, ...] = tuple(dict.fromkeys(cont for _, _, cont in COUNTRIES))

# Default label when a code has no entry; unreachable after the allow-list.
UNKNOWN = "Unknown"

# Core elements kept by cleaning, with their unit after conversion.
TEMPERATURE_ELEMENTS: tuple[str, ...] = ("TMAX", "TMIN")
CORE_ELEMENTS: tuple[str, ...] = ("TMAX", "TMIN", "PRCP", "SNOW", "SNWD")
# Elements the feed reports in tenths, divided by 10 on conversion.
TENTHS_ELEMENTS: tuple[str, ...] = ("TMAX", "TMIN", "PRCP")
UNITS: dict[str, str] = {
    "TMAX": "celsius",
    "TMIN": "celsius",
    "PRCP": "mm",
    "SNOW": "mm",
    "SNWD": "mm",
}
UNIT_VALUES: tuple[str, ...] = ("celsius", "mm")

# Missing-value sentinel of the raw feed: the row is dropped by cleaning.
SENTINEL = -9999

# Years landed by a default backfill, and the default refresh year.
DEFAULT_YEARS: tuple[int, ...] = (2020, 2021, 2022, 2023, 2024)
DEFAULT_REFRESH_YEAR = 2025

# Coordinate bounds, inclusive.
LATITUDE_BOUNDS = (-90.0, 90.0)
LONGITUDE_BOUNDS = (-180.0, 180.0)

# Meteorological seasons of the northern hemisphere by month; the southern
# hemisphere (latitude below 0) swaps winter/summer and spring/autumn.
NORTHERN_SEASONS: dict[int, str] = {
    12: "winter", 1: "winter", 2: "winter",
    3: "spring", 4: "spring", 5: "spring",
    6: "summer", 7: "summer", 8: "summer",
    9: "autumn", 10: "autumn", 11: "autumn",
}
SOUTHERN_SWAP: dict[str, str] = {
    "winter": "summer", "summer": "winter", "spring": "autumn", "autumn": "spring",
}
