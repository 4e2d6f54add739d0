"""Code-to-label lookups expressed as literal map columns.

A literal ``MapType`` lookup is evaluated inside whole-stage codegen and
needs no join, so labelling a station costs one hash probe per row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlake import domain


def _map_literal(mapping: Mapping) -> Column:
    items = []
    for key, value in mapping.items():
        items.extend([F.lit(key), F.lit(value)])
    return F.create_map(*items)


def _lookup(mapping: Mapping, key: Column, default: str | None) -> Column:
    value = F.try_element_at(_map_literal(mapping), key)
    return value if default is None else F.coalesce(value, F.lit(default))


def country_name_of(code: Column, names: Mapping[str, str] | None = None) -> Column:
    """Country name for a two-letter code, 'Unknown' when unlisted."""
    return _lookup(names or domain.COUNTRY_NAMES, code, domain.UNKNOWN)


def continent_of(code: Column, continents: Mapping[str, str] | None = None) -> Column:
    """Continent for a two-letter code, 'Unknown' when unlisted."""
    return _lookup(continents or domain.CONTINENTS_BY_CODE, code, domain.UNKNOWN)


def unit_of(element: Column, units: Mapping[str, str] | None = None) -> Column:
    """Unit label of a core element; NULL for other elements."""
    return _lookup(units or domain.UNITS, element, None)


def season_of(month: Column, latitude: Column) -> Column:
    """Meteorological season, with seasons swapped south of the equator."""
    north = _lookup(domain.NORTHERN_SEASONS, month.cast("int"), None)
    south = _lookup(domain.SOUTHERN_SWAP, north, None)
    return F.when(latitude < 0, south).otherwise(north)
