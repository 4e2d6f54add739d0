"""Readers for the delivered inputs and parsers that turn their text into typed rows."""

from stationlake.sources.csv_lines import parse_csv_lines, read_csv_files, read_file_lines
from stationlake.sources.station_file import (
    parse_station_lines,
    read_station_file,
    station_line_rejects,
)
from stationlake.sources.tables import InputTables

__all__ = [
    "InputTables",
    "parse_csv_lines",
    "parse_station_lines",
    "read_csv_files",
    "read_file_lines",
    "read_station_file",
    "station_line_rejects",
]
