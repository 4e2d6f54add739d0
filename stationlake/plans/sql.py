"""DuckDB SQL stating what the named queries return, for testing them.

Each constant is one self-contained statement over the three input tables,
registered as views named ``daily_obs``, ``station_lines`` and
``obs_csv_lines``. The statements spell every rule out again in plain SQL
(parsing, cleaning, joins, averages), independently of the DataFrame code,
so a test can compare the two results row for row. Queries whose result is
approximate or depends on the writer (quantiles, storage sizes, the
continuous stream) have no statement here.
"""

from __future__ import annotations

# White space as Python's str.isspace defines it (RE2 syntax).
_WS = r"[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]"
# A decimal number with optional sign, fraction and exponent.
_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _blank(expr: str) -> str:
    return f"({expr} IS NULL OR regexp_full_match({expr}, '{_WS}*'))"


def _avg(tenths_sum: str, n: str) -> str:
    return f"CAST({tenths_sum} AS DOUBLE) / (10.0 * CAST({n} AS DOUBLE))"


_TENTHS = "CAST(round(measurement_value * 10) AS BIGINT)"

_COUNTRIES = """countries(code, country_name, continent) AS (VALUES
  ('US', 'United States', 'North America'), ('CA', 'Canada', 'North America'),
  ('MX', 'Mexico', 'North America'), ('BR', 'Brazil', 'South America'),
  ('AR', 'Argentina', 'South America'), ('CL', 'Chile', 'South America'),
  ('UK', 'United Kingdom', 'Europe'), ('GM', 'Germany', 'Europe'), ('FR', 'France', 'Europe'),
  ('IT', 'Italy', 'Europe'), ('SP', 'Spain', 'Europe'), ('SW', 'Sweden', 'Europe'),
  ('NO', 'Norway', 'Europe'), ('SF', 'South Africa', 'Africa'), ('NI', 'Nigeria', 'Africa'),
  ('EG', 'Egypt', 'Africa'), ('KE', 'Kenya', 'Africa'), ('MO', 'Morocco', 'Africa'),
  ('IN', 'India', 'Asia'), ('CH', 'China', 'Asia'), ('JA', 'Japan', 'Asia'),
  ('SG', 'Singapore', 'Asia'), ('SA', 'Saudi Arabia', 'Asia'), ('TU', 'Turkey', 'Asia'),
  ('AS', 'Australia', 'Oceania'), ('NZ', 'New Zealand', 'Oceania'))"""

_CORE = "('TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD')"


def _project(source: str) -> str:
    """The measurements projection of raw rows in ``source``."""
    return f"""SELECT substr(station_id, 1, 2) AS country_code, station_id,
    CAST(strptime(date, '%Y%m%d') AS DATE) AS measurement_date, element, data_value,
    m_flag, q_flag, s_flag, obs_time
  FROM {source}
  WHERE substr(station_id, 1, 2) IN (SELECT code FROM countries)"""


def _clean(source: str) -> str:
    return f"""SELECT country_code, station_id, measurement_date, element,
    CASE WHEN element IN ('TMAX', 'TMIN', 'PRCP') THEN CAST(data_value AS DOUBLE) / 10.0
         ELSE CAST(data_value AS DOUBLE) END AS measurement_value,
    CASE WHEN element IN ('TMAX', 'TMIN') THEN 'celsius'
         WHEN element IN ('PRCP', 'SNOW', 'SNWD') THEN 'mm' END AS unit,
    CAST(year(measurement_date) AS BIGINT) AS measurement_year,
    CAST(month(measurement_date) AS BIGINT) AS measurement_month
  FROM {source}
  WHERE {_blank('q_flag')} AND element IN {_CORE}
    AND data_value IS NOT NULL AND data_value <> -9999"""


def _fact(clean: str) -> str:
    return f"""SELECT m.measurement_date, m.measurement_year, m.measurement_month, m.country_code,
    s.country_name, s.continent, m.station_id, s.station_name, s.latitude, s.longitude,
    s.elevation_m, m.element, m.measurement_value, m.unit
  FROM {clean} m JOIN clean_stations s ON m.station_id = s.station_id"""


def _summary(fact: str) -> str:
    return f"""SELECT measurement_date, measurement_year, country_code, country_name, continent,
    element, unit, COUNT(*) AS n_obs, CAST(SUM({_TENTHS}) AS BIGINT) AS sum_tenths,
    MIN(measurement_value) AS min_value, MAX(measurement_value) AS max_value
  FROM {fact}
  GROUP BY measurement_date, measurement_year, country_code, country_name, continent, element, unit"""


_CSV_ROWS = f"""csv_split AS (
  SELECT file_name, line_no,
    list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
      lambda x: NULLIF(CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f
  FROM obs_csv_lines WHERE line <> '' AND line_no <> 1
),
csv_rows AS (
  SELECT file_name, f[1] AS station_id, f[2] AS date, f[3] AS element,
    CAST(f[4] AS BIGINT) AS data_value, f[5] AS m_flag, f[6] AS q_flag, f[7] AS s_flag,
    f[8] AS obs_time
  FROM csv_split
)"""

# Every relation of the pipeline, as common table expressions.
_MODELS = f"""WITH {_COUNTRIES},
measurements AS ({_project('daily_obs')}),
clean_measurements AS ({_clean('measurements')}),
station_fields AS (
  SELECT line_no, line, length(line) < 11 AS is_short,
    {_strip('substr(line, 1, 11)')} AS sid,
    {_strip('substr(line, 13, 8)')} AS lat_t,
    {_strip('substr(line, 22, 9)')} AS lon_t,
    {_strip('substr(line, 32, 6)')} AS elev_t,
    {_strip('substr(line, 42, 30)')} AS name_t
  FROM station_lines
),
station_parse AS (
  SELECT *, NOT is_short AND regexp_full_match(lat_t, '{_NUM}')
    AND regexp_full_match(lon_t, '{_NUM}') AND regexp_full_match(elev_t, '{_NUM}') AS ok
  FROM station_fields
),
stations AS (
  SELECT sid AS station_id, substr(sid, 1, 2) AS country_code,
    TRY_CAST(lat_t AS DOUBLE) AS latitude, TRY_CAST(lon_t AS DOUBLE) AS longitude,
    TRY_CAST(elev_t AS DOUBLE) AS elevation_m, name_t AS station_name
  FROM station_parse WHERE ok
),
clean_stations AS (
  SELECT s.station_id, s.country_code, c.country_name, c.continent, s.latitude, s.longitude,
    s.elevation_m, s.station_name
  FROM stations s JOIN countries c ON s.country_code = c.code
  WHERE s.latitude BETWEEN -90 AND 90 AND s.longitude BETWEEN -180 AND 180
    AND NOT {_blank('s.station_name')}
),
daily_fact AS ({_fact('clean_measurements')}),
daily_summary AS ({_summary('daily_fact')}),
{_CSV_ROWS},
incoming_2024 AS (
  {_project("csv_rows")} AND date BETWEEN '20240101' AND '20241231'
),
target_2024 AS (SELECT * FROM measurements WHERE year(measurement_date) = 2024),
appended_by_key_2024 AS (
  SELECT i.* FROM incoming_2024 i
  WHERE NOT EXISTS (SELECT 1 FROM target_2024 t WHERE t.station_id = i.station_id
    AND t.measurement_date = i.measurement_date AND t.element = i.element)
),
incoming_2025 AS (
  {_project("(SELECT * FROM csv_rows WHERE regexp_full_match(file_name, '2025(_[0-9]+)?\\.csv'))")}
    AND date BETWEEN '20250101' AND '20251231'
),
refreshed AS (SELECT * FROM measurements UNION ALL SELECT * FROM incoming_2025),
refreshed_summary AS ({_summary(f"({_fact(f'({_clean("refreshed")})')})")})
"""


def over_models(body: str) -> str:
    """A statement whose ``body`` can read every pipeline relation by name."""
    return _MODELS + body


_q = over_models


FULL_LOAD_MEASUREMENTS = _q("SELECT * FROM measurements")
CLEAN_MEASUREMENTS = _q("SELECT * FROM clean_measurements")
CLEAN_STATIONS = _q("SELECT * FROM clean_stations")
DAILY_FACT = _q("SELECT * FROM daily_fact")
DAILY_SUMMARY = _q("SELECT * FROM daily_summary")
FILTERED_SUMMARY = _q("""SELECT * FROM daily_summary
WHERE continent IN ('Europe') AND measurement_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
  AND element IN ('TMAX', 'TMIN')""")

_BY_COUNTRY = f"""SELECT country_name, continent, COUNT(*) AS n_obs,
  {_avg(f'SUM({_TENTHS})', 'COUNT(*)')} AS avg_tmax_c
FROM daily_fact WHERE element = 'TMAX' GROUP BY country_name, continent"""

COUNTRY_TMAX_RANKING = _q(f"""SELECT CAST(row_number() OVER (ORDER BY avg_tmax_c DESC, country_name) AS INTEGER) AS rank,
  country_name, continent, n_obs, avg_tmax_c
FROM (SELECT country_name, continent, CAST(SUM(n_obs) AS BIGINT) AS n_obs,
        {_avg('SUM(sum_tenths)', 'SUM(n_obs)')} AS avg_tmax_c
      FROM daily_summary
      WHERE element = 'TMAX' AND measurement_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'
      GROUP BY country_name, continent)""")
TMAX_BY_COUNTRY = _q(_BY_COUNTRY)
TMAX_BY_CONTINENT = _q(f"""SELECT continent, COUNT(*) AS n_obs,
  {_avg(f'SUM({_TENTHS})', 'COUNT(*)')} AS avg_tmax_c
FROM daily_fact WHERE element = 'TMAX' GROUP BY continent""")
CONTINENT_YEARLY_TREND = _q(f"""SELECT continent, measurement_year, COUNT(*) AS n_obs,
  {_avg(f'SUM({_TENTHS})', 'COUNT(*)')} AS avg_tmax_c
FROM daily_fact WHERE element = 'TMAX' GROUP BY continent, measurement_year""")
GLOBAL_YEARLY_TREND = _q(f"""SELECT measurement_year, element, COUNT(*) AS n_obs,
  {_avg(f'SUM({_TENTHS})', 'COUNT(*)')} AS avg_c
FROM daily_fact WHERE element IN ('TMAX', 'TMIN') GROUP BY measurement_year, element""")


def _extremes(region: str) -> str:
    return _q(f"""SELECT region, element, value_c, measurement_date, station_id FROM (
  SELECT {region} AS region, element, measurement_value AS value_c, measurement_date, station_id,
    row_number() OVER (PARTITION BY {region}, element ORDER BY
      CASE WHEN element = 'TMAX' THEN -measurement_value ELSE measurement_value END,
      measurement_date, station_id) AS rn
  FROM daily_fact WHERE element IN ('TMAX', 'TMIN')) WHERE rn = 1""")


COUNTRY_EXTREMES = _extremes("country_name")
CONTINENT_EXTREMES = _extremes("continent")

SEASONAL_TEMPERATURE = _q(f"""SELECT continent, season, element, COUNT(*) AS n_obs,
  {_avg(f'SUM({_TENTHS})', 'COUNT(*)')} AS avg_c
FROM (SELECT *, CASE
    WHEN latitude >= 0 THEN CASE WHEN measurement_month IN (12, 1, 2) THEN 'winter'
      WHEN measurement_month IN (3, 4, 5) THEN 'spring' WHEN measurement_month IN (6, 7, 8) THEN 'summer'
      ELSE 'autumn' END
    ELSE CASE WHEN measurement_month IN (12, 1, 2) THEN 'summer'
      WHEN measurement_month IN (3, 4, 5) THEN 'autumn' WHEN measurement_month IN (6, 7, 8) THEN 'winter'
      ELSE 'spring' END END AS season
  FROM daily_fact WHERE element IN ('TMAX', 'TMIN'))
GROUP BY continent, season, element""")


def _ranked_countries(direction: str, n: int) -> str:
    return _q(f"""SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY avg_tmax_c {direction}, country_name) AS INTEGER) AS rank,
    country_name, continent, n_obs, avg_tmax_c FROM ({_BY_COUNTRY}))
WHERE rank <= {n}""")


HOTTEST_COUNTRIES = _ranked_countries("DESC", 5)
COLDEST_COUNTRIES = _ranked_countries("ASC", 5)


def _readings(element: str, direction: str) -> str:
    return _q(f"""SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY measurement_value {direction}, measurement_date,
      station_id, station_name) AS INTEGER) AS rank,
    station_id, station_name, country_name, measurement_date, measurement_value AS value_c
  FROM daily_fact WHERE element = '{element}') WHERE rank <= 10""")


HOTTEST_READINGS = _readings("TMAX", "DESC")
COLDEST_READINGS = _readings("TMIN", "ASC")

MONTHLY_COUNTRY_CLIMATE = _q(f"""SELECT country_name, measurement_year, measurement_month, element,
  unit, COUNT(*) AS n_obs, {_avg(f'SUM({_TENTHS})', 'COUNT(*)')} AS avg_value
FROM daily_fact WHERE element IN ('TMAX', 'TMIN', 'PRCP')
GROUP BY country_name, measurement_year, measurement_month, element, unit""")

COUNTRY_PRECIPITATION_SUMMARY = _q(f"""SELECT country_name, measurement_year, COUNT(*) AS n_obs,
  {_avg(f'SUM({_TENTHS})', 'COUNT(*)')} AS avg_prcp_mm,
  CAST(COUNT(*) FILTER (WHERE measurement_value > 0) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS wet_share,
  MAX(measurement_value) AS max_prcp_mm
FROM daily_fact WHERE element = 'PRCP' GROUP BY country_name, measurement_year""")

_YEARLY_TMAX = f"""SELECT country_name, measurement_year, COUNT(*) AS n_obs,
  {_avg(f'SUM({_TENTHS})', 'COUNT(*)')} AS avg_tmax_c
FROM daily_fact WHERE element = 'TMAX' GROUP BY country_name, measurement_year"""

COUNTRY_YEARLY_CHANGE = _q(f"""SELECT a.country_name, a.measurement_year, a.n_obs, a.avg_tmax_c,
  p.avg_tmax_c AS prev_avg_tmax_c, a.avg_tmax_c - p.avg_tmax_c AS change_c
FROM ({_YEARLY_TMAX}) a LEFT JOIN ({_YEARLY_TMAX}) p
  ON p.country_name = a.country_name AND p.measurement_year = a.measurement_year - 1""")

CONTINENT_TREND_SLOPE = _q(f"""SELECT continent, COUNT(*) AS n_years, MIN(measurement_year) AS first_year,
  MAX(measurement_year) AS last_year,
  CASE WHEN COUNT(*) >= 2 THEN regr_slope(avg_tmax_c, CAST(measurement_year AS DOUBLE)) END
    AS slope_c_per_year
FROM (SELECT continent, measurement_year, {_avg(f'SUM({_TENTHS})', 'COUNT(*)')} AS avg_tmax_c
      FROM daily_fact WHERE element = 'TMAX' GROUP BY continent, measurement_year)
GROUP BY continent""")

# Exact distinct counts; the query's estimate must lie within 5% of them.
APPROX_STATIONS_PER_COUNTRY = _q("""SELECT country_name, COUNT(*) AS n_obs,
  COUNT(DISTINCT station_id) AS approx_stations
FROM daily_fact GROUP BY country_name""")

CONTINENT_MONTHLY_PROFILE = _q(f"""SELECT continent, measurement_month, element, COUNT(*) AS n_obs,
  {_avg(f'SUM({_TENTHS})', 'COUNT(*)')} AS avg_c
FROM daily_fact WHERE element IN ('TMAX', 'TMIN') GROUP BY continent, measurement_month, element""")

# -- checks --------------------------------------------------------------------------

_NOT_NULL = [
    ("clean_measurements", c) for c in
    ("station_id", "measurement_date", "element", "measurement_value", "unit", "country_code")
] + [
    ("clean_stations", c) for c in
    ("station_id", "country_code", "country_name", "continent", "latitude", "longitude")
] + [
    ("daily_fact", c) for c in
    ("measurement_date", "country_code", "country_name", "continent", "station_id", "element",
     "measurement_value", "unit")
]
_ACCEPTED = [
    ("clean_measurements", "element", _CORE),
    ("clean_measurements", "unit", "('celsius', 'mm')"),
    ("clean_stations", "continent",
     "('North America', 'South America', 'Europe', 'Africa', 'Asia', 'Oceania')"),
    ("daily_fact", "element", _CORE),
]

_NOT_NULL_ROWS = "\nUNION ALL ".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS failures FROM {m}"
    for m, c in _NOT_NULL)
_ACCEPTED_ROWS = "\nUNION ALL ".join(
    f"""SELECT '{m}' AS model, '{c}' AS column_name, COUNT(DISTINCT {c}) AS failures,
  COALESCE(list_sort(list(DISTINCT {c})), []) AS unlisted_values
FROM {m} WHERE {c} IS NOT NULL AND {c} NOT IN {v}"""
    for m, c, v in _ACCEPTED)
_UNIQUE_ROW = """SELECT 'clean_stations' AS model, 'station_id' AS column_name, COUNT(*) AS failures,
  COALESCE(list_sort(list(station_id)), []) AS repeated_values
FROM (SELECT station_id FROM clean_stations WHERE station_id IS NOT NULL
      GROUP BY station_id HAVING COUNT(*) > 1)"""

CHECK_NOT_NULL = _q(_NOT_NULL_ROWS)
CHECK_ACCEPTED_VALUES = _q(_ACCEPTED_ROWS)
CHECK_UNIQUE = _q(_UNIQUE_ROW)
CHECK_SUITE = _q(f"""SELECT model, column_name, "check", severity, failures,
  CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'error' THEN 'fail' ELSE 'warn' END AS status
FROM (
  SELECT model, column_name, 'not_null' AS "check", 'error' AS severity, failures FROM ({_NOT_NULL_ROWS})
  UNION ALL SELECT model, column_name, 'unique', 'error', failures FROM ({_UNIQUE_ROW})
  UNION ALL SELECT model, column_name, 'accepted_values', 'warn', failures FROM ({_ACCEPTED_ROWS}))""")

# -- profiles ---------------------------------------------------------------------------

SOURCE_FLAG_AUDIT = _q(f"""SELECT COUNT(*) AS total_rows,
  COUNT(*) FILTER (WHERE {_blank('s_flag')}) AS blank_s_flag,
  CAST(COUNT(*) FILTER (WHERE {_blank('s_flag')}) AS DOUBLE) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) * 100.0
    AS blank_pct
FROM daily_obs""")

_FREQ = """SELECT CAST(substr(date, 1, 4) AS INTEGER) AS year, element, COUNT(*) AS n_rows
FROM daily_obs WHERE element IS NOT NULL GROUP BY 1, 2"""
ELEMENT_FREQUENCIES = _q(_FREQ)
TOP_ELEMENTS = _q(f"""SELECT year, rank, element, n_rows FROM (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY n_rows DESC, element) AS INTEGER) AS rank,
    element, n_rows FROM ({_FREQ})) WHERE rank <= 5""")


def quality_report_of(rows: str) -> str:
    """The quality report of a relation of raw rows."""
    return _q(f"""SELECT year, CAST(SUM(n) AS BIGINT) AS total_rows, CAST(SUM(missing) AS BIGINT) AS missing_values,
  round_even(CAST(SUM(missing) AS DOUBLE) / CAST(SUM(n) AS DOUBLE) * 100.0, 2) AS missing_pct,
  CAST(SUM(flagged) AS BIGINT) AS q_flagged_rows,
  round_even(CAST(SUM(flagged) AS DOUBLE) / CAST(SUM(n) AS DOUBLE) * 100.0, 2) AS q_flagged_pct,
  COALESCE(list({{'element': element, 'count': n}} ORDER BY n DESC, element)
    FILTER (WHERE element IS NOT NULL), [])[1:5] AS top_elements
FROM (SELECT CAST(substr(date, 1, 4) AS INTEGER) AS year, element, COUNT(*) AS n,
    COUNT(*) FILTER (WHERE data_value IS NULL) AS missing,
    COUNT(*) FILTER (WHERE NOT {_blank('q_flag')}) AS flagged
  FROM {rows} GROUP BY 1, 2) per
GROUP BY year""")


QUALITY_REPORT = quality_report_of("daily_obs")

VALUE_GAPS_BY_COUNTRY = _q(f"""SELECT country_code, element, COUNT(*) AS n_rows,
  COUNT(*) FILTER (WHERE data_value IS NULL) AS null_values,
  COUNT(*) FILTER (WHERE data_value = -9999) AS sentinel_values,
  COUNT(*) FILTER (WHERE NOT {_blank('q_flag')}) AS flagged
FROM measurements GROUP BY country_code, element""")

QUALITY_FLAG_BREAKDOWN = _q(f"""SELECT o.element, o.q_flag, COUNT(*) AS n_rows,
  CAST(COUNT(*) AS DOUBLE) / CAST(ANY_VALUE(t.n) AS DOUBLE) AS share
FROM daily_obs o JOIN (SELECT element, COUNT(*) AS n FROM daily_obs GROUP BY element) t
  ON o.element IS NOT DISTINCT FROM t.element
WHERE NOT {_blank('o.q_flag')}
GROUP BY o.element, o.q_flag""")

ELEMENT_VALUE_PROFILE = _q(f"""SELECT element, MIN(unit) AS unit, COUNT(*) AS n_obs,
  MIN(measurement_value) AS min_value, MAX(measurement_value) AS max_value,
  {_avg(f'SUM({_TENTHS})', 'COUNT(*)')} AS avg_value
FROM clean_measurements GROUP BY element""")

STATION_COUNTS = _q("""SELECT COUNT(*) AS station_count, COUNT(DISTINCT country_code) AS country_count
FROM stations""")

LOAD_RECONCILIATION = _q("""SELECT r.year, r.n AS raw_rows, COALESCE(l.n, 0) AS loaded_rows,
  COALESCE(c.n, 0) AS clean_rows, COALESCE(f.n, 0) AS fact_rows,
  CAST(COALESCE(l.n, 0) AS DOUBLE) / CAST(r.n AS DOUBLE) * 100.0 AS loaded_pct,
  CAST(COALESCE(c.n, 0) AS DOUBLE) / CAST(r.n AS DOUBLE) * 100.0 AS clean_pct,
  CAST(COALESCE(f.n, 0) AS DOUBLE) / CAST(r.n AS DOUBLE) * 100.0 AS fact_pct
FROM (SELECT CAST(substr(date, 1, 4) AS INTEGER) AS year, COUNT(*) AS n FROM daily_obs GROUP BY 1) r
LEFT JOIN (SELECT CAST(year(measurement_date) AS INTEGER) AS year, COUNT(*) AS n FROM measurements GROUP BY 1) l USING (year)
LEFT JOIN (SELECT CAST(measurement_year AS INTEGER) AS year, COUNT(*) AS n FROM clean_measurements GROUP BY 1) c USING (year)
LEFT JOIN (SELECT CAST(measurement_year AS INTEGER) AS year, COUNT(*) AS n FROM daily_fact GROUP BY 1) f USING (year)""")

STATION_ELEMENT_INVENTORY = _q("""SELECT station_id, element, substr(station_id, 1, 2) AS country_code,
  MIN(measurement_date) AS first_date, MAX(measurement_date) AS last_date, COUNT(*) AS n_obs,
  COUNT(DISTINCT measurement_date) AS n_days
FROM clean_measurements GROUP BY station_id, element""")

STATION_YEAR_COVERAGE = _q("""SELECT station_id, measurement_year, n_days, days_in_year,
  CAST(n_days AS DOUBLE) / CAST(days_in_year AS DOUBLE) AS coverage
FROM (SELECT station_id, measurement_year, COUNT(DISTINCT measurement_date) AS n_days,
  CAST(CASE WHEN (measurement_year % 4 = 0 AND measurement_year % 100 <> 0) OR measurement_year % 400 = 0
       THEN 366 ELSE 365 END AS INTEGER) AS days_in_year
  FROM clean_measurements GROUP BY station_id, measurement_year)""")

# -- quarantine -------------------------------------------------------------------------

_OUTCOMES = f"""SELECT o.*, CASE
    WHEN substr(o.station_id, 1, 2) NOT IN (SELECT code FROM countries) THEN 'country_out_of_scope'
    WHEN NOT {_blank('o.q_flag')} THEN 'quality_flagged'
    WHEN o.element NOT IN {_CORE} THEN 'non_core_element'
    WHEN o.data_value IS NULL THEN 'missing_value'
    WHEN o.data_value = -9999 THEN 'sentinel'
    WHEN o.station_id NOT IN (SELECT station_id FROM clean_stations) THEN 'no_clean_station'
    ELSE 'kept' END AS outcome
  FROM daily_obs o"""

REJECTED_OBSERVATIONS = _q(f"""SELECT station_id, date, element, data_value, m_flag, q_flag, s_flag,
  obs_time, outcome AS reason FROM ({_OUTCOMES}) WHERE outcome <> 'kept'""")

REJECTION_COUNTS = _q(f"""SELECT k.outcome, COALESCE(c.n, 0) AS n_rows,
  CAST(COALESCE(c.n, 0) AS DOUBLE) / CAST((SELECT COUNT(*) FROM daily_obs) AS DOUBLE) AS share
FROM (VALUES ('country_out_of_scope'), ('quality_flagged'), ('non_core_element'), ('missing_value'),
             ('sentinel'), ('no_clean_station'), ('kept')) k(outcome)
LEFT JOIN (SELECT outcome, COUNT(*) AS n FROM ({_OUTCOMES}) GROUP BY outcome) c USING (outcome)""")

STATION_REJECTS = _q(f"""SELECT * FROM (
  SELECT *, CASE
    WHEN NOT (latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180) THEN 'bad_coordinates'
    WHEN {_blank('station_name')} THEN 'blank_name'
    WHEN country_code NOT IN (SELECT code FROM countries) THEN 'country_out_of_scope' END AS reason
  FROM stations) WHERE reason IS NOT NULL""")

STATION_LINE_REJECTS = _q("""SELECT line_no, line, CASE WHEN is_short THEN 'short' ELSE 'bad_number' END AS reason
FROM station_parse WHERE NOT ok""")

ORPHAN_STATION_COUNTS = _q("""SELECT station_id, substr(station_id, 1, 2) AS country_code, COUNT(*) AS n_rows,
  station_id IN (SELECT station_id FROM stations) AS parsed
FROM clean_measurements WHERE station_id NOT IN (SELECT station_id FROM clean_stations)
GROUP BY station_id""")

FACT_DUPLICATE_KEYS = _q("""SELECT f.station_id, f.measurement_date, f.element, COUNT(*) AS n_rows,
  COUNT(DISTINCT f.measurement_value) AS n_values,
  (SELECT COUNT(*) FROM clean_stations s WHERE s.station_id = f.station_id) AS n_station_rows
FROM daily_fact f GROUP BY f.station_id, f.measurement_date, f.element HAVING COUNT(*) > 1""")

REPEATED_STATIONS = _q("""SELECT s.station_id, s.n AS n_station_rows, COALESCE(f.n, 0) AS n_fact_rows,
  COALESCE(f.n, 0) - COALESCE(f.n, 0) // s.n AS extra_fact_rows
FROM (SELECT station_id, COUNT(*) AS n FROM clean_stations GROUP BY station_id HAVING COUNT(*) > 1) s
LEFT JOIN (SELECT station_id, COUNT(*) AS n FROM daily_fact GROUP BY station_id) f USING (station_id)""")

# -- sources, landing and loads ----------------------------------------------------------------

CSV_OBSERVATION_SCAN = _q("""SELECT station_id, date, element, data_value, m_flag, q_flag, s_flag, obs_time
FROM csv_rows""")
CSV_LANDING_STREAM = _q("SELECT * FROM csv_rows")
LAND_STATION_FILE = _q("SELECT * FROM stations")
LAND_OBSERVATION_FILE = _q("""SELECT station_id, date, element, data_value, m_flag, q_flag, s_flag, obs_time
FROM csv_rows WHERE regexp_full_match(file_name, '2025(_[0-9]+)?\\.csv')""")
RAW_ZONE_SCAN = _q("""SELECT * FROM daily_obs
UNION ALL SELECT station_id, date, element, data_value, m_flag, q_flag, s_flag, obs_time
FROM csv_rows WHERE regexp_full_match(file_name, '2025(_[0-9]+)?\\.csv')""")
BACKFILL_YEARS = _q("""SELECT CAST(substr(date, 1, 4) AS INTEGER) AS year, 'skipped' AS status,
  COUNT(*) AS rows
FROM daily_obs GROUP BY 1""")

APPEND_NEW_ROWS_BY_KEY = _q("SELECT * FROM appended_by_key_2024")
APPEND_NEW_ROWS_BY_DATE = _q("""SELECT i.* FROM incoming_2024 i
WHERE i.measurement_date NOT IN (SELECT measurement_date FROM target_2024
                                 WHERE station_id IS NOT NULL AND element IS NOT NULL)""")
LATE_ROWS_BY_STATION = _q("""SELECT station_id, substr(station_id, 1, 2) AS country_code, COUNT(*) AS new_rows,
  MIN(measurement_date) AS first_date, MAX(measurement_date) AS last_date,
  list_sort(list(DISTINCT element)) AS new_elements
FROM appended_by_key_2024 GROUP BY station_id""")
CORRECTED_READINGS = _q("""SELECT * FROM (
  SELECT t.station_id, t.measurement_date, t.element, t.loaded_values, i.incoming_values
  FROM (SELECT station_id, measurement_date, element,
          COALESCE(list_sort(list(DISTINCT data_value) FILTER (WHERE data_value IS NOT NULL)), []) AS loaded_values
        FROM target_2024 GROUP BY 1, 2, 3) t
  JOIN (SELECT station_id, measurement_date, element,
          COALESCE(list_sort(list(DISTINCT data_value) FILTER (WHERE data_value IS NOT NULL)), []) AS incoming_values
        FROM incoming_2024 GROUP BY 1, 2, 3) i
    USING (station_id, measurement_date, element))
WHERE loaded_values <> incoming_values""")
REFRESH_YEAR = _q("SELECT * FROM incoming_2025")
DAILY_REFRESH_AND_REBUILD = _q("SELECT * FROM refreshed_summary")
YEAR_TO_DATE_COMPARISON = _q(f"""SELECT country_name,
  CAST(COALESCE(SUM(n_obs) FILTER (WHERE measurement_year = 2024), 0) AS BIGINT) AS n_obs_2024,
  {_avg('SUM(sum_tenths) FILTER (WHERE measurement_year = 2024)', 'SUM(n_obs) FILTER (WHERE measurement_year = 2024)')} AS avg_tmax_2024,
  CAST(COALESCE(SUM(n_obs) FILTER (WHERE measurement_year = 2025), 0) AS BIGINT) AS n_obs_2025,
  {_avg('SUM(sum_tenths) FILTER (WHERE measurement_year = 2025)', 'SUM(n_obs) FILTER (WHERE measurement_year = 2025)')} AS avg_tmax_2025,
  {_avg('SUM(sum_tenths) FILTER (WHERE measurement_year = 2025)', 'SUM(n_obs) FILTER (WHERE measurement_year = 2025)')}
  - {_avg('SUM(sum_tenths) FILTER (WHERE measurement_year = 2024)', 'SUM(n_obs) FILTER (WHERE measurement_year = 2024)')} AS change_c
FROM refreshed_summary
WHERE element = 'TMAX' AND measurement_year IN (2024, 2025) AND month(measurement_date) <= 6
GROUP BY country_name""")

# -- climate indicators --------------------------------------------------------------------

_STATION_DAYS = """SELECT country_name, station_id, measurement_date, measurement_year, measurement_month,
  MAX(measurement_value) FILTER (WHERE element = 'TMAX') AS tmax_c,
  MIN(measurement_value) FILTER (WHERE element = 'TMIN') AS tmin_c
FROM daily_fact WHERE element IN ('TMAX', 'TMIN')
GROUP BY country_name, station_id, measurement_date, measurement_year, measurement_month"""

DAILY_TEMPERATURE_RANGE = _q(f"""SELECT country_name, measurement_year, measurement_month,
  COUNT(*) AS n_station_days,
  {_avg('SUM(CAST(round(tmax_c * 10) AS BIGINT) - CAST(round(tmin_c * 10) AS BIGINT))', 'COUNT(*)')}
    AS avg_range_c
FROM ({_STATION_DAYS}) WHERE tmax_c IS NOT NULL AND tmin_c IS NOT NULL
GROUP BY country_name, measurement_year, measurement_month""")

HEAT_DAYS_BY_COUNTRY = _q(f"""SELECT country_name, measurement_year, COUNT(*) AS n_station_days,
  COUNT(*) FILTER (WHERE tmax_c >= 35.0) AS heat_days,
  CAST(COUNT(*) FILTER (WHERE tmax_c >= 35.0) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS heat_share
FROM ({_STATION_DAYS}) WHERE tmax_c IS NOT NULL
GROUP BY country_name, measurement_year""")

ROLLING_COUNTRY_TMAX = _q(f"""SELECT country_name, measurement_date,
  CAST(SUM(n) OVER w AS BIGINT) AS n_obs_window,
  {_avg('SUM(t) OVER w', 'SUM(n) OVER w')} AS avg_tmax_window_c
FROM (SELECT country_name, measurement_date, SUM(n_obs) AS n, SUM(sum_tenths) AS t
      FROM daily_summary WHERE element = 'TMAX' GROUP BY country_name, measurement_date)
WINDOW w AS (PARTITION BY country_name ORDER BY measurement_date
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)""")

STATION_FRESHNESS = _q("""SELECT station_id, ANY_VALUE(country_code) AS country_code,
  MIN(measurement_date) AS first_date, MAX(measurement_date) AS last_date, COUNT(*) AS n_rows,
  CAST(datediff('day', MAX(measurement_date), (SELECT MAX(measurement_date) FROM measurements)) AS INTEGER)
    AS days_behind
FROM measurements GROUP BY station_id""")

SNOW_SEASON_SUMMARY = _q("""SELECT country_name, season_start_year, COUNT(*) AS n_station_days,
  COUNT(*) FILTER (WHERE depth_mm > 0) AS snow_cover_days,
  COUNT(*) FILTER (WHERE snow_mm > 0) AS snowfall_days,
  MAX(depth_mm) AS max_depth_mm, MAX(snow_mm) AS max_daily_snowfall_mm
FROM (SELECT country_name, station_id, measurement_date,
        CASE WHEN measurement_month >= 7 THEN measurement_year ELSE measurement_year - 1 END
          AS season_start_year,
        MAX(measurement_value) FILTER (WHERE element = 'SNOW') AS snow_mm,
        MAX(measurement_value) FILTER (WHERE element = 'SNWD') AS depth_mm
      FROM daily_fact WHERE element IN ('SNOW', 'SNWD')
      GROUP BY country_name, station_id, measurement_date, season_start_year)
GROUP BY country_name, season_start_year""")

STORED_DASHBOARD = _q(f"""SELECT 'country' AS tile, country_name, continent, CAST(NULL AS BIGINT) AS measurement_year,
  CAST(SUM(n_obs) AS BIGINT) AS n_obs, {_avg('SUM(sum_tenths)', 'SUM(n_obs)')} AS avg_tmax_c
FROM refreshed_summary WHERE element = 'TMAX' GROUP BY country_name, continent
UNION ALL
SELECT 'continent_year', NULL, continent, measurement_year,
  CAST(SUM(n_obs) AS BIGINT), {_avg('SUM(sum_tenths)', 'SUM(n_obs)')}
FROM refreshed_summary WHERE element = 'TMAX' GROUP BY continent, measurement_year""")

_STATION_DAYS = """SELECT station_id, measurement_date, MIN(country_name) AS country_name, MIN(continent) AS continent,
  MAX(measurement_value) FILTER (WHERE element = 'TMAX') AS tmax_c,
  MIN(measurement_value) FILTER (WHERE element = 'TMIN') AS tmin_c,
  MAX(measurement_value) FILTER (WHERE element = 'PRCP') AS prcp_mm,
  MAX(measurement_value) FILTER (WHERE element = 'SNOW') AS snow_mm,
  MAX(measurement_value) FILTER (WHERE element = 'SNWD') AS snwd_mm
FROM daily_fact GROUP BY station_id, measurement_date"""
STATION_DAY_TABLE = _q(_STATION_DAYS)

APPLY_REISSUED_YEAR = _q("""SELECT t.* FROM target_2024 t
WHERE NOT EXISTS (SELECT 1 FROM incoming_2024 i WHERE i.station_id IS NOT DISTINCT FROM t.station_id
  AND i.measurement_date IS NOT DISTINCT FROM t.measurement_date AND i.element IS NOT DISTINCT FROM t.element)
UNION ALL SELECT * FROM incoming_2024""")

STATION_HISTORY = _q("SELECT * FROM measurements WHERE station_id = 'USZ00000001'")

STATION_ANOMALIES = _q(f"""SELECT station_id, country_code, measurement_date, element, measurement_value, unit,
  n AS n_obs, CAST(s AS DOUBLE) / (10.0 * n) AS mean_value,
  sqrt(CAST(n * q - s * s AS DOUBLE) / (CAST(n AS DOUBLE) * (n - 1))) / 10.0 AS sd_value,
  (measurement_value - CAST(s AS DOUBLE) / (10.0 * n))
    / (sqrt(CAST(n * q - s * s AS DOUBLE) / (CAST(n AS DOUBLE) * (n - 1))) / 10.0) AS deviation_sd
FROM (SELECT *, CAST({_TENTHS} AS HUGEINT) AS t, COUNT(*) OVER g AS n, SUM(CAST({_TENTHS} AS HUGEINT)) OVER g AS s,
        SUM(CAST({_TENTHS} AS HUGEINT) * {_TENTHS}) OVER g AS q
      FROM clean_measurements WINDOW g AS (PARTITION BY station_id, element, measurement_month))
WHERE (n - 1) * (n * t - s) * (n * t - s) > 9 * n * (n * q - s * s)""")

_MONTHLY_MEANS = f"""SELECT station_id, year(measurement_date) AS y, month(measurement_date) AS m, element, AVG(v) AS mean
FROM (SELECT station_id, measurement_date, 'TMAX' AS element, tmax_c AS v FROM ({_STATION_DAYS})
      UNION ALL SELECT station_id, measurement_date, 'TMIN', tmin_c FROM ({_STATION_DAYS}))
WHERE v IS NOT NULL GROUP BY station_id, y, m, element"""

GRIDDED_TEMPERATURE_ANOMALY = _q(f""", monthly AS ({_MONTHLY_MEANS}),
normals AS (SELECT station_id, m, element, AVG(mean) AS normal FROM monthly
            WHERE y BETWEEN 2020 AND 2024 GROUP BY station_id, m, element HAVING COUNT(*) = 5),
cells AS (SELECT DISTINCT station_id, least(floor((latitude + 90) / 5), 35) AS r,
            floor((CASE WHEN longitude = 180 THEN -180 ELSE longitude END + 180) / 5) AS l FROM clean_stations),
placed AS (SELECT y, m, element, station_id, r, l, mean - normal AS a
           FROM monthly JOIN normals USING (station_id, m, element) JOIN cells USING (station_id)),
by_cell AS (SELECT y, m, element, AVG(a) AS a, cos(radians(r * 5 - 87.5)) AS w FROM placed GROUP BY y, m, element, r, l)
SELECT y AS measurement_year, m AS measurement_month, element, n_stations, COUNT(*) AS n_cells,
  SUM(a * w) / SUM(w) AS anomaly_c
FROM by_cell JOIN (SELECT y, m, element, COUNT(DISTINCT station_id) AS n_stations FROM placed GROUP BY y, m, element)
  USING (y, m, element)
GROUP BY y, m, element, n_stations""")


def _near(km: int) -> str:
    """Pairs of stations at most ``km`` apart, every one compared with all others."""
    return f"""near AS (SELECT DISTINCT a.station_id, b.station_id AS other FROM clean_stations a, clean_stations b
  WHERE a.station_id <> b.station_id AND 2 * 6371.0 * asin(sqrt(least(1.0,
    pow(sin(radians(b.latitude - a.latitude) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude))
      * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= {km})"""


GAP_FILLED_TMAX = _q(f""", {_near(500)},
days AS MATERIALIZED (SELECT station_id, measurement_date AS d, tmax_c FROM ({_STATION_DAYS}) WHERE tmax_c IS NOT NULL),
normals AS (SELECT station_id, month(d) AS m, AVG(tmax_c) AS normal FROM days GROUP BY station_id, m),
departures AS (SELECT days.station_id AS other, d, tmax_c - normal AS v
               FROM days JOIN normals n ON n.station_id = days.station_id AND n.m = month(d)),
calendar AS (SELECT station_id, CAST(unnest(generate_series(MIN(d), MAX(d), INTERVAL 1 DAY)) AS DATE) AS d
             FROM days GROUP BY station_id),
gaps AS (SELECT * FROM calendar ANTI JOIN days USING (station_id, d)),
around AS (SELECT station_id, d, COUNT(*) AS n, AVG(v) AS v
           FROM gaps JOIN near USING (station_id) JOIN departures USING (other, d) GROUP BY station_id, d)
SELECT station_id, d AS measurement_date, tmax_c, false AS estimated, CAST(0 AS BIGINT) AS n_neighbours FROM days
UNION ALL
SELECT g.station_id, g.d, normal + coalesce(v, 0), true, coalesce(n, 0)
FROM gaps g LEFT JOIN normals n ON n.station_id = g.station_id AND n.m = month(g.d)
  LEFT JOIN around a ON a.station_id = g.station_id AND a.d = g.d""")

STATION_BREAKS = _q(f""", {_near(1200)},
monthly AS MATERIALIZED (SELECT * FROM ({_MONTHLY_MEANS}) WHERE element = 'TMAX'),
departures AS (SELECT station_id, y, m, mean - AVG(mean) OVER (PARTITION BY station_id, m) AS v FROM monthly),
series AS (SELECT a.station_id, a.y, a.m, a.v - AVG(b.v) AS d
           FROM departures a JOIN near USING (station_id) JOIN departures b ON (b.station_id, b.y, b.m) = (other, a.y, a.m)
           GROUP BY a.station_id, a.y, a.m, a.v),
scaled AS (SELECT *, (d - AVG(d) OVER s) / stddev_samp(d) OVER s AS z, COUNT(*) OVER s AS n FROM series
           WINDOW s AS (PARTITION BY station_id)),
splits AS (SELECT b.station_id, b.n, make_date(b.y, b.m, 1) AS month,
             COUNT(*) FILTER (WHERE (a.y, a.m) < (b.y, b.m)) AS k,
             AVG(a.z) FILTER (WHERE (a.y, a.m) < (b.y, b.m)) AS z1, AVG(a.z) FILTER (WHERE (a.y, a.m) >= (b.y, b.m)) AS z2,
             AVG(a.d) FILTER (WHERE (a.y, a.m) >= (b.y, b.m)) - AVG(a.d) FILTER (WHERE (a.y, a.m) < (b.y, b.m)) AS shift
           FROM scaled a JOIN scaled b USING (station_id) GROUP BY b.station_id, b.n, b.y, b.m),
scores AS (SELECT *, k * z1 * z1 + (n - k) * z2 * z2 AS score FROM splits WHERE k >= 12 AND n - k >= 12)
SELECT station_id, n AS n_months, month AS break_month, shift AS shift_c, score, score >= 10 AS is_break
FROM scores QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY round(score, 9) DESC, month) = 1""")

SUMMARY_AFTER_APPEND = _q(f""", new_2025 AS (
  SELECT i.* FROM ({_project("csv_rows")} AND date BETWEEN '20250101' AND '20251231') i
  WHERE NOT EXISTS (SELECT 1 FROM measurements t WHERE t.station_id = i.station_id
    AND t.measurement_date = i.measurement_date AND t.element = i.element)),
appended AS (SELECT * FROM measurements UNION ALL SELECT * FROM appended_by_key_2024 UNION ALL SELECT * FROM new_2025)
{_summary(f"({_fact(f'({_clean("appended")})')})")}""")
