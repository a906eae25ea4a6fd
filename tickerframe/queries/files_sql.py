"""DuckDB reference SQL for the price file queries."""

from tickerframe.queries.inputs_sql import (
    CUTOFF_DATE,
    DAILY_RETURN,
    FEATURES_CTE,
    FILLED_CTE,
)
from tickerframe.queries.rankings_sql import RETURN_STATISTICS

_QUOTED_PATTERN = '"(?:[^"]|"")*'
_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}"?)?[^,\n]*'
_CLOSED_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}")?(?:[^",\n][^,\n]*)?'
_NULL_MARKERS = "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None')"

_FILES_CTE = rf"""
texts AS (
    SELECT file_path,
           CASE WHEN file_path LIKE '%.txt' AND file_path NOT LIKE '.%' AND NOT contains(file_path, '/')
                THEN file_path[:-5] END AS ticker,
           replace(regexp_replace(file_text, '^' || chr(65279), ''), chr(13) || chr(10), chr(10)) AS body
    FROM price_files),
quoted AS (
    SELECT *, [regexp_extract_all(',' || line, ',({_FIELD_PATTERN})', 1)
               FOR line IN regexp_extract_all(body, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*') IF line <> ''] AS lines
    FROM texts),
parsed AS (
    SELECT * REPLACE (
        [[CASE WHEN field LIKE '"%' THEN replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\1'), '""', '"')
               ELSE field END FOR field IN line] FOR line IN lines] AS lines)
    FROM quoted),
files AS (
    SELECT file_path, ticker, lines[1] AS header, lines[2:] AS records,
           CASE WHEN ticker IS NULL THEN 'ignored'
                WHEN body IS NULL THEN 'unreadable'
                WHEN len(lines) = 0 THEN 'empty'
                WHEN NOT list_contains(lines[1], 'Date') THEN 'no_date'
                WHEN list_max([len(line) FOR line IN lines]) > len(lines[1]) THEN 'malformed'
                WHEN NOT regexp_full_match(body, '{_CLOSED_FIELD_PATTERN}(?:[,\n]{_CLOSED_FIELD_PATTERN})*') THEN 'malformed'
                ELSE 'ok' END AS status
    FROM parsed),
records AS (
    SELECT ticker, header, generate_subscripts(records, 1) AS record_no, unnest(records) AS fields
    FROM files
    WHERE status = 'ok')"""


def _text_field(name: str) -> str:
    return f"nullif(fields[list_position(header, '{name}')], '')"


def _numeric_field(name: str) -> str:
    number = f"try_cast(trim({_text_field(name)}) AS DOUBLE)"
    is_decimal = rf"regexp_full_match({_text_field(name)}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    return f"CASE WHEN {is_decimal} AND isfinite({number}) THEN {number} END"


_TRADE_DATE = rf"""
    CASE WHEN regexp_full_match({_text_field("Date")}, '\d{{4}}-\d\d-\d\d') AND {_text_field("Date")} >= '0001'
         THEN try_cast({_text_field("Date")} AS DATE) END"""

PRICES_CTE = f"""{_FILES_CTE},
prices AS (
    SELECT ticker, record_no, {_TRADE_DATE} AS trade_date,
           {_numeric_field("Open")} AS open_price, {_numeric_field("High")} AS high_price, {_numeric_field("Low")} AS low_price,
           {_numeric_field("Close")} AS close_price, {_numeric_field("Volume")} AS volume, {_text_field("Venue")} AS venue
    FROM records)"""

_PANEL_CTE = f"""{PRICES_CTE},
panel AS (
    SELECT * EXCLUDE (record_no)
    FROM prices
    WHERE trade_date IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY ticker, trade_date))"""

AUDIT_PRICE_FILES = f"""
WITH {_FILES_CTE}
SELECT file_path, ticker, status,
       CASE WHEN status = 'ok' THEN len(header)::INTEGER END AS n_columns,
       CASE WHEN status = 'ok' THEN len(records) END AS n_records
FROM files"""

FILE_MISSING_VALUES = f"""
WITH {_FILES_CTE},
names AS (SELECT DISTINCT unnest(header) AS name FROM files WHERE status = 'ok'),
cells AS (
    SELECT *, unnest((SELECT list(name) FROM names WHERE name NOT IN ('', 'Date'))) AS column_name
    FROM records)
SELECT ticker, column_name, count(*) AS n_records,
       count(*) FILTER (coalesce(fields[list_position(header, column_name)], '')
                        IN {_NULL_MARKERS}) AS n_missing
FROM cells
GROUP BY ticker, column_name"""

FILE_COLUMN_COVERAGE = f"""
WITH {_FILES_CTE},
layouts AS (
    SELECT list_sort(list_distinct([name FOR name IN header IF name NOT IN ('', 'Date')])) AS names, len(records) AS n
    FROM files
    WHERE status = 'ok'),
holders AS (
    SELECT column_name, count(DISTINCT names) AS n_layouts, count(*) AS n_files,
           ((SELECT sum(n) FROM layouts) - sum(n))::BIGINT AS n_absent
    FROM (SELECT *, unnest(names) AS column_name FROM layouts)
    GROUP BY column_name)
SELECT holders.*, coalesce(sum(n_missing), 0)::BIGINT AS n_missing
FROM holders LEFT JOIN ({FILE_MISSING_VALUES}) USING (column_name)
GROUP BY ALL"""

FILE_DATE_CHECK = f"""
WITH {_FILES_CTE}
SELECT ticker, record_no, {_text_field("Date")} AS date_text,
       CASE WHEN date_text IS NULL THEN 'missing' ELSE 'invalid' END AS problem
FROM records
WHERE {_TRADE_DATE} IS NULL"""

LOAD_PRICE_FILES = f"WITH {PRICES_CTE} SELECT * FROM prices"

EXPLORE_PRICE_FILES = f"""
WITH {_PANEL_CTE}, {FILLED_CTE},
returns AS (SELECT *, {DAILY_RETURN} AS daily_return FROM filled WHERE trade_date >= {CUTOFF_DATE}),
{RETURN_STATISTICS}
SELECT 'highest_mean_return' AS finding, ticker, NULL AS trade_month, mean_return AS figure FROM highest
UNION ALL
SELECT 'most_volatile_month', ticker, trade_month, volatility FROM most_volatile"""

PREPARE_FEATURES_FROM_FILES = (
    f"WITH {_PANEL_CTE}, {FEATURES_CTE} SELECT * FROM features"
)

# After gap filling, an extra column is null only if it is null in all of the file's dated, deduplicated records.
USABLE_FILE_RECORDS = f"""
WITH {_PANEL_CTE}, {FEATURES_CTE},
further AS (
    SELECT DISTINCT * FROM (SELECT ticker, unnest(header) AS name FROM files WHERE status = 'ok')
    WHERE name NOT IN ('', 'Date', 'Open', 'High', 'Low', 'Close', 'Volume', 'Venue')),
judged AS (
    SELECT ticker, record_no,
           CASE WHEN trade_date IS NULL THEN 'undated'
                WHEN record_no < max(record_no) OVER (PARTITION BY ticker, trade_date) THEN 'superseded'
                WHEN trade_date < {CUTOFF_DATE} THEN 'too_old'
                ELSE coalesce(complete, 'incomplete') END AS fate
    FROM prices LEFT JOIN (SELECT ticker, trade_date, 'complete' AS complete FROM features WHERE COLUMNS(*) IS NOT NULL)
        USING (ticker, trade_date)),
valued AS (
    SELECT DISTINCT ticker, name
    FROM judged JOIN records USING (ticker, record_no) JOIN further USING (ticker)
    WHERE fate NOT IN ('undated', 'superseded') AND fields[list_position(header, name)] NOT IN {_NULL_MARKERS}),
scopes AS (SELECT ticker, unnest(['file', 'folder']) AS column_scope FROM (SELECT DISTINCT ticker FROM prices)),
lacking AS (
    SELECT DISTINCT scopes.*, true AS lacks
    FROM scopes JOIN further ON column_scope = 'folder' OR further.ticker = scopes.ticker
        ANTI JOIN valued ON valued.ticker = scopes.ticker AND valued.name = further.name)
SELECT ticker, column_scope, count(*) AS n_records,
       count(*) FILTER (fate = 'undated') AS n_undated,
       count(*) FILTER (fate = 'superseded') AS n_superseded,
       count(*) FILTER (fate = 'too_old') AS n_too_old,
       count(*) FILTER (fate = 'incomplete') AS n_incomplete,
       count(*) FILTER (fate = 'complete' AND lacks) AS n_lacking_further,
       count(*) FILTER (fate = 'complete' AND lacks IS NULL) AS n_usable
FROM judged JOIN scopes USING (ticker) LEFT JOIN lacking USING (ticker, column_scope)
GROUP BY ticker, column_scope"""
