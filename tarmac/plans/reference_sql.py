"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over views named `ontime`, `ontime_eval`
and `ontime_lines` (the landed tables), written independently of the Spark
code so the two can be compared row for row. Shared pieces are composed
from the fragments below.
"""

from __future__ import annotations

from tarmac.schema import (
    ALL,
    CATEGORY_COLUMNS,
    LABEL,
    MODEL_COLUMNS,
    NUMERIC_MODEL_COLUMNS,
    RECORD_FIELDS,
    STANDARD_HEADER,
)

_INT = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"
_DOUBLE = (
    "CASE WHEN {c} = 'NaN' THEN 'NaN'::DOUBLE "
    "WHEN regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST({c} AS DOUBLE) END"
)


def _typed_field(name: str, kind: str) -> str:
    c = f'"{name}"'
    if kind == "int":
        return f"{_INT.format(c=c)} AS {c}"
    if kind == "double":
        return f"{_DOUBLE.format(c=c)} AS {c}"
    return c


def _typed(table: str) -> str:
    fields = ",\n  ".join(_typed_field(n, k) for n, k in RECORD_FIELDS)
    return f"SELECT source_file, landed_at,\n  {fields}\nFROM {table}"


def _quoted(columns: list[str]) -> str:
    return ", ".join(f'"{c}"' for c in columns)


_MINUTES = '"{c}" % 100 + ("{c}" // 100) * 60'
_PROJECTED = f"SELECT {_quoted(MODEL_COLUMNS)} FROM typed"
_COMPLETE = " AND ".join([f'"{c}" IS NOT NULL' for c in MODEL_COLUMNS] + [f'NOT isnan("{LABEL}")'])
_NAMED = " AND ".join(f"\"{c}\" <> 'NA'" for c in CATEGORY_COLUMNS)


def _clean(table: str) -> str:
    cols = ", ".join(
        f'CAST({_MINUTES.format(c=c)} AS INTEGER) AS "{c}"' if c in ("DepTime", "CRSDepTime", "CRSArrTime") else f'"{c}"'
        for c in MODEL_COLUMNS
    )
    return f"SELECT {cols} FROM ({_typed(table)}) t WHERE {_COMPLETE} AND {_NAMED}"


PARSE_FIXED_SCHEMA_SQL = _typed("ontime")

PROJECT_COLUMNS_SQL = f"WITH typed AS ({_typed('ontime')}) {_PROJECTED}"

DROP_INCOMPLETE_SQL = f"WITH typed AS ({_typed('ontime')}) {_PROJECTED} WHERE {_COMPLETE}"

DROP_SENTINEL_SQL = f"WITH typed AS ({_typed('ontime')}) {_PROJECTED} WHERE {_NAMED.replace(' AND ', ' AND ')}"

CLEAN_FLIGHTS_SQL = _clean("ontime")

REQUIRE_ROWS_SQL = f"SELECT count(*)::BIGINT AS rows FROM ({_clean('ontime')})"


def _funnel(table: str) -> str:
    return (
        f"SELECT '{table}' AS source_table, stage, rows FROM ("
        f"SELECT count(*)::BIGINT AS \"read\", count(*) FILTER (WHERE {_COMPLETE})::BIGINT AS complete, "
        f"count(*) FILTER (WHERE {_COMPLETE} AND {_NAMED})::BIGINT AS no_sentinel FROM ({_typed(table)})"
        f") UNPIVOT (rows FOR stage IN (\"read\", complete, no_sentinel))"
    )


CLEANING_FUNNEL_SQL = f"{_funnel('ontime')} UNION ALL {_funnel('ontime_eval')}"

HHMM_TO_MINUTES_SQL = (
    f"WITH typed AS ({_typed('ontime')}), v AS ("
    'SELECT DISTINCT hhmm FROM (SELECT "DepTime" AS hhmm FROM typed UNION ALL SELECT "CRSDepTime" FROM typed '
    'UNION ALL SELECT "CRSArrTime" FROM typed) WHERE hhmm IS NOT NULL) '
    "SELECT hhmm, CAST(hhmm % 100 + (hhmm // 100) * 60 AS INTEGER) AS minutes FROM v"
)


def _malformed() -> str:
    numeric = [(n, k) for n, k in RECORD_FIELDS if k in ("int", "double")]
    parts = []
    for n, k in numeric:
        parsed = (_INT if k == "int" else _DOUBLE).format(c=f'"{n}"')
        parts.append(
            f"SELECT source_file, '{n}' AS field, \"{n}\" AS text FROM ontime "
            f"WHERE \"{n}\" IS NOT NULL AND \"{n}\" <> 'NA' AND ({parsed}) IS NULL"
        )
    bad = " UNION ALL ".join(parts)
    return (
        f"WITH bad AS ({bad}), per_file AS (SELECT source_file, count(*)::BIGINT AS n_rows FROM ontime GROUP BY 1) "
        "SELECT b.source_file, b.field, count(*)::BIGINT AS n_malformed, any_value(p.n_rows) AS n_rows, "
        "min(b.text COLLATE \"binary\") AS example FROM bad b JOIN per_file p USING (source_file) GROUP BY 1, 2"
    )


MALFORMED_FIELD_COUNTS_SQL = _malformed()

_NAMES_SORTED = "[" + ", ".join(f"'{n}'" for n, _ in sorted(RECORD_FIELDS)) + "]"

CSV_HEADER_CHECK_SQL = (
    "SELECT source_file, line AS first_line, "
    f"CASE WHEN list_sort(string_split(line, ',')) = list_sort({_NAMES_SORTED}) THEN 'reordered' ELSE 'missing' END AS kind "
    f"FROM ontime_lines WHERE line_no = 1 AND line <> '{STANDARD_HEADER}'"
)

_FIELDS = (
    "CASE WHEN line = '' THEN 0 ELSE "
    "length(regexp_replace(line, '(^|,)\"([^\"]|\"\")*(\"|$)', '\\1q', 'g')) "
    "- length(replace(regexp_replace(line, '(^|,)\"([^\"]|\"\")*(\"|$)', '\\1q', 'g'), ',', '')) + 1 END"
)

CSV_LINE_SHAPE_COUNTS_SQL = (
    f"WITH l AS (SELECT source_file, line_no, line, {_FIELDS} AS fields FROM ontime_lines) "
    "SELECT source_file, count(*)::BIGINT AS lines, "
    "count(*) FILTER (WHERE line_no = 1)::BIGINT AS header_lines, "
    "count(*) FILTER (WHERE line_no <> 1 AND line = '')::BIGINT AS empty_lines, "
    "count(*) FILTER (WHERE line_no <> 1 AND line <> '' AND fields = 29)::BIGINT AS full_lines, "
    "count(*) FILTER (WHERE line_no <> 1 AND line <> '' AND fields < 29)::BIGINT AS short_lines, "
    "count(*) FILTER (WHERE line_no <> 1 AND line <> '' AND fields > 29)::BIGINT AS long_lines "
    "FROM l GROUP BY source_file"
)

_KEY_TEXT = " || '|' || ".join(f'CAST("{c}" AS VARCHAR)' for c in MODEL_COLUMNS if c != LABEL)

KEYED_TRAIN_TEST_SPLIT_SQL = (
    f"SELECT *, CASE WHEN CAST(('0x' || substr(md5('42:' || {_KEY_TEXT}), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.3 "
    f"THEN 'test' ELSE 'train' END AS side FROM ({_clean('ontime')})"
)


def _dictionary(table: str) -> str:
    stacked = " UNION ALL ".join(f"SELECT '{c}' AS \"column\", \"{c}\" AS value FROM c" for c in CATEGORY_COLUMNS)
    return (
        f"WITH c AS ({_clean(table)}), s AS ({stacked}), n AS (SELECT \"column\", value, count(*)::BIGINT AS n FROM s GROUP BY 1, 2) "
        "SELECT \"column\", value, n, "
        "CAST(row_number() OVER (PARTITION BY \"column\" ORDER BY n DESC, value COLLATE \"binary\") - 1 AS DOUBLE) AS cat_index FROM n"
    )


INDEX_CATEGORIES_SQL = _dictionary("ontime")


def _indexed(table: str) -> str:
    joins = " ".join(
        f"LEFT JOIN (SELECT value AS \"{c}\", cat_index AS \"{c}_cat\" FROM d WHERE \"column\" = '{c}') USING (\"{c}\")"
        for c in CATEGORY_COLUMNS
    )
    return f"WITH d AS ({_dictionary('ontime')}), c AS ({_clean(table)}) SELECT * FROM c {joins}"


ASSEMBLE_FEATURES_SQL = (
    f"SELECT \"{LABEL}\", [{', '.join(f'CAST(\"{c}\" AS DOUBLE)' for c in ALL)}] AS features FROM ({_indexed('ontime')})"
)

FEATURE_MOMENTS_SQL = " UNION ALL ".join(
    f"SELECT {i} AS position, '{c}' AS feature, avg(\"{c}\") AS mean, coalesce(stddev_samp(\"{c}\"), 0) AS stddev "
    f"FROM ({_indexed('ontime')})"
    for i, c in enumerate(ALL)
)


def _unseen() -> str:
    parts = []
    for c in CATEGORY_COLUMNS:
        parts.append(
            f"SELECT '{c}' AS \"column\", e.\"{c}\" AS value, count(*)::BIGINT AS n, "
            f"(SELECT count(DISTINCT \"{c}\") FROM t)::DOUBLE AS assigned_index "
            f"FROM e WHERE e.\"{c}\" NOT IN (SELECT \"{c}\" FROM t) GROUP BY 1, 2"
        )
    return f"WITH t AS ({_clean('ontime')}), e AS ({_clean('ontime_eval')}) " + " UNION ALL ".join(parts)


UNSEEN_CATEGORY_COUNTS_SQL = _unseen()


def _correlations() -> str:
    names = ALL + [LABEL]
    parts = []
    for a in names:
        for b in names:
            if a == b:
                expr = "1.0::DOUBLE"
            else:
                expr = (
                    f"CASE WHEN stddev_samp(\"{a}\") = 0 OR stddev_samp(\"{b}\") = 0 THEN NULL "
                    f"ELSE greatest(-1.0, least(1.0, corr(\"{a}\", \"{b}\"))) END"
                )
            source = "" if a == b else " FROM x"
            parts.append(f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, {expr} AS corr{source}")
    return f"WITH x AS ({_indexed('ontime')}) " + " UNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = _correlations()


def _quartiles() -> str:
    parts = []
    for c in NUMERIC_MODEL_COLUMNS:
        parts.append(
            f"SELECT '{c}' AS \"column\", any_value(n) AS n, "
            f"max(CASE WHEN rn = CAST(ceil(n * 0.25) AS BIGINT) THEN v END)::DOUBLE AS q1, "
            f"max(CASE WHEN rn = CAST(ceil(n * 0.75) AS BIGINT) THEN v END)::DOUBLE AS q3 "
            f"FROM (SELECT \"{c}\" AS v, row_number() OVER (ORDER BY \"{c}\") AS rn, count(*) OVER ()::BIGINT AS n FROM c)"
        )
    return f"WITH c AS ({_clean('ontime')}) " + " UNION ALL ".join(parts)


EXACT_QUARTILES_SQL = _quartiles()

DELAY_BY_DEPARTURE_HOUR_SQL = (
    f'SELECT CAST(floor("CRSDepTime" / 60) AS INTEGER) AS hour, "UniqueCarrier", count(*)::BIGINT AS flights, '
    f'avg("ArrDelay")::DOUBLE AS mean_arr_delay FROM ({_clean("ontime")}) GROUP BY 1, 2'
)

_FIELD_LIST = ", ".join(f'"{name}"' for name, _ in RECORD_FIELDS)

RESENT_FILE_CHECK_SQL = f"""
WITH sent AS (SELECT source_file, landed_at, to_json([{_FIELD_LIST}]) AS record FROM ontime),
firsts AS (SELECT record, source_file, min(landed_at) AS landed_at FROM sent GROUP BY ALL),
marked AS (
  SELECT *, EXISTS (
    SELECT 1 FROM firsts f WHERE f.record = s.record AND f.source_file <> s.source_file AND f.landed_at < s.landed_at
  ) AS resent FROM sent s
)
SELECT source_file, count(*)::BIGINT AS records, count(DISTINCT record)::BIGINT AS distinct_records,
  count(*) FILTER (resent)::BIGINT AS resent_records, count(*) FILTER (resent) / count(*) AS resent_share
FROM marked GROUP BY source_file"""

_SHARES_UPTO = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", max(abs(upto_old - upto_new)) AS distance FROM (
  SELECT sum(old) OVER (ORDER BY v) / sum(old) OVER () AS upto_old, sum(new) OVER (ORDER BY v) / sum(new) OVER () AS upto_new FROM (
    SELECT v, sum(old) AS old, sum(new) AS new FROM (
      SELECT "{c}" AS v, 1 AS old, 0 AS new FROM training UNION ALL SELECT "{c}", 0, 1 FROM evaluation) GROUP BY v))"""
    for c in NUMERIC_MODEL_COLUMNS
)
_SHARES_OF = " UNION ALL ".join(
    f"""SELECT '{c}', sum(abs(coalesce(a.share, 0) - coalesce(b.share, 0))) / 2 FROM
  (SELECT "{c}" AS v, count(*) / (SELECT count(*) FROM training) AS share FROM training GROUP BY 1) a FULL JOIN
  (SELECT "{c}" AS v, count(*) / (SELECT count(*) FROM evaluation) AS share FROM evaluation GROUP BY 1) b ON a.v = b.v"""
    for c in CATEGORY_COLUMNS
)
FEATURE_DRIFT_SQL = f"""
WITH training AS MATERIALIZED ({_clean("ontime")}), evaluation AS MATERIALIZED ({_clean("ontime_eval")}),
distances AS ({_SHARES_UPTO} UNION ALL {_SHARES_OF})
SELECT "column", (SELECT count(*) FROM training) AS n_train, (SELECT count(*) FROM evaluation) AS n_eval, distance FROM distances"""


def reference_queries() -> dict[str, str]:
    """Query name to reference SQL, for the jobs the SQL above states exactly."""
    return {
        "parse_fixed_schema": PARSE_FIXED_SCHEMA_SQL,
        "project_columns": PROJECT_COLUMNS_SQL,
        "drop_incomplete": DROP_INCOMPLETE_SQL,
        "drop_sentinel": DROP_SENTINEL_SQL,
        "clean_flights": CLEAN_FLIGHTS_SQL,
        "cleaning_funnel": CLEANING_FUNNEL_SQL,
        "require_rows": REQUIRE_ROWS_SQL,
        "hhmm_to_minutes": HHMM_TO_MINUTES_SQL,
        "malformed_field_counts": MALFORMED_FIELD_COUNTS_SQL,
        "csv_header_check": CSV_HEADER_CHECK_SQL,
        "csv_line_shape_counts": CSV_LINE_SHAPE_COUNTS_SQL,
        "keyed_train_test_split": KEYED_TRAIN_TEST_SPLIT_SQL,
        "index_categories": INDEX_CATEGORIES_SQL,
        "assemble_features": ASSEMBLE_FEATURES_SQL,
        "feature_moments": FEATURE_MOMENTS_SQL,
        "unseen_category_counts": UNSEEN_CATEGORY_COUNTS_SQL,
        "correlation_matrix": CORRELATION_MATRIX_SQL,
        "exact_quartiles": EXACT_QUARTILES_SQL,
        "delay_by_departure_hour": DELAY_BY_DEPARTURE_HOUR_SQL,
        "feature_drift": FEATURE_DRIFT_SQL,
        "resent_file_check": RESENT_FILE_CHECK_SQL,
    }
