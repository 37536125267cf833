"""DuckDB text of the normalised declarations, shared by the reference SQL of the reports.

The reports' own reference SQL (constants named ``*_SQL`` beside each report)
starts with ``WITH L AS (<DECLARATIONS_SQL>)`` and runs over DuckDB views named
like the tables.  Tests run both engines and compare the results.
"""

from tradeflow.schema import AMOUNT_COLUMNS, LINE_COLUMNS, NULL_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _amount(c: str) -> str:
    v = f"replace({_tok(c)}, ',', '.')"
    return (f"CASE WHEN regexp_full_match({v}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"THEN TRY_CAST({v} AS DOUBLE) END")


def _dd() -> str:
    p = f"lpad({_tok('DD')}, 8, '0')"
    return f"CASE WHEN regexp_full_match({p}, '[0-9]{{8}}') AND {p} <> '00000000' THEN {p} END"


def _col(c: str) -> str:
    if c in AMOUNT_COLUMNS:
        return f"{_amount(c)} AS {c}"
    if c == "DD":
        return f"{_dd()} AS DD"
    return f"{_tok(c)} AS {c}"


DECLARATIONS_SQL = (
    "SELECT *, TRY_STRPTIME(DD, '%d%m%Y')::DATE AS fecha, TRY_CAST(substr(DD, 5, 4) AS INTEGER) AS ano FROM ("
    "SELECT src_file, src_mtime, "
    "TRY_CAST(NULLIF(regexp_extract(src_file, '([0-9]{4})', 1), '') AS INTEGER) AS file_year, "
    + ", ".join(_col(c) for c in LINE_COLUMNS)
    + " FROM import_lines) t"
)

L_CTE = f"WITH L AS ({DECLARATIONS_SQL}) "

# Code dictionaries in use: last sheet row per (dictionary, trimmed code) of the workbook.
DICTIONARY_SQL = (
    "SELECT dict_name, code, gloss FROM (SELECT dict_name, trim(code) AS code, gloss, "
    "row_number() OVER (PARTITION BY dict_name, trim(code) ORDER BY sheet_row DESC) AS rn FROM code_glosses "
    "WHERE origin = 'book' AND trim(code) <> '') t WHERE rn = 1"
)

HS_SQL = "SELECT substr(lpad(trim(chapter), 2, '0'), 1, 2) AS chapter, hs_description, section FROM hs_chapters"

REGISTRY_SQL = (
    "SELECT rut, razon_social, fecha_inicio_vig FROM (SELECT trim(rut) AS rut, razon_social, fecha_inicio_vig, "
    "row_number() OVER (PARTITION BY trim(rut) ORDER BY fecha_inicio_vig DESC, razon_social DESC NULLS LAST) AS rn "
    "FROM importer_registry) t WHERE rn = 1"
)

WITH_DIMS = (
    f"WITH L AS ({DECLARATIONS_SQL}), D AS ({DICTIONARY_SQL}), H AS ({HS_SQL}), R AS ({REGISTRY_SQL}) "
)


def dict_join(alias: str, dict_name: str, code_expr: str) -> str:
    """DuckDB ``LEFT JOIN`` of the dictionary ``dict_name`` as ``alias`` on trim(code_expr)."""
    return (f" LEFT JOIN (SELECT code, gloss FROM D WHERE dict_name = '{dict_name}') {alias} "
            f"ON {alias}.code = trim({code_expr}) ")


def label(alias: str, code_expr: str) -> str:
    """The code's gloss, else the trimmed code (null stays null)."""
    return f"coalesce({alias}.gloss, trim({code_expr}))"
