"""The parsing rules as DuckDB SQL expressions, for cross-check queries in tests.

Each builder takes a SQL expression and returns a SQL expression.  They are
written independently of the Spark rules (different casts, window-based
deduplication in the queries that use them), so a cross-check query built from
them is a real second opinion on a Spark result.
"""

from __future__ import annotations

# Unicode White_Space code points, as in the Spark rules.
WHITESPACE_CODES = (9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
                    0x205F, 0x3000)
WHITESPACE_SQL = " || ".join(f"chr({c})" for c in WHITESPACE_CODES)
WHITESPACE_CLASS = "".join(f"\\x{{{c:X}}}" for c in WHITESPACE_CODES)


def strip(x: str) -> str:
    return f"trim({x}, {WHITESPACE_SQL})"


def text(x: str) -> str:
    """Stripped, empty as null."""
    return f"nullif({strip(x)}, '')"


def lenient_id(x: str) -> str:
    s = strip(x)
    d = f"TRY_CAST({s} AS DOUBLE)"
    return (f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+(\\.0+)?') "
            f"THEN TRY_CAST(regexp_replace({s}, '\\.0+$', '') AS BIGINT) "
            f"WHEN regexp_full_match({s}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') AND {d} = floor({d}) "
            f"AND abs({d}) < 9.2e18 THEN CAST({d} AS BIGINT) END)")


def strict_id(x: str) -> str:
    s = f"trim({x}, ' ')"
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS BIGINT) END)"


def number(x: str) -> str:
    s = strip(x)
    d = f"TRY_CAST({s} AS DOUBLE)"
    return (f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]+)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND isfinite({d}) THEN {d} END)")


def number_or_zero(x: str) -> str:
    return f"coalesce({number(x)}, 0.0)"


def time(x: str) -> str:
    s = strip(x)
    return (f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?)?') "
            f"THEN TRY_CAST(replace({s}, 'T', ' ') AS TIMESTAMP) "
            f"WHEN regexp_full_match({s}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({s}, '%d/%m/%Y %H:%M') END)")


def strict_flag(x: str) -> str:
    return f"coalesce(lower({strip(x)}) IN ('true', '1', 'yes'), false)"


def truthy_flag(x: str) -> str:
    return f"NOT coalesce(lower({strip(x)}) = 'false' OR {number(x)} = 0, false)"


def email_valid(x: str) -> str:
    return f"coalesce(regexp_full_match({strip(x)}, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{{2,}}'), false)"


def email_loose(x: str) -> str:
    return f"coalesce({x} LIKE '%_@__%.__%' AND NOT contains({x}, ' '), false)"


def phone_valid(x: str) -> str:
    s = strip(x)
    return (f"coalesce(regexp_full_match({s}, '[0-9{WHITESPACE_CLASS}+()-]+') "
            f"AND regexp_matches({s}, '[0-9]{{6}}'), false)")


def phone_loose(x: str) -> str:
    return f"coalesce(regexp_matches(left({x}, 50), '[0-9]{{6}}'), false)"


def usable(table: str) -> str:
    """Rows of files without over-long lines, with their file's arrival time."""
    return (f"(SELECT r.*, CAST(lf.arrived_at AS TIMESTAMP) AS arrived_at FROM {table} r "
            f"LEFT JOIN landing_files lf ON lf.file_id = r.file_id "
            f"WHERE r.file_id NOT IN (SELECT file_id FROM {table} WHERE extra IS NOT NULL))")


LOAD_ORDER = "arrived_at, file_id, line_no"
