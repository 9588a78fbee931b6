"""Shared fragments for the reference SQL (DuckDB dialect) kept beside queries.

The fragments restate the library's value rules so each query's SQL can be
run over the same tables as an independent check.
"""

# White space as Python's str.strip() sees it (RE2 syntax).
WS = (r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
      r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")


def int_text(col: str) -> str:
    """SQL: the integer value of an integer text, else NULL."""
    return (f"TRY_CAST(NULLIF(regexp_extract({col}, '^{WS}*([+-]?[0-9]+){WS}*$', 1), '') "
            f"AS BIGINT)")


def dmy_date(col: str) -> str:
    """SQL: a d.m.yyyy text as DATE (one leading space before a one-digit day), else NULL."""
    pat = r"^( [0-9]|[0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})$"
    return (f"CASE WHEN regexp_matches({col}, '{pat}') AND "
            f"regexp_extract({col}, '{pat}', 3) <> '0000' THEN "
            f"TRY_CAST(printf('%s-%02d-%02d', regexp_extract({col}, '{pat}', 3), "
            f"CAST(regexp_extract({col}, '{pat}', 2) AS INT), "
            f"CAST(trim(regexp_extract({col}, '{pat}', 1)) AS INT)) AS DATE) END")


def host(col: str) -> str:
    return f"lower(regexp_extract({col}, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)', 1))"
