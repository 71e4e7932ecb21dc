"""SQL fragments for the reference queries that check the jobs (DuckDB dialect)."""

from __future__ import annotations


# Unicode white space: tab to carriage return, next line, and every space or separator character.
WS = r"[\t-\r\x{85}\p{Z}]"


def stripped(col: str) -> str:
    """Text without outer Unicode white space."""
    return f"regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g')"


def title_case(col: str) -> str:
    """Lower-cased text with each letter after a non-letter (or at the start) upper-cased."""
    low = f"lower({col})"
    return (
        f"array_to_string(list_transform(range(1, length({low}) + 1), lambda i: CASE WHEN i = 1 "
        f"OR NOT regexp_matches(substring({low}, i - 1, 1), '\\p{{L}}') THEN upper(substring({low}, i, 1)) "
        f"ELSE substring({low}, i, 1) END), '')"
    )


def normalized_sex(col: str) -> str:
    """Trim, lower, map m/male and f/female, otherwise title case; empty stays empty."""
    key = f"lower({stripped(col)})"
    return (
        f"(CASE WHEN {key} IN ('m', 'male') THEN 'Male' WHEN {key} IN ('f', 'female') THEN 'Female' "
        f"WHEN {key} = '' THEN '' ELSE {title_case(key)} END)"
    )


def lenient_double(col: str, pattern: str = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?$") -> str:
    """The trimmed text as DOUBLE when it matches ``pattern``, else NULL."""
    s = stripped(col)
    return f"(CASE WHEN regexp_matches({s}, '{pattern}') THEN TRY_CAST({s} AS DOUBLE) END)"


def lenient_timestamp(col: str) -> str:
    """First of 'yyyy-MM-dd HH:mm:ss', 'yyyy-MM-dd', 'M/d/yyyy' that reads the trimmed text fully."""
    s = stripped(col)
    return (
        f"(CASE WHEN regexp_matches({s}, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$') "
        f"THEN TRY_STRPTIME({s}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_matches({s}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN TRY_STRPTIME({s}, '%Y-%m-%d') "
        f"WHEN regexp_matches({s}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}$') THEN TRY_STRPTIME({s}, '%m/%d/%Y') END)"
    )
