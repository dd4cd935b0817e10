"""SQL fragments for DuckDB statements that restate what a query returns.

Several queries carry a DuckDB statement beside their Spark code, used by the
tests as an independent statement of the result.  DuckDB lacks a few Spark
built-ins (``initcap``, ``months_between``) and rounds doubles differently, so
these helpers spell out the same semantics in plain SQL.
"""

from __future__ import annotations

import datetime as dt


def title(x: str) -> str:
    """Spark's initcap: lower everything, upper the first char after each space."""
    return (
        f"array_to_string(list_transform(string_split(lower({x}), ' '), "
        f"lambda w: upper(w[1]) || w[2:]), ' ')"
    )


def readable_label(x: str) -> str:
    inner = title(f"replace({x}, '_', ' ')")
    return f"replace(replace({inner}, 'Atm', 'ATM'), 'Pos', 'POS')"


def half_up(x: str, digits: int) -> str:
    """Round a double half up on its shortest decimal text, as Spark does."""
    return f"round(({x})::varchar::decimal(38,18), {digits})::double"


def percentage(part: str, whole: str) -> str:
    """part / whole * 100 in whole hundredths, halves away from zero; null when whole is 0."""
    hundredths = f"(20000 * abs({part})::hugeint + abs({whole})) // (2 * abs({whole})::hugeint)"
    return f"CASE WHEN {whole} <> 0 THEN sign({part}) * sign({whole}) * ({hundredths})::double / 100 END"


def date_lit(d: dt.date) -> str:
    return f"DATE '{d.isoformat()}'"


def months_between(end: str, start: str) -> str:
    """Spark's months_between(end, start) for two dates, rounded to 8 digits."""
    whole = f"((year({end}) - year({start})) * 12 + month({end}) - month({start}))"
    return (
        f"(CASE WHEN {start} IS NULL THEN NULL "
        f"WHEN day({end}) = day({start}) OR ({end} = last_day({end}) AND {start} = last_day({start})) "
        f"THEN {whole}::double "
        f"ELSE round({whole} + (day({end}) - day({start})) / 31.0, 8) END)"
    )


def strict_date(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN try_strptime({x}, '%Y-%m-%d')::date END)"
    )


def strict_timestamp(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END)"
    )


def first_row_per_key(table: str, key: str, columns: list[str]) -> str:
    """One whole row per key value: the smallest in column order, nulls first."""
    order = ", ".join(f'"{c}" ASC NULLS FIRST' for c in columns if c != key)
    return (
        f"(SELECT * FROM {table} QUALIFY row_number() OVER "
        f'(PARTITION BY "{key}" ORDER BY {order}) = 1)'
    )
