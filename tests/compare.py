"""Comparing Spark results with reference SQL run in DuckDB, and reading plans."""

from __future__ import annotations

import contextlib
import io


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def as_multiset(rows) -> list[tuple]:
    return sorted((tuple(repr(v) for v in r) for r in rows))


def assert_matches_sql(df, duck, sql: str, ordered: bool = False) -> None:
    got = rows_of(df)
    want = duck.execute(sql).fetchall()
    if ordered:
        assert [tuple(repr(v) for v in r) for r in got] == [tuple(repr(v) for v in r) for r in want]
    else:
        assert as_multiset(got) == as_multiset(want)


def plan_text(df, mode: str = "formatted") -> str:
    """The physical plan as ``explain`` prints it."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode)
    return buffer.getvalue()
