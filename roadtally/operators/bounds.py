"""Convert a table of ranges into a pushdown predicate that lets Parquet scans skip files and pages.

A range used only as a join condition isn't pushed down, so selecting a few rows requires a full scan.
Spark also evaluates the predicate on every row it reads, so the ranges are nested as a binary search
tree and each row is compared with only a few of them.
"""

from collections.abc import Callable, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, expr, isnotnull, unix_micros, when
from pyspark.sql.types import TimestampType

MAX_RANGES = 256
# Bisecting this few ranges would add more comparisons than it saves.
MAX_FLAT_RANGES = 4


class _Range(NamedTuple):
    """A SQL ``condition`` that can only match values from ``low`` to ``high``. None means unbounded."""

    low: str | int | None
    high: str | int | None
    condition: str


def build_pushdown_filter(
    ranges: DataFrame,
    column: str,
    keys: Sequence[str] = (),
    *,
    low: str | None = None,
    high: str | None = None,
    stretch: Column | None = None,
    max_ranges: int | None = None,
) -> Column:
    """Build a literal predicate matching every row whose ``column`` is in one of the ``ranges`` for its ``keys``.

    ``low`` and ``high`` name the inclusive integer or timestamp bounds; a null or omitted bound is unbounded.
    Keys must be non-null strings or integers. Ranges with the same keys and ``stretch`` value are merged.
    While more than ``max_ranges`` (default ``MAX_RANGES``) remain, they are merged further by dropping
    ``stretch`` from the grouping, then the keys from last to first. The predicate can therefore return
    false positives: keep the join for exact results.
    """
    bounds = [
        (name, agg_func, op)
        for name, agg_func, op in [(low, F.min, ">="), (high, F.max, "<=")]
        if name
    ]
    is_timestamp = isinstance(ranges.schema[bounds[0][0]].dataType, TimestampType)
    to_number, literal_template = (
        (unix_micros, "timestamp_micros({}L)") if is_timestamp else (col, "{}L")
    )
    bound_aggs = [
        when(every(isnotnull(name)), agg_func(to_number(name))).alias(op)
        for name, agg_func, op in bounds
    ]

    group_columns = [*keys] if stretch is None else [*keys, stretch]
    limit = max_ranges or MAX_RANGES
    while (
        len(
            merged_ranges := ranges.groupBy(*group_columns)
            .agg(*bound_aggs)
            .take(limit + 1)
        )
        > limit
    ):
        group_columns.pop()
    return expr(
        _build_predicate(
            merged_ranges, keys[: len(group_columns)], column, literal_template.format
        )
    )


def _build_predicate(
    rows: list[Row], keys: Sequence[str], column: str, to_literal: Callable[[int], str]
) -> str:
    """Build a SQL predicate that matches each of the ``keys`` in turn, then that key's ranges of ``column``."""
    if not keys:
        bounds = [(row.asDict().get(">="), row.asDict().get("<=")) for row in rows]
        bounds.sort(key=lambda pair: (pair[0] is not None, pair[0]))
        return _any_range_predicate(
            [
                _Range(*pair, _between_predicate(column, *pair, to_literal))
                for pair in bounds
            ],
            column,
            to_literal,
        )
    key, *remaining_keys = keys
    ranges = []
    for value, key_rows in groupby(sorted(rows, key=itemgetter(key)), itemgetter(key)):
        nested_predicate = _build_predicate(
            list(key_rows), remaining_keys, column, to_literal
        )
        ranges.append(
            _Range(
                value, value, f"{key} = {_key_literal(value)} AND ({nested_predicate})"
            )
        )
    return _any_range_predicate(ranges, key, _key_literal)


def _any_range_predicate(
    ranges: list[_Range], column: str, to_literal: Callable[..., str]
) -> str:
    """Build a SQL predicate matching any of the ``ranges``, which must be sorted by lower bound."""
    if len(ranges) <= MAX_FLAT_RANGES:
        return " OR ".join(r.condition for r in ranges) or "false"
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    high_bounds = [r.high for r in lower]
    in_lower = _between_predicate(
        column, None, None if None in high_bounds else max(high_bounds), to_literal
    )
    in_upper = _between_predicate(column, upper[0].low, None, to_literal)
    return f"{in_lower} AND ({_any_range_predicate(lower, column, to_literal)}) OR {in_upper} AND ({_any_range_predicate(upper, column, to_literal)})"


def _between_predicate(
    column: str,
    low: str | int | None,
    high: str | int | None,
    to_literal: Callable[..., str],
) -> str:
    bounds = [(">=", low), ("<=", high)]
    return (
        " AND ".join(
            f"{column} {op} {to_literal(bound)}"
            for op, bound in bounds
            if bound is not None
        )
        or "true"
    )


def _key_literal(value: str | int) -> str:
    """Format a key as a SQL literal. Strings are hex-encoded so they never need escaping."""
    return (
        f"CAST(X'{value.encode().hex()}' AS STRING)"
        if isinstance(value, str)
        else f"{value}L"
    )
