"""Pure-Python reference implementations of the line parsing rules, and helpers for inspecting Spark results."""

import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from types import SimpleNamespace

import pyarrow.parquet as pq

from roadtally.sources.tables import CAR_MESSAGES


def decode_text(raw):
    return None if raw is None else raw.decode(errors="replace")


def parse_fields(raw):
    return (decode_text(raw) or "").rstrip(",").split(",")


def parse_name(raw):
    fields = parse_fields(raw)
    return fields[1] if len(fields) > 1 else None


def time_of(text):
    if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text, re.ASCII):
        return None
    try:
        return datetime(*map(int, re.split("[- :]", text)), tzinfo=UTC)
    except ValueError:
        return None


def fold(text):
    return text.strip(" \t\r\n").lower()


def elapsed_ms(start, end):
    return (end - start) // timedelta(milliseconds=1)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def connected_groups(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def read_rows(data_dir, table):
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(table.path(data_dir)).to_pylist()
    ]


def read_car_rows(data_dir):
    rows = read_rows(data_dir, CAR_MESSAGES)
    for row in rows:
        row.name, row.sender = parse_name(row.msg_value), decode_text(row.msg_key)
        row.event_time, row.day = (
            time_of(parse_fields(row.msg_value)[0]),
            row.msg_ts.date(),
        )
    return rows


def name_counts(data_dir):
    return Counter(row.name for row in read_car_rows(data_dir) if row.name is not None)


def get_physical_plan(df):
    """Return the physical plan. Once the DataFrame has been collected, this is the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df, data_dir):
    """Collect a DataFrame and count the rows output by its scans of the tables under ``data_dir``."""

    def count_rows(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return count_rows(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_rows(node.plan())
        if (
            name.startswith("Scan parquet")
            and data_dir in node.relation().location().rootPaths().toString()
        ):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            count_rows(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return count_rows(df._jdf.queryExecution().executedPlan())


def max_codegen_method_size(df):
    """Return the size in bytes of the largest method that Spark generates for a DataFrame."""
    stages = df._jdf.queryExecution().debug().codegenToSeq()
    return max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))


def pushed_filters(df):
    return " ".join(
        re.findall(r"PushedFilters: \[(.*?)\], ReadSchema", get_physical_plan(df))
    )


def records(df):
    """Collect a DataFrame's rows as objects with timezone-aware timestamps."""
    return [SimpleNamespace(**row) for row in df.toArrow().to_pylist()]


def collect_sorted(df):
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    rows = (tuple(vars(row).values()) for row in records(df))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
