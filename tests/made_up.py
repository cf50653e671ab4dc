"""Synthetic test data, including deliberately malformed lines and records."""

import os
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from roadtally.sources.replay import stream_files
from roadtally.sources.tables import CAR_MESSAGES, TABLES

START_TIME = datetime(2024, 3, 30, tzinfo=UTC)
START_TIME_TEXT = "2024-03-30 00:00:00"

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def time_at(seconds=0, **timedelta_kwargs):
    return START_TIME + timedelta(seconds=seconds, **timedelta_kwargs)


def message(offset, value, *, time=START_TIME, key=None, topic="cars", partition=0):
    key, value = (
        text.encode() if isinstance(text, str) else text for text in (key, value)
    )
    return (topic, partition, offset, time, 0, key, value)


def make_sightings(names, start_offset=0, **message_kwargs):
    return [
        message(offset, f"{START_TIME_TEXT},{name}", **message_kwargs)
        for offset, name in enumerate(names, start_offset)
    ]


def to_arrow(rows, table=CAR_MESSAGES):
    columns = [column.split() for column in table.schema.split(",")]
    schema = pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in columns)
    return pa.table(
        [[row[i] for row in rows] for i in range(len(columns))], schema=schema
    )


def create_df(spark, rows, table=CAR_MESSAGES):
    return spark.createDataFrame(to_arrow(rows, table))


def write_tables(folder, files=1, **rows_by_table):
    """Write each source table as one Parquet file or a directory of files, empty unless rows are provided."""
    Path(folder).mkdir(exist_ok=True)
    for table in TABLES:
        rows = rows_by_table.get(table.name, [])
        path = Path(table.path(folder))
        if files == 1:
            pq.write_table(to_arrow(rows, table), path)
            continue
        path.mkdir()
        for file_index in range(files):
            pq.write_table(
                to_arrow(rows[file_index::files], table), path / f"{file_index}.parquet"
            )
    return str(folder)


class BatchFeed:
    """A file-backed stream that emits each added list of rows as one micro-batch."""

    def __init__(self, spark, parent_dir, *batches, table=CAR_MESSAGES):
        self.path = Path(parent_dir) / "feed"
        self._table = table
        self.path.mkdir()
        self.stream = stream_files(
            spark, str(self.path), table.schema, files_per_batch=1
        )
        for rows in batches:
            self.add(rows)

    def add(self, rows):
        batch_index = len(list(self.path.iterdir()))
        file_path = self.path / f"{batch_index}.parquet"
        pq.write_table(to_arrow(rows, self._table), file_path)
        # Spark's file source orders files by modification time.
        os.utime(file_path, (START_TIME.timestamp() + batch_index,) * 2)


NAMES = [
    *["Quorvane"] * 12,
    *[
        "quorvane",
        " Quorvane\t",
        "QUORVANE\r",
        "Quorvan",
        "Quorvanx",
        "Quorxanx",
        "Qurovane",
        "Quorvane K9",
    ],
    *["Öbrékan", "O\u0308bre\u0301kan", "ゼルノカ", "ゼノ", "🚗🚗🚗🚗🚗", "🚗🚗🚙🚗🚗"],
    *["İzmor", "ΟΔΟΣ", "A", "ab", "", " "],
    *[
        "Krelt & Vunn",
        "D'Ulvarre",
        '"quoted"',
        "back\\slash\\u001F",
        "<a=b>",
        "\x00\x1f\x7f\b\f",
        "\u2028\u2029",
    ],
    *["two\nlines", "trailing\n", "x\nkafka: t,Inner", "long" * 2000],
]
EDGE_CASE_TIMES = [
    *[
        "0001-01-01 00:00:00",
        "9999-12-31 23:59:59",
        "1969-12-31 23:59:59",
        "2024-03-31 02:30:00",
    ],
    *[
        "0000-01-01 00:00:00",
        "2023-02-29 10:00:00",
        "2024-03-30 24:00:00",
        "2024-03-30 23:59:60",
    ],
    *[
        "2024-3-30 10:00:00",
        "2024-03-30T10:00:00",
        f"{START_TIME_TEXT}\n",
        f"\ufeff{START_TIME_TEXT}",
        f" {START_TIME_TEXT}",
        "",
    ],
]
EDGE_CASE_LINES = [
    *[
        None,
        b"",
        b" ",
        b",",
        b",,,",
        b"a",
        b"a,",
        b"a,,",
        b"a,,b",
        b",x",
        b"a,\n",
        b'"p,q",r',
        b"t,A,x,,y,,",
    ],
    *[b"t;Quorvane", b"t\tNew|x", b"t|A;B,,", b"t;", b";", b"t;;", b"\n;B"],
    *[
        b"t,\xff\xfeb",
        b"t,\xfe\xffb",
        b"\xe9,A",
        b"t,A\xe2\x82,",
        b"t\xf0\x9f,",
        b"t,\xf0\x9f\x9a",
    ],
]
EDGE_CASE_RECORDS = [
    *[None, b"", b" ", b"null", b"ping", b"\xff\xfe{", b"{}", b'{"name":"A","total":1'],
    *(
        text.replace("WHEN", f'"date_time":"{START_TIME_TEXT}"').encode()
        for text in [
            '[{"name":"A","total":1,WHEN}]',
            '{"name":"A","total":1,WHEN} x',
            '{"name":"A","total":1,WHEN}{}',
            '{"name":"A","total":1,WHEN,}',
            '{"name":"A","total":1,WHEN,"x":NaN}',
            ' { WHEN,\n "total" : 2147483647, "name":"\\u0041", "site":{"name":1} }\n',
            '{"name":"","total":2147483647,WHEN}',
            '{"Name":"A","total":1,WHEN}',
            '{"name":7,"total":1,WHEN}',
            '{"name":null,"total":1,WHEN}',
            '{"name":"A","total":1,"date_time":20240330}',
            '{"name":"A","total":1,"date_time":"2024-02-30 00:00:00"}',
            *(
                f'{{"name":"A","total":{total},WHEN}}'
                for total in ('"1"', "1.0", "1e1", "0", "-1", "01", "2147483648")
            ),
        ]
    ),
]
SENDERS = [
    *[b"gateway"] * 6,
    b"post-1",
    b"post-2",
    b"Post-2",
    b"",
    b"\xff",
    b"\xfe",
    None,
]
# Partitions with their starting offsets, chosen to cross word, block and 32-bit boundaries.
PARTITIONS = [
    *[("cars.a", 0, 2**18 - 100)] * 4,
    ("cars.a", 1, 2**32 - 70),
    ("cars b/c", 0, 0),
    ("007", 3, 2**53),
]


def make_edge_case_tables():
    """Build small tables with hot keys, duplicates, ties, offset gaps, boundary values and malformed records."""
    rng = random.Random(7)
    car_rows = _car_messages(rng)
    count_rows = _count_messages(rng)
    makes = ["Quorvane", "QUORVANE ", None, "Quorvant"]
    makes += ["öbrékan", "ゼルノカ", "i\u0307zmor", "οδος", "b", "Krelt + Vun"]
    return {
        "car_messages": _with_duplicates(rng, car_rows),
        "count_messages": _with_duplicates(rng, count_rows),
        "send_acks": _with_duplicates(rng, _send_acks(rng, count_rows)),
        "offset_commits": _offset_commits(rng, car_rows),
        "job_runs": _job_runs(rng),
        "car_makes": [
            (len(makes) - i, name, rng.choice(["Holding", None]))
            for i, name in enumerate(makes)
        ],
    }


def _time(rng):
    """Return a random timestamp, often on or one microsecond from a time boundary used by a query."""
    hours = rng.choice([0, 1, 7, 13, 23, 24, 25, 26, 49, 50, 62])
    seconds = rng.choice([0, 0, 30, 60, 300, 600, rng.randrange(900)])
    return time_at(seconds, hours=hours, microseconds=rng.choice([0, 0, 1, -1]))


def _with_duplicates(rng, rows):
    rows = [*rows, *rng.choices(rows, k=len(rows) // 10), *[rows[5]] * 40]
    rng.shuffle(rows)
    return rows


def _car_messages(rng):
    offsets = {
        (topic, partition): start_offset
        for topic, partition, start_offset in PARTITIONS
    }
    rows = []

    def append_message(topic, partition, value, time, key):
        rows.append(
            message(
                offsets[topic, partition],
                value,
                time=time,
                key=key,
                topic=topic,
                partition=partition,
            )
        )
        offsets[topic, partition] += rng.choices([1, 2, 65, 2**20], [90, 6, 3, 1])[0]

    for _ in range(900):
        (topic, partition, _), time = rng.choice(PARTITIONS), _time(rng)
        event_time = f"{time - timedelta(seconds=rng.choice([0, 1, 30, 31, 600, 90000, -5])):%Y-%m-%d %H:%M:%S}"
        line = f"{rng.choices([event_time, START_TIME_TEXT, rng.choice(EDGE_CASE_TIMES)], [6, 3, 1])[0]},{rng.choice(NAMES)},x"
        is_edge_case = topic != "007" and time > time_at(hours=2) and rng.random() < 0.2
        append_message(
            topic,
            partition,
            rng.choice(EDGE_CASE_LINES) if is_edge_case else line,
            time,
            rng.choice(SENDERS),
        )
    for i in range(3200):
        append_message(
            "cars.a",
            0,
            f"{START_TIME_TEXT},{NAMES[i % 14]}",
            time_at(i / 200, hours=24),
            b"gateway",
        )
    return [*rows, message(0, None, time=time_at(hours=73), topic="only.odd")]


def _count_messages(rng):
    rows = []
    for offset in range(400):
        name = rng.choice(
            [
                "Quorvane",
                "A",
                "",
                "Öbrékan",
                "Krelt \\u0026 Vunn",
                "Krelt & Vunn",
                'a\\"b\\n',
                ",:}",
            ]
        )
        timestamp = f"{_time(rng) - timedelta(days=rng.choice([0, 0, 2, -9])):%Y-%m-%d %H:%M:%S}"
        record = f'{{"name":"{name}","total":{rng.choice([1, 2, 30, 2147483647])},"date_time":"{timestamp}"}}'
        value = (
            EDGE_CASE_RECORDS[offset % len(EDGE_CASE_RECORDS)]
            if offset < 120
            else record
        )
        key = rng.choice(
            [
                None,
                None,
                b"1711756800123",
                b"0",
                b"",
                b"17117568001234",
                b"-1",
                b"12\n",
                b"\xff",
            ]
        )
        topic = rng.choice(["counts.a", "counts.b"])
        rows.append(
            message(
                offset,
                value,
                time=_time(rng),
                key=key,
                topic=topic,
                partition=rng.randrange(2),
            )
        )
    return rows


def _send_acks(rng, count_rows):
    rows = []
    for send_id in rng.sample(range(-(2**61), 2**61), 400):
        topic, partition, offset, _, _, _, value = rng.choice(count_rows)
        started_at = _time(rng)
        completed_at = started_at + timedelta(microseconds=rng.randrange(-2000, 90000))
        responses = [
            (completed_at, partition, offset),
            (completed_at, partition, offset + 1),
            (completed_at, None, None),
        ]
        responses += [
            (completed_at, partition, None),
            (None, None, None),
            (None, partition, offset),
        ]
        body = (value or b"").decode(errors="replace")
        rows.append(
            (
                send_id,
                topic,
                body,
                started_at,
                *rng.choice(responses),
                rng.choice([None, "", "time\nout", "full"]),
            )
        )
    return rows


def _offset_commits(rng, car_rows):
    rows = []
    for commit_id in rng.sample(range(2**61), 150):
        topic, partition, offset = rng.choice(
            [*rng.sample(car_rows[:1200], 9), ("no.messages", 0, 5)]
        )[:3]
        committed_offset = rng.choice(
            [offset, offset, offset + 1, offset | 63, offset + 2**40, 0, None]
        )
        rows.append(
            (
                commit_id,
                rng.choice(["g1", "g2", "g3"]),
                topic,
                partition,
                committed_offset,
                _time(rng),
            )
        )
    return rows


def _job_runs(rng):
    topic_lists = [
        "cars.a",
        " cars.a , cars b/c,,cars.a",
        "007,unknown",
        "Cars.A",
        "\tcars.a",
        " , ",
        None,
    ]
    return [
        (
            run_id,
            rng.choice(["count", "count", "echo"]),
            rng.choice(["g1", "g2", "g3"]),
            rng.choice(topic_lists),
            rng.choice(["counts.a", "counts.a", "counts.b ", "", " \t\n", None]),
            rng.choice([30, 30, 30, 0, -1]),
            _time(rng),
            rng.choices([_time(rng), None], [9, 1])[0],
            rng.choice(["graceful", "crashed", None]),
        )
        for run_id in range(60)
    ]
