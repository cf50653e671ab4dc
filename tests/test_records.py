"""Test serialization and parsing of count records. The malformed records are synthetic."""

import json
import time

import pyarrow as pa
import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import lit

from roadtally.functions.records import parse_send_time
from roadtally.operators.records import (
    MessageKey,
    deduplicate_records,
    parse_records,
    to_messages,
    to_records,
)
from tests import plain
from tests.made_up import (
    NAMES,
    START_TIME_TEXT,
    START_TIME,
    time_at,
    create_df,
    message,
)


def make_records(spark, names, total=3):
    counts_df = spark.createDataFrame(
        pa.table({"name": names, "total": [total] * len(names)})
    )
    return to_records(counts_df, lit(START_TIME_TEXT))


def parse(spark, values):
    messages_df = create_df(
        spark, [message(offset, value) for offset, value in enumerate(values)]
    )
    return sorted(
        plain.records(parse_records(messages_df)), key=lambda row: row.msg_offset
    )


def test_serializes_to_exact_json_format(spark):
    name = "é/\x7f \"\\\b\t\n\f\r\x1f<>&='\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"
    [(_, value)] = plain.collect_sorted(to_messages(make_records(spark, [name])))
    escaped = r"\"\\\b\t\n\f\r\u001f\u003c\u003e\u0026\u003d\u0027\u2028\u2029"
    assert (
        value
        == f'{{"name":"é/\x7f {escaped}","total":3,"date_time":"{START_TIME_TEXT}"}}'
    )


def test_round_trip_preserves_arbitrary_names(spark):
    names = sorted({*NAMES, *map(chr, range(256)), '","total":9,"date_time":"', ",:"})
    values = [
        row.value for row in plain.records(to_messages(make_records(spark, names)))
    ]
    assert sorted(json.loads(value)["name"] for value in values) == names
    parsed = parse(spark, values)
    assert sorted(row.name for row in parsed) == names
    assert {(row.status, row.total, row.date_time) for row in parsed} == {
        ("ok", 3, START_TIME)
    }


def test_status_reports_first_validation_failure(spark):
    def make_json(name='"A"', total="1", date_time=f'"{START_TIME_TEXT}"', extra=""):
        return f'{{"name":{name},"total":{total},"date_time":{date_time}{extra}}}'

    cases = {
        "empty": [None, ""],
        "not_object": [
            *[
                " ",
                "null",
                "1",
                '"a"',
                f"[{make_json()}]",
                make_json()[:-1],
                f"﻿{make_json()}",
                make_json().replace('"', "'"),
            ],
            *(
                make_json() + suffix
                for suffix in ("x", "{}", ",{}", "]", ",", "//", ',{"date_time":"1"}]')
            ),
            *(
                make_json(extra=extra)
                for extra in (",", ',"x":NaN', ',"x":"\\q"', ",x:1")
            ),
            *[make_json(name='"\t"'), make_json(total="01"), make_json(total="+1")],
        ],
        "bad_name": [
            "{}",
            make_json().replace("name", "Name"),
            *(make_json(name=n, total="0") for n in ("null", "1", "[]")),
        ],
        "bad_total": [
            make_json(total=t)
            for t in (
                '"1"',
                "1.0",
                "1e0",
                "0",
                "-0",
                "-1",
                "2147483648",
                "9" * 50,
                "true",
            )
        ],
        "bad_time": [
            make_json(date_time=t)
            for t in ("null", "1", '"2024-02-30 00:00:00"', f'["{START_TIME_TEXT}"]')
        ],
        "ok": [
            *[
                make_json(),
                f" \n{make_json()}\r\n",
                make_json(name='""'),
                make_json(total="2147483647"),
            ],
            *[
                make_json(extra=',"x":{"name":1},"x":2'),
                make_json().replace("name", "n\\u0061me"),
            ],
            make_json().encode().replace(b"A", b"\xff"),
        ],
    }
    expected = {value: status for status, values in cases.items() for value in values}
    parsed = parse(spark, expected)
    assert dict(zip(expected, (row.status for row in parsed), strict=True)) == expected
    assert {
        (row.name, row.total, row.date_time) for row in parsed if row.status != "ok"
    } == {(None, None, None)}


def test_deduplicates_resends_only_within_same_key_and_partition(spark):
    value = f'{{"name":"A","total":2,"date_time":"{START_TIME_TEXT}"}}'
    messages = [
        message(0, value),
        message(1, value),
        message(2, value, key="1"),
        message(0, value, partition=1),
    ]
    assert deduplicate_records(create_df(spark, messages)).count() == 3


def test_message_keys(spark):
    def get_key(key_type):
        return to_messages(make_records(spark, ["A"]), key_type).first().key

    start_ms = time.time_ns() // 10**6
    assert start_ms <= int(get_key(MessageKey.SEND_TIME)) <= time.time_ns() // 10**6
    assert (get_key(MessageKey.NAME), get_key(MessageKey.NONE)) == ("A", None)


def test_send_time_keys_vary_within_large_batch(spark):
    assert (
        spark.range(500_000).select(MessageKey.SEND_TIME.column()).distinct().count()
        > 1
    )


def test_parse_send_time_accepts_only_epoch_millis(spark):
    keys = ["1711756800005", "17117568000050", "-1", "1 ", "", None]
    messages_df = create_df(
        spark, [message(offset, None, key=key) for offset, key in enumerate(keys)]
    )
    send_times = plain.collect_sorted(
        messages_df.select("msg_offset", parse_send_time("msg_key"))
    )
    assert [sent_at for _, sent_at in send_times] == [
        time_at(milliseconds=5),
        *[None] * 5,
    ]


def test_total_raises_on_int32_overflow(spark):
    with pytest.raises(ArithmeticException):
        make_records(spark, ["A"], total=2**31).collect()
