"""Tests for line decoding, field splitting and timestamp parsing. All corrupted input is synthetic."""

import itertools
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode, lit

from roadtally.functions import lines, text, times
from roadtally.operators.counts import count_names
from roadtally.operators.messages import drop_empty, require_name
from tests import plain
from tests.made_up import (
    NAMES,
    EDGE_CASE_TIMES,
    START_TIME_TEXT,
    time_at,
    create_df,
    message,
)


def evaluate(spark, values, *expressions):
    """Apply each expression to ``values`` as the ``msg_value`` column and return the results in input order."""
    messages_df = create_df(
        spark, [message(offset, value) for offset, value in enumerate(values)]
    )
    result_cols = (
        expression("msg_value").alias(f"result_{i}")
        for i, expression in enumerate(expressions)
    )
    rows = plain.collect_sorted(messages_df.select("msg_offset", *result_cols))
    return [row[1:] if len(expressions) > 1 else row[1] for row in rows]


def test_name_is_parsed_from_second_field(spark):
    expected = {
        f"{START_TIME_TEXT},Quorvane": "Quorvane",
        "t,Quorvane,extra": "Quorvane",
        "t, Quorvane ": " Quorvane ",
        ",x": "x",
        "a,,b": "",
        "a,\n": "\n",
        '"p,q",r': 'q"',
        b"a,\xff\xfeb": "��b",
        **dict.fromkeys(["a", "a,", "a,,", ",", "", None]),
    }
    assert evaluate(spark, expected, lines.name_of) == list(expected.values())


def test_splitting_matches_reference_for_all_short_lines(spark):
    alphabet = [b",", b"a", b"\n", b'"', b"\xe2", b"\x82"]
    values = [
        b"".join(parts)
        for length in range(6)
        for parts in itertools.product(alphabet, repeat=length)
    ]
    results = evaluate(
        spark,
        values,
        lines.has_name,
        lines.time_text_of,
        lines.name_of,
        lines.extra_fields_of,
    )
    for value, (has_name, time_text, name, extra_fields) in zip(
        values, results, strict=True
    ):
        fields = plain.parse_fields(value)
        assert (has_name, time_text, name) == (
            len(fields) > 1,
            fields[0],
            plain.parse_name(value),
        ), value
        assert not has_name or extra_fields == len(fields) - 2, value


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.binary(max_size=8) | st.text(max_size=4).map(str.encode), min_size=40)
)
def test_utf8_decoding_matches_python_for_arbitrary_bytes(spark, values):
    expected = [
        (plain.decode_text(value), plain.decode_text(value).encode() != value)
        for value in values
    ]
    assert evaluate(spark, values, text.decode_utf8, text.is_damaged) == expected


def test_reject_reasons(spark):
    expected = {
        None: "null_value",
        "": "empty_value",
        " ": "no_comma",
        "a;b": "no_comma",
        "a,,": "no_name",
        ",b": None,
    }
    assert evaluate(spark, expected, lines.reject_reason) == list(expected.values())


def test_repairs_only_first_invalid_separator(spark):
    expected = {
        "a;b;c": "a,b;c",
        "a\n|b\t": "a\n,b\t",
        "\t": ",",
        "ab": "ab",
        None: None,
    }
    assert evaluate(spark, expected, lines.repair_separator) == list(expected.values())


def test_echo_lines(spark):
    assert evaluate(spark, [" a,b ", "", None], lines.echo_line) == [
        "kafka:  a,b ",
        "kafka: ",
        "kafka: null",
    ]


def test_fold_text_lowercases_unicode_and_trims(spark):
    names = [*NAMES, " A ", "\x0bA", "STRAẞE"]
    assert evaluate(
        spark, names, lambda raw: text.fold_text(text.decode_utf8(raw))
    ) == list(map(plain.fold, names))


def test_timestamp_parsing_is_strict_and_round_trips(spark):
    values = [
        START_TIME_TEXT,
        "2024-02-29 23:59:59",
        "2024-10-27 02:30:00",
        "1582-10-10 00:00:00",
        f"{START_TIME_TEXT}.0",
        *EDGE_CASE_TIMES,
    ]
    values += [
        "2024-13-01 00:00:00",
        "2024-03-00 00:00:00",
        "２０２４-03-30 00:00:00",
        f"{START_TIME_TEXT}Z",
    ]
    expected = [
        (plain.time_of(value), plain.time_of(value) and value) for value in values
    ]
    actual = evaluate(
        spark,
        values,
        lines.event_time_of,
        lambda line: times.format_time(lines.event_time_of(line)),
    )
    assert actual == expected


def test_timestamp_parsing_matches_reference_for_one_or_two_character_substitutions(
    spark,
):
    alphabet = "1 -:.+TZ\n"
    substitutions = [
        (index, char) for index in range(len(START_TIME_TEXT)) for char in alphabet
    ]
    values = sorted(
        {
            "".join(
                dict(pair).get(index, char)
                for index, char in enumerate("2024-11-12 13:14:15")
            )
            for pair in itertools.combinations(substitutions, 2)
        }
    )
    assert evaluate(spark, values, lines.event_time_of) == list(
        map(plain.time_of, values)
    )


def test_pre_epoch_timestamps_and_negative_durations_round_down(spark):
    timestamp = lit(datetime(1969, 12, 31, 23, 59, 59, 999999, UTC))
    rounded_df = spark.range(1).select(
        times.floor_time(timestamp, 30).alias("interval"),
        times.utc_day(timestamp).alias("day"),
        times.elapsed_ms(lit(time_at()), lit(time_at(microseconds=-1))).alias("ms"),
    )
    assert plain.collect_sorted(rounded_df) == [
        (datetime(1969, 12, 31, 23, 59, 30, tzinfo=UTC), date(1969, 12, 31), -1)
    ]


def test_require_name_fails_count_with_malformed_message_position(spark):
    messages_df = create_df(spark, [message(4, "t,A"), message(5, "t,", partition=2)])
    with pytest.raises(
        Exception, match="malformed line in topic cars, partition 2, offset 5"
    ):
        count_names(require_name(messages_df)).collect()


def test_only_null_and_empty_values_are_dropped(spark):
    values_df = spark.range(1).select(explode(lit(["a", " ", "", None])).alias("value"))
    assert plain.collect_sorted(drop_empty(values_df)) == [(" ",), ("a",)]
