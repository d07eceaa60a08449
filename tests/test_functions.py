"""Tests comparing Spark column expressions with plain Python equivalents."""

import json
import math
import re
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfward.functions import clock, grading, parsing
from shelfward.functions.demand import safe_ratio
from shelfward.functions.json_text import details_json, parse_json_object, string_field
from shelfward.policy import Policy
from shelfward.runs import Run
from tests.odd_tables import BAD_DATES, EDGE_DATES, QUANTITIES
from tests.support import NOW, collect_sorted_rows, table

TIMES = st.datetimes(datetime(1960, 1, 1), datetime(2100, 1, 1), timezones=st.just(UTC))


def apply(spark, expression, values, value_type="string"):
    df = table(spark, f"value {value_type}", [[value] for value in values])
    return dict(collect_sorted_rows(df.withColumn("result", expression)))


def parse_strict_iso_date(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
            else None
        )
    except ValueError:
        return None


def test_parses_only_strict_iso_dates(spark):
    def generate_typos(texts):
        replacements = ("", *"019 -+T\t")
        spans = [(start, start + length) for start in range(11) for length in (0, 1)]
        return {
            text[:start] + replacement + text[end:]
            for text in texts
            for start, end in spans
            for replacement in replacements
        }

    inputs = [
        *generate_typos(generate_typos(["2025-01-11"])),
        *BAD_DATES,
        *EDGE_DATES,
        "0001-01-01",
    ]
    assert apply(spark, parsing.iso_date("value"), inputs) == {
        text: parse_strict_iso_date(text) for text in inputs
    }


def test_parses_only_plain_decimals(spark):
    inputs = [*QUANTITIES, "-" + "9" * 18 + ".999999"]
    expected = {
        text: (
            Decimal(text)
            if re.fullmatch(r"-?[0-9]{1,18}(\.[0-9]{1,6})?", text)
            else None
        )
        for text in inputs
    }
    assert apply(spark, parsing.plain_decimal("value"), inputs) == expected


def test_integer_parsing_rejects_decimal_point_and_plus_sign(spark):
    expected = {
        "007": 7,
        "-3": -3,
        "3.0": None,
        "+3": None,
        "3\n": None,
        "9" * 19: None,
        None: None,
    }
    assert apply(spark, parsing.whole_number("value"), expected) == expected


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(TIMES, min_size=40, unique=True))
def test_datetime_expressions_match_python(spark, timestamps):
    timestamps = [
        *timestamps,
        NOW,
        NOW.replace(hour=0),
        datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
    ]
    df = table(
        spark,
        "now timestamp, day date, weeks double",
        [(now, NOW.date(), 1.0953) for now in timestamps],
    )
    result_df = df.select(
        "now",
        clock.days_until("day", "now").alias("days"),
        clock.date_after_weeks("now", "weeks").alias("later"),
        clock.iso_timestamp("now").alias("text"),
        clock.run_id("now").alias("run_id"),
        clock.run_key("now").alias("key"),
    )
    assert collect_sorted_rows(result_df) == [
        (
            now,
            (NOW.replace(hour=0) - now).days,
            (now + timedelta(weeks=1.0953)).date(),
            now.replace(tzinfo=None).isoformat(),
            Run(now).run_id,
            Run(now).key,
        )
        for now in sorted(timestamps)
    ]


def test_format_one_decimal_matches_python(spark):
    ties = [n / 20 for n in range(161)]
    values = [
        value
        for tie in ties
        for value in (math.nextafter(tie, 0), tie, math.nextafter(tie, 9))
    ]
    values += [1e-9, 0.005, 0.009, 1234.56]
    assert apply(spark, grading.format_one_decimal("value"), values, "double") == {
        value: f"{value:.1f}" for value in values
    }


def test_safe_ratio_returns_fraction_or_null_for_zero_divisor(spark):
    df = table(spark, "a bigint, b bigint", [(1, 2), (1, 0), (None, 2)])
    assert collect_sorted_rows(df.select(safe_ratio("a", "b"))) == [
        (None,),
        (None,),
        (0.5,),
    ]


def test_details_json_preserves_null_fields(spark):
    df = table(spark, "a string, b double", [('say "é"', None)])
    assert json.loads(df.select(details_json("a", "b")).first()[0]) == {
        "a": 'say "é"',
        "b": None,
    }


def test_string_field_extracts_only_strings_from_valid_json_objects(spark):
    invalid_inputs = [
        '{"k": 1}',
        '{"K": "v"}',
        '[{"k": "v"}]',
        '{"k": "v"} x',
        '{"k": "v"}{}',
        "{'k': 'v'}",
        "",
        None,
    ]
    expected = {' {"k": "v"}\n': "v", **dict.fromkeys(invalid_inputs)}
    assert (
        apply(spark, string_field(parse_json_object("value"), "k"), expected)
        == expected
    )


def test_parse_json_object_accepts_duplicate_keys(spark):
    expected = {
        '{"k": "A", "x": 1, "y": null, "x": [2]}': '{"k":"A","x":[2],"y":null}',
        '{"k": "A", "x": {"y": 1, "y": 2}}': r'{"k":"A","x":"{\"y\":1,\"y\":2}"}',
        '{"k": "A", "k": }': "{}",
        '{"k": "A", "x": \'single\'}': "{}",
        '{"k": "A", "x": "raw\ttab"}': "{}",
    }
    assert apply(spark, parse_json_object("value").cast("string"), expected) == expected


@given(TIMES, st.sampled_from(["", "batch7"]))
def test_run_key_round_trip(timestamp, label):
    assert Run.from_key(Run(timestamp, label).key) == Run(timestamp, label)


def test_run_timestamps_are_normalized_to_utc():
    assert (
        Run(datetime(2025, 11, 13, 9, tzinfo=timezone(timedelta(hours=1)))).run_id
        == "WD-2025-11-13-080000"
    )
    assert Run(datetime(2025, 11, 13, 8)) == Run(NOW)


@pytest.mark.parametrize(
    "rule",
    [{"expiry_high_days": 10}, {"shortfall_horizon_weeks": 1}, {"weeks_per_month": 0}],
)
def test_invalid_policy_raises_value_error(rule):
    with pytest.raises(ValueError):
        Policy(**rule)
