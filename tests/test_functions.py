"""Tests for column expressions on edge-case values. All malformed inputs are synthetic."""

import json
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starwright.functions.aggregates import sum_quotients
from starwright.functions.dates import (
    elapsed_minutes,
    iana_zone_names,
    month_start,
    parse_date,
)
from starwright.functions.json_text import (
    member_type,
    number_text,
    parse_object,
    string_value,
)
from starwright.functions.numbers import parse_digits, parse_money, to_money
from starwright.functions.text import match_form, usable_phone, value_pattern
from starwright.operators.profiling import profile_json_keys
from starwright.sources.literals import create_literal_df
from tests.compare import assert_rows_equal, collect_sorted


@pytest.mark.parametrize(
    ("convert", "cases"),
    [
        (
            lambda text: parse_digits(text, 9),
            {"007": 7, "1234567890": None, "５": None, "5\n": None, "-1": None},
        ),
        (
            parse_money,
            {
                "-1.5": Decimal("-1.50"),
                "1.005": None,
                "1,5": None,
                "5.": None,
                "+5": None,
            },
        ),
        (
            parse_date,
            {
                "29/02/2024": date(2024, 2, 29),
                "20230229": None,
                "1899-12-31": None,
                "2024-1-5": None,
            },
        ),
        (match_form, {"  New   TOWN ": "new town", "\tÖ": "\tö"}),
        (usable_phone, {"(555) 0100": "5550100", "000-000-0000": None, "12 34": None}),
        (value_pattern, {" Ab-12é": " Aa-99é", "": ""}),
    ],
)
def test_text_conversions(spark, convert, cases):
    df = create_literal_df(spark, [(text,) for text in cases], "text string")
    assert_rows_equal(df.select("text", convert(F.col("text"))), cases.items())


def test_to_money_rounds_shortest_decimal_representation(spark):
    cases = {
        1.005: Decimal("1.01"),
        -2.675: Decimal("-2.68"),
        1e16: None,
        float("inf"): None,
    }
    df = create_literal_df(spark, list(enumerate(cases)), "n int, value double")
    assert_rows_equal(
        df.select("n", to_money(F.col("value"))), enumerate(cases.values())
    )


def test_sum_quotients_avoids_catastrophic_cancellation(spark):
    max_amount = Decimal("9999999999999999.99")
    df = create_literal_df(
        spark,
        [(max_amount, 7), (Decimal("0.01"), 3), (-max_amount, 7)],
        "amount decimal(18,2), n bigint",
    )
    assert_rows_equal(df.agg(sum_quotients(df.amount, df.n)), [(0.01 / 3,)])


def test_timestamps_in_session_dst_gap_are_not_shifted(spark):
    timestamps = [(datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 1, 0, 1))]
    df = create_literal_df(spark, timestamps, "start timestamp_ntz, end timestamp_ntz")
    assert_rows_equal(
        df.select(elapsed_minutes(df.start, df.end), month_start("start")),
        [(-89, date(2024, 3, 1))],
    )


def test_iana_zone_names_are_region_based(spark):
    names = set(iana_zone_names(spark))
    assert {"Europe/Berlin", "Etc/GMT+5"} <= names and not {
        "UTC",
        "SystemV/EST5",
    } & names


class RawJsonNumber(str):
    """The unparsed source text of a JSON number."""


def reference_parse_members(text: str) -> dict | None:
    """Parse ``text`` with Python's JSON parser and return its members in the ``describe_members`` format."""
    try:
        parsed = json.loads(
            text, parse_int=RawJsonNumber, parse_float=RawJsonNumber, parse_constant=int
        )
    except ValueError:
        return None
    json_types = {
        RawJsonNumber: "number",
        str: "string",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    if not isinstance(parsed, dict):
        return None
    return {
        name: [json_types[type(value)], value if isinstance(value, str) else None]
        for name, value in parsed.items()
    }


def describe_members(spark, texts: list[str]) -> list[dict | None]:
    def describe_entry(entry):
        value = entry["value"]
        return F.array(
            entry["key"],
            member_type(value),
            F.coalesce(string_value(value), number_text(value)),
        )

    df = create_literal_df(spark, list(enumerate(texts)), "n int, text string")
    entries = F.transform(
        F.map_entries(parse_object(F.col("text"), "map<string,string>")), describe_entry
    )
    rows = collect_sorted(df.select("n", entries))
    return [
        None if members is None else {name: rest for name, *rest in members}
        for _, members in rows
    ]


def test_json_parsing_matches_strict_parser(spark):
    valid_texts = [
        '{"a": -1.50e+3, "b": "x:\\"y\\\\", "c": [1, {"d": null}], "e": {"f": [true]}, "": false}',
        '\n{"a":0,"a":"again","\\u0062":"\\u00e9\\n$1","n":null}\t',
    ]
    texts = [
        *valid_texts,
        '{"a":NaN}',
        "{1:2}",
        '{"a":01}',
        '{"a":1,}',
        "{},null]}",
        '{}],"entries":[null,{}',
        '""',
        "{},{}",
    ]
    rng = random.Random(3)
    for _ in range(3000):
        text = rng.choice(valid_texts)
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text))
            text = (
                text[:position]
                + rng.choice(["", "", *"{}[]\",:\\ 0-.en\t\x0b'"])
                + text[position + rng.randint(0, 2) :]
            )
        texts.append(text)
    for text, actual in zip(texts, describe_members(spark, texts), strict=True):
        assert actual == reference_parse_members(text), text


def test_json_parsing_handles_large_documents(spark):
    text = json.dumps(
        {"remark": '"quoted" ' * 50_000, "list": [[]] * 50_000, "last": 1}
    )
    assert describe_members(spark, [text, text[:400_000]]) == [
        reference_parse_members(text),
        None,
    ]


def test_duplicate_json_key_is_counted_once(spark):
    texts = ['{"a": 1, "a": 2, "b": null}', '{"a": 3}', "{}", "[]", None]
    profile_df = profile_json_keys(
        create_literal_df(spark, [(1, text) for text in texts], "p int, text string"),
        "text",
        "p",
    )
    assert_rows_equal(
        profile_df.select("member_name", "object_count", "share"),
        [("a", 2, 2 / 3), ("b", 1, 1 / 3)],
    )
