"""Tests for column functions, using Python's standard library parsers as the reference."""

import json
import random
import re
from datetime import datetime
from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from tests.support.awkward import (
    INVALID_NUMBERS,
    INVALID_TIMESTAMP_SUFFIXES,
    VALID_NUMBERS,
)
from tests.support.building import parse_utc, make_df
from tests.support.comparing import collect_sorted_rows
from vintagelake.functions import codes, links, stamps, text, utc
from vintagelake.functions.documents import is_json
from vintagelake.session import scoped_settings


def evaluate(spark, expression, inputs) -> dict:
    column = F.expr(expression) if isinstance(expression, str) else expression
    return dict(
        collect_sorted_rows(
            make_df(spark, zip(inputs), "text string")
            .repartition(1)
            .select("text", column)
        )
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(request, spark):
    with scoped_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def test_is_number_accepts_only_finite_decimals(either_mode):
    inputs = [*VALID_NUMBERS, *INVALID_NUMBERS, "1" * 50_000 + "x"]
    actual = evaluate(either_mode, f"{text.is_number('text')} IS TRUE", inputs)
    assert {value for value, is_valid in actual.items() if is_valid} == set(
        VALID_NUMBERS
    )


def test_as_integer_accepts_only_plain_32_bit_integers(either_mode):
    expected = {
        " +007 ": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "20.0": None,
        "\t5": None,
        "": None,
    }
    assert evaluate(either_mode, text.as_integer("text"), expected) == expected


def test_truncate_to_bigint_drops_fraction_without_precision_loss(either_mode):
    expected = {
        "5120.9": 5120,
        "5.12E+03": 5120,
        "-0.9": 0,
        "5120.9999999999999": 5120,
        "0.99999999999999999": 0,
        " -51209999999999999999999999e-22 ": -5120,
        ".001e5": 100,
        "9007199254740993.5": 2**53 + 1,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "1e400": None,
        "n/a": None,
    }
    assert evaluate(either_mode, text.truncate_to_bigint("text"), expected) == expected


def test_nullify_placeholder_trims_before_matching(spark):
    expected = {"-": None, " -  ": None, " 2017": "2017", "--": "--", " ": ""}
    assert evaluate(spark, text.nullify_placeholder("text"), expected) == expected


def test_literals_and_identifiers_escape_special_characters(spark):
    special_chars = "it's a \\ `name`.${java.version}"
    result_df = spark.sql(
        f"SELECT {text.literal(special_chars)} AS {text.quoted('a.`b`')}"
    )
    assert result_df.first().asDict() == {"a.`b`": special_chars}


def test_version_timestamp_parsing_matches_python_datetime(either_mode):
    def parse_timestamp(name):
        match = re.search(r"_(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\Z", name, re.ASCII)
        try:
            return match and datetime(*map(int, match.groups()))
        except ValueError:
            return None

    randint = random.Random(5).randint
    file_names = [
        f"é_{year:04d}0229_000000" for year in (0, 4, 1900, 2000, 2023, 2024, 9996)
    ]
    file_names += [f"f{suffix}" for suffix in INVALID_TIMESTAMP_SUFFIXES]
    file_names += ["_20240101_083000", "20240101_083000", "f_20240101_08300 ", "é" * 9]
    file_names += [
        f"f_{randint(1, 9999):04d}{randint(0, 13):02d}{randint(0, 32):02d}_{randint(0, 24):02d}{randint(0, 60):02d}{randint(0, 60):02d}"
        for _ in range(3000)
    ]
    result_df = stamps.with_version_timestamp(
        make_df(either_mode, zip(file_names), "source_file string").repartition(1)
    )
    assert dict(collect_sorted_rows(result_df)) == {
        name: parse_timestamp(name) for name in file_names
    }


def test_timestamp_suffix_and_date_fields_use_utc(spark):
    timestamps_df = make_df(
        spark, [(parse_utc("2025-12-31T23:59:59.9"),)], "moment timestamp"
    )
    row = timestamps_df.select(
        stamps.add_timestamp_suffix(F.lit("f"), "moment"),
        utc.to_utc_date("moment"),
        utc.format_utc_month("moment"),
    ).first()
    assert tuple(map(str, row)) == ("f_20251231_235959", "2025-12-31", "2025-12")


def test_strip_timestamp_suffix_removes_only_trailing_match(spark):
    expected = {
        "f_20240231_990000": "f",
        "f_20200101_000000_20210101_000000": "f_20200101_000000",
        "f_2024": "f_2024",
    }
    assert evaluate(spark, stamps.strip_timestamp_suffix("text"), expected) == expected


def test_decode_series_id_preserves_leading_zeros(spark):
    decoded_df = (
        make_df(spark, [("PRS00306032",)], "series_id string")
        .withColumns(codes.decode_series_id())
        .drop("series_id")
    )
    assert decoded_df.columns == [
        "season_code",
        "sector_code",
        "class_code",
        "measure_code",
        "duration_code",
    ]
    assert collect_sorted_rows(decoded_df) == [("S", "0030", "6", "03", "2")]


def test_is_json_requires_single_strictly_valid_value(spark):
    valid_json = [
        "{}",
        " [1, 2]\r\n",
        "null",
        '"a]"',
        "-1.5e3",
        json.dumps({"a": {"b": [None, "é"]}}, indent=2),
    ]
    invalid_json = [
        "",
        " ",
        "{} x",
        "{}{}",
        "1,2",
        "1]",
        '1,"x"]',
        "[1,]",
        "{'a': 1}",
        "NaN",
        "01",
        '{"a": ',
        '"\n"',
        None,
    ]
    assert evaluate(spark, is_json(F.col("text")), valid_json + invalid_json) == {
        body: body in valid_json for body in valid_json + invalid_json
    }


def test_is_json_validates_documents_exceeding_parser_limits(spark):
    valid_json = [
        '["' + "x" * 21_000_000 + '"]',
        "[" * 1100 + "]" * 1100,
        "1" * 2000,
        '{"a":' * 20_000 + "{}" + "}" * 20_000,
    ]
    nested_template = "[" * 1100 + "%s" + "]" * 1100
    invalid_json = [
        nested_template % fragment
        for fragment in (
            "1,",
            "1 2",
            '{"a"}',
            "{1:2}",
            "01",
            '"\n"',
            "s",
            "]",
            "[",
            "}",
        )
    ]
    invalid_json.append(nested_template % 1 + "1")
    valid_df = make_df(
        spark, enumerate(valid_json + invalid_json), "number int, text string"
    ).filter(is_json(F.col("text")))
    assert collect_sorted_rows(valid_df.select("number")) == [(0,), (1,), (2,), (3,)]


@pytest.mark.parametrize(
    "base",
    ["https://a.example/b/c/", "https://a.example/b/c/d?q=1", "https://a.example"],
)
def test_url_resolution_matches_urljoin(spark, base):
    hrefs = ["g", "./g", "g/", "/g", "//b.example/g", "?y", "g?y/./x#s", "#s", ""]
    hrefs += [
        "..",
        "../g",
        "../../../g",
        "g/../h",
        "pr.q%26a",
        ".hidden",
        "http://b.example/x",
    ]
    joined_urls = evaluate(spark, links.join_url(text.literal(base), "text"), hrefs)
    resolved_urls = evaluate(
        spark, links.remove_dot_segments("text"), set(joined_urls.values())
    )
    assert {href: resolved_urls[joined_urls[href]] for href in hrefs} == {
        href: urljoin(base, href) for href in hrefs
    }
