"""Test the text, row key and binary decoding functions against known values."""

import base64
import math
import random
import zlib

import pytest
from pyspark.sql import functions as F

from saltwing.functions import keys, packed, text
from saltwing.layout import Layout
from tests.support import awkward, build, plain


def evaluate(spark, function, values, type_name="string"):
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {type_name}")
    return [
        row[1] for row in sorted(df.select("place", function(F.col("value"))).collect())
    ]


def assert_function_results(spark, function, cases, type_name="string"):
    assert dict(zip(cases, evaluate(spark, function, cases, type_name))) == cases


def test_string_hash_matches_known_values(spark):
    cases = {
        "": 0,
        "polygenelubricants": -(2**31),
        "AaBB": 2031744,
        "BBAa": 2031744,
        "é😀x": 61901292,
        None: None,
    }
    assert_function_results(spark, keys.string_hash, cases)


def test_string_hash_matches_jvm_hash_code(spark):
    rng = random.Random(1)
    strings = [
        "".join(rng.choices("aZ09-| \x00\x7fé温￿🚁", k=rng.randrange(70)))
        for _ in range(150)
    ]
    strings += ["".join(rng.choices("QK-0189~\x00", k=length)) for length in range(70)]
    assert evaluate(spark, keys.string_hash, strings) == list(
        map(spark._jvm.java.util.Objects.hashCode, strings)
    )


def test_salt_is_non_negative_for_min_int_hash(spark):
    assert_function_results(
        spark,
        lambda value: keys.salt_from_hash(keys.string_hash(value), 100),
        {"polygenelubricants": 48},
    )


def test_timestamp_parsing(spark):
    assert_function_results(
        spark,
        text.time_ms,
        {
            "2015-06-04T09:13:22.000+0000": 1433409202000,
            "2015-6-4T11:13:22.123999+02": 1433409202123,
            "1969-12-31T23:59:59.9999Z": -1,
            "2015-06-04T09:13:22.000z": None,
            " 2015-06-04T09:13:22.000Z": None,
            "2015-06-04T09:13:22.0123456789Z": None,
        }
        | {
            timestamp: plain.parse_timestamp_ms(timestamp)
            for timestamp in awkward.EDGE_CASE_TIMESTAMPS
        },
    )


def test_integer_and_boolean_parsing(spark):
    assert_function_results(
        spark,
        text.integer,
        {" +7 ": 7, "0" * 30 + "7": 7, "-2147483648": -(2**31), "2147483648": None},
    )
    assert_function_results(
        spark,
        text.integer,
        dict.fromkeys(["", "-", "1.0", "1e3", "7\n", "\t7", "٣", None]),
    )
    assert_function_results(
        spark,
        text.flag,
        {
            " Yes ": True,
            "t": True,
            "N": False,
            "0": False,
            "on": None,
            "": None,
            "true\n": None,
        },
    )


def test_tokenization_is_ascii_only(spark):
    # The Kelvin sign and the dotted capital I lowercase to ASCII letters.
    assert_function_results(
        spark,
        text.word_count,
        {"Chip-Detector 85°C": 4, "\u212a\u0130": 0, "": 0, None: None},
    )
    phrases = {
        "Chip-Detector 85°C": 1,
        "chipédetector, 85 c chip detector 85 C": 2,
        "chips detector 85 c": 0,
    }
    assert_function_results(
        spark,
        lambda value: text.count_phrase_occurrences(
            value, "chip", "detector", "85", "c"
        ),
        phrases,
    )
    assert_function_results(
        spark,
        lambda value: text.count_phrase_occurrences(value, "k"),
        {"k K ok k2 \u212a": 2, "": 0, None: None},
    )


def test_utc_month(spark):
    assert_function_results(
        spark,
        text.utc_month,
        {build.START_MS: "2025-03", build.START_MS - 1: "2025-02", -1: "1969-12"},
        "bigint",
    )


def test_dates_convert_between_time_zones(spark):
    def to_tokyo_time(value):
        return text.format_timestamp(
            text.parse_date(value, zone="Europe/Paris")["instant"],
            "d MMM, HH:mm",
            "Asia/Tokyo",
        )

    assert_function_results(
        spark,
        to_tokyo_time,
        {"July 5, 2025": "5 Jul, 07:00", "2025-01-05": "5 Jan, 08:00", "soon": None},
    )


def test_text_key_does_not_truncate_long_salts(spark):
    assert_function_results(
        spark,
        lambda salt: keys.text_key(salt, F.lit("a|b")),
        {7: "007|a|b", 12345: "12345|a|b"},
        "int",
    )


def test_readable_keys(spark):
    cases = {
        b"\x00|RW7|\xc3\x96": r"\x00\x7CRW7|Ö",
        b"040|a\xff": "040|a\ufffd",
        b"\xff": r"\xFF",
        b"": "",
    }
    assert_function_results(spark, keys.readable_key, cases, "binary")


def test_prefix_end(spark):
    cases = {
        b"04": b"05",
        b"\x00": b"\x01",
        b"\xaf\xff": b"\xb0",
        b"a\x0f\xff\xff": b"a\x10",
        b"\xff": None,
        b"": None,
    }
    assert_function_results(spark, keys.prefix_end, cases, "binary")


def test_row_key_components_round_trip(spark):
    key_components = [
        ("RW7", "QÖ-🚁", 0, "", -5),
        ("", "", 253402300799999, "a b\n", 10**15 - 1),
    ]
    rows = [(plain.row_key(*key),) for key in key_components] + [
        (key,) for key in awkward.MALFORMED_KEYS
    ]
    parsed_df = keys.filter_well_formed_keys(
        spark.createDataFrame(rows, "row_key binary")
    ).drop("row_key")
    assert sorted(map(tuple, parsed_df.collect())) == sorted(key_components)


@pytest.mark.parametrize(
    "layout", [Layout(), Layout(1, 1), Layout(4, 128), Layout(7, 4681)]
)
def test_keys_map_to_regions_by_start_key(spark, layout):
    row_keys = [
        b"",
        b"\x00",
        b"\x01",
        b"\x02",
        b"\x00\x09\xff",
        b"\x00\x0a",
        b"\x01\x00",
        b"\x7f\xff",
        b"\xff",
    ]
    start_keys = [layout.start_key(region) for region in range(layout.regions)]
    expected = {
        key: max(sum(start_key <= key for start_key in start_keys) - 1, 0)
        for key in row_keys
    }
    assert {key: layout.region_at(key) for key in row_keys} == expected
    assert_function_results(spark, layout.region_of, expected, "binary")


@pytest.mark.parametrize("arguments", [(0, 10), (10, -1), (400, 100), (1, 1, "")])
def test_invalid_layouts_are_rejected(arguments):
    with pytest.raises(ValueError):
        Layout(*arguments)


def test_inflate(spark):
    # The truncated and corrupt streams are synthetic.
    data = build.packed(range(200))
    stream = zlib.compress(data)
    streams = [
        stream,
        stream + b"xyz",
        stream[:-1],
        stream[:60],
        b"",
        stream[:-1] + b"\x00",
        b"hello",
    ]
    results = evaluate(
        spark,
        packed.inflate,
        [base64.b64encode(payload).decode() for payload in streams],
    )
    assert [result.packed_bytes for result in results] == list(map(len, streams))
    assert [result.cut_short for result in results] == [
        False,
        False,
        True,
        True,
        False,
        False,
        False,
    ]
    assert [result.data for result in results] == [
        data,
        data,
        data,
        data[:32],
        b"",
        None,
        None,
    ]


def test_base64_decoding_is_lenient(spark):
    cases = {"eJ_-": 3, "e": 0, "eJ=w": 1, "eJw=eJw=": 2, "eJ*w=": 2, "=eJw": 0}
    assert_function_results(
        spark, lambda value: packed.inflate(value)["packed_bytes"], cases
    )


def test_packed_array_decoding(spark):
    int32_bounds = [-(2**31), 2**31 - 1]
    assert_function_results(
        spark,
        packed.int32_array,
        {build.packed(int32_bounds) + b"\x01": int32_bounds, b"\x01": [], None: None},
        "binary",
    )
    assert_function_results(
        spark,
        packed.float32_array,
        {build.packed([1.5, -math.inf], "f"): [1.5, -math.inf], b"": []},
        "binary",
    )
    assert_function_results(
        spark, packed.uint8_array, {b"\x00\xff": [0, 255]}, "binary"
    )
    assert_function_results(
        spark, packed.uint16_array, {b"\x01\xff\x07": [0xFF01]}, "binary"
    )
