"""Edge-case tests for column expressions."""

from datetime import UTC, date, datetime
from ipaddress import IPv4Address
from random import Random

import pytest

from loglocus.functions import addresses, aggregates, dates
from loglocus.functions.locations import is_valid_location, parse_location
from loglocus.functions.text import decode_utf8, split_fields
from tests.awkward import BAD_IPS, BAD_LOCATIONS
from tests.support import create_df, settings


def evaluate(spark, data_type, inputs, expression):
    df = create_df(spark, f"value {data_type}", [(value,) for value in inputs])
    return dict(
        zip(inputs, df.select(expression).toArrow().column(0).to_pylist(), strict=True)
    )


@pytest.mark.parametrize("separator", [",", " ", ".", "_", "|", "x"])
def test_split_drops_only_trailing_empty_fields(spark, separator):
    cases = {"": [""], ",": [], ",,": [], "a": ["a"], "a,,": ["a"]}
    cases |= {",b": ["", "b"], "a,,c,": ["a", "", "c"], ",\n": ["", "\n"]}
    expected = {
        text.replace(",", separator): fields for text, fields in cases.items()
    } | {None: None}
    assert (
        evaluate(spark, "string", expected, split_fields("value", separator))
        == expected
    )


def test_ip_to_long(spark):
    expected = {
        "0.0.0.0": 0,
        "1.2.3.4": 16909060,
        "010.008.00.1": 168296449,
        "255.255.255.255": 2**32 - 1,
    }
    expected |= dict.fromkeys(BAD_IPS)
    assert (
        evaluate(spark, "string", expected, addresses.ip_to_long("value")) == expected
    )


def test_long_to_ip(spark):
    expected = {
        number: str(IPv4Address(number))
        for number in Random(1).sample(range(2**32), 200)
    } | {None: None}
    assert (
        evaluate(spark, "bigint", expected, addresses.long_to_ip("value")) == expected
    )


def test_string_and_numeric_private_ip_checks_are_consistent(spark):
    formats_expr = (
        "explode(array('%d.%d.0.0', '%03d.%03d.255.255', '%02d.%02d.7.7')) AS format"
    )
    ips_df = (
        spark.range(65536)
        .selectExpr("id", formats_expr)
        .selectExpr("printf(format, id DIV 256, id % 256) AS ip")
    )
    classified_df = ips_df.select(
        addresses.is_public_dotted_quad("ip"),
        addresses.is_private(addresses.ip_to_long("ip")),
    )
    counts_df = (
        classified_df.toDF("public", "private").groupBy("public", "private").count()
    )
    private_count = 3 * (256 + 16 + 1)
    assert sorted(counts_df.collect()) == [
        (False, True, private_count),
        (True, False, 3 * 65536 - private_count),
    ]


def test_classify_ip(spark):
    cases = {
        "9.255.255.255": "public",
        "10.0.0.0": "private",
        "172.31.255.255": "private",
        "172.32.0.0": "public",
    }
    cases |= {
        "0.0.0.0": "reserved",
        "169.254.1.1": "reserved",
        "223.255.255.255": "public",
        "224.0.0.0": "reserved",
    }
    expected = {int(IPv4Address(ip)): category for ip, category in cases.items()}
    expected |= {None: "missing", -1: "out_of_range", 2**32: "out_of_range"}
    assert (
        evaluate(spark, "bigint", expected, addresses.classify_ip("value")) == expected
    )


def test_location_parsing_and_validation(spark):
    expected = {
        "a,b": ("a", "a"),
        "a,b,,": ("a", "a"),
        "a,b,c": ("a", "b"),
        ",b": ("", ""),
        " a ,,c": (" a ", ""),
    }
    expected |= dict.fromkeys(BAD_LOCATIONS, (None, None))
    cities, regions = (
        evaluate(spark, "string", expected, column)
        for column in parse_location("value").values()
    )
    assert {
        location: (cities[location], regions[location]) for location in expected
    } == expected
    is_valid = evaluate(spark, "string", expected, is_valid_location("value"))
    assert [
        location for location in expected if not is_valid[location]
    ] == BAD_LOCATIONS


def test_decode_utf8_replaces_maximal_subparts(spark):
    # Generate deliberately malformed UTF-8 from the encoding's boundary byte values.
    rng = Random(1)
    boundary_bytes = bytes.fromhex("41808f909fa0bfc0c2dfe0e1edeff0f1f4f5ff")
    samples = {
        bytes(rng.choices(boundary_bytes, k=rng.randint(1, 6))) for _ in range(3000)
    }
    expected = {raw: raw.decode(errors="replace") for raw in samples}
    assert evaluate(spark, "binary", expected, decode_utf8("value")) == expected


@pytest.mark.parametrize("zone", ["Pacific/Kiritimati", "America/Los_Angeles"])
def test_utc_date_ignores_session_time_zone(spark, zone):
    timestamps = [
        datetime(2018, 7, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC),
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate(spark, "timestamp", timestamps, dates.utc_date("value")) == {
            ts: ts.date() for ts in timestamps
        }


def test_run_date_round_trips_through_file_name(spark):
    assert dates.format_run_date_suffix(date(2018, 8, 5)) == "_5_AUGUST_2018"
    run_dates = [date(2016, month, day) for month in range(1, 13) for day in (1, 29)]
    expected = {
        f"directory{dates.format_run_date_suffix(run_date)}.csv": run_date
        for run_date in run_dates
    }
    invalid_names = [
        "x_30_FEBRUARY_2018.csv",
        "x_05_MAY_2018.csv",
        "x_5_MAY_2018.csv.bak",
        "x_5_MA_2018.csv",
    ]
    expected |= dict.fromkeys(invalid_names)
    assert (
        evaluate(spark, "string", expected, dates.parse_run_date("value")) == expected
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], (0, None, None, 0)),
        ([("a", 3), ("a", 67)], (67, "a", "a", 1)),
        ([("b", 2), ("a", 2), ("c", -1), (None, 9)], (9, None, "a", 3)),
    ],
)
def test_aggregates(spark, rows, expected):
    df = create_df(spark, "name string, weight bigint", rows)
    actual_df = df.agg(
        aggregates.sum_or_zero("weight", where=df.weight > 5),
        aggregates.single_value_or_null("name"),
        aggregates.weighted_mode("name", "weight"),
        aggregates.count_distinct_mod_64("weight"),
    )
    assert actual_df.collect() == [expected]
