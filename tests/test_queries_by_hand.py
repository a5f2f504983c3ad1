"""Test queries on a small synthetic dataset against hand-calculated results."""

from datetime import UTC, date, datetime, timedelta

import pytest

from loglocus.plans.catalog import named_queries
from loglocus.plans.directory import rare_ip_records_sorted
from loglocus.plans.locate import location_lookup_publish
from tests.support import to_multiset, collect_multiset, write_tables

# Integer values of 1.0.0.0, 2.0.0.0 and 3.0.0.0.
ONE, TWO, THREE = 2**24, 2 * 2**24, 3 * 2**24
FIRST_RUN = date(2018, 3, 1)
SECOND_RUN = date(2018, 4, 1)


def view(ip, visitor_id, day, minute=0, second=0):
    ts = datetime(2018, 7, day, 12, tzinfo=UTC) + timedelta(
        minutes=minute, seconds=second
    )
    return 0, ip, ts, visitor_id, "a.example", "/", "agent", f"2018_07_{day:02d}"


def make_ad_request(ip, location, month=7, ua="agent", hour=0):
    return (
        ip,
        ua,
        location,
        datetime(2018, month, 1, hour, tzinfo=UTC),
        f"2018_{month:02d}_01",
    )


TABLES = {
    "range_lines": [
        (1, f"{ONE},{ONE + 9},Alva,North,XA"),
        (2, f"{ONE + 10},{ONE + 19},Brin,South,XA"),
        (3, f"{ONE + 5},{ONE + 15},Corm,West,XA"),
        (4, f"{ONE + 19},{ONE + 20}"),
    ],
    "page_views": [
        *(view(ONE + 1, 7, 1, minute) for minute in (0, 30, 61)),
        view(ONE + 11, 7, 1),
        view(ONE + 12, 7, 2),
        view(TWO + 1, 8, 2),
        # A crawler that requests one page per second.
        *(view(THREE, 0, 2, second=second) for second in range(44)),
    ],
    "ad_requests": [
        *(make_ad_request(f"2.0.0.{host}", "Dale,East,XA") for host in range(1, 6)),
        *(
            make_ad_request("2.0.0.1", "Dale,East,XA", ua="other", hour=hour)
            for hour in (1, 2)
        ),
        make_ad_request("2.0.0.1", "Dale,East,XA", month=8),
        make_ad_request("4.0.0.1", "Eden,East,XA"),
        make_ad_request("4.0.0.1", "Fell,East,XA", month=8),
    ],
    "past_entries": [
        ("1.0.0.3", "Alva", "North", FIRST_RUN),
        ("1.0.0.3", "Gram", "North", SECOND_RUN),
        ("1.0.0.4", "Gram", "North", FIRST_RUN),
        ("1.0.0.4", "Gram", "North", SECOND_RUN),
        ("1.0.0.7", "Gram", "North", FIRST_RUN),
        ("1.0.0.7", "Gram", "North", SECOND_RUN),
        ("1.0.0.7", "Holt", "North", SECOND_RUN),
    ],
}

EXPECTED = {
    "visit_coverage_by_day": [
        (date(2018, 7, 1), 3, 3, 1.0),
        (date(2018, 7, 2), 3, 1, 1 / 3),
    ],
    "coverage_by_automation": [(False, 6, 5, 4, 1, 5 / 6), (True, 44, 0, 1, 1, 0.0)],
    "coverage_with_directory": [
        ("range", 3, 5, 10.0),
        ("directory", 1, 1, 2.0),
        ("nothing", 1, 44, 88.0),
    ],
    "directory_backtest": [(1, 5, 1, 1, 0), (2, 1, 1, 1, 1)],
    "directory_run_changes": [(FIRST_RUN, 3, 0, 3, 0, 0), (SECOND_RUN, 3, 1, 0, 1, 1)],
    "range_shadowed_lines": [(3, ONE + 5, ONE + 15, "Corm,West,XA")],
    "range_additions": [(TWO, TWO + 255, "Dale", "East", 1)],
    "visitor_home_place": [(7, "Brin", "South", 2, 2)],
    "directory_record_columns_impact": [
        ("2.0.0.1", "Dale", "East", 2, 3, False),
        *((f"2.0.0.{host}", "Dale", "East", 1, 1, True) for host in range(2, 6)),
        ("4.0.0.1", "Eden", "East", 1, 1, True),
    ],
    "location_lookup_publish": [
        (ONE, ONE + 2, "Alva", "North", "range"),
        (ONE + 3, ONE + 4, "Gram", "North", "directory"),
        (ONE + 5, ONE + 9, "Alva", "North", "range"),
        (ONE + 10, ONE + 19, "Brin", "South", "range"),
        (ONE + 20, ONE + 20, None, None, "range"),
    ],
}


@pytest.fixture(scope="module")
def few_rows(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("few_rows"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, few_rows, name):
    assert collect_multiset(named_queries()[name](spark, few_rows)) == to_multiset(
        EXPECTED[name]
    )


def test_sorted_rare_records_are_registered_as_temp_view(spark, few_rows):
    spark.catalog.dropTempView("rare_ip_records")
    rare_ip_records_sorted(spark, few_rows)
    pairs_df = spark.sql(
        "SELECT ip, min(sort_position) FROM rare_ip_records GROUP BY ip HAVING count(*) = 2"
    )
    assert collect_multiset(pairs_df) == to_multiset([("2.0.0.1", 1), ("4.0.0.1", 7)])


def test_rerun_overwrites_lookup_table(spark, few_rows, empty_tables, tmp_path):
    assert not location_lookup_publish(spark, few_rows, str(tmp_path)).isEmpty()
    assert location_lookup_publish(spark, empty_tables, str(tmp_path)).isEmpty()
