"""Tests for the IP directory selection rules, with one IP address per case."""

import pytest

from loglocus.jobs import directory
from loglocus.jobs.ad_log import get_valid_records
from loglocus.jobs.directory import SelectionRule
from tests.support import to_multiset, create_df, collect_multiset

REQUESTS = {
    # Exact duplicate records.
    "1.1.1.1": [("a", "Alva,North,XA"), ("a", "Alva,North,XA")],
    # Two records with the same location, with conflicting cities, and with different regions.
    "2.2.2.2": [("a", "Alva,North,XA"), (None, "Alva,North,XA")],
    "3.3.3.3": [("a", "Alva,North,XA"), ("a", "alva,North,XA")],
    "4.4.4.4": [("a", "Alva,North,XA"), ("a", "Alva,South,XA")],
    # Three valid records, and three records of which one is invalid.
    "5.5.5.5": [("a", "Alva,North,XA"), ("b", "Alva,North,XA"), ("c", "Alva,North,XA")],
    "6.6.6.6": [("a", "Alva,North,XA"), ("b", "Alva,North,XA"), ("c", "Alva")],
    # A location without a region, and one without a city.
    "7.7.7.7": [("a", "Brin,XA")],
    "8.8.8.8": [("a", ",North,XA")],
    # The last IP in a private range, the first public IP after it, and an empty IP.
    "172.31.255.255": [("a", "Alva,North,XA")],
    "172.32.0.0": [("a", "-,North,XA")],
    "": [("a", "Alva,North,XA")],
}
SINGLE_RECORD_ENTRIES = [
    ("1.1.1.1", "Alva", "North"),
    ("4.4.4.4", "Alva", "North"),
    ("4.4.4.4", "Alva", "South"),
    ("7.7.7.7", "Brin", "Brin"),
    ("8.8.8.8", "", "North"),
    ("172.32.0.0", "-", "North"),
]
TWO_RECORD_ENTRIES = [("2.2.2.2", "Alva", "North"), ("6.6.6.6", "Alva", "North")]


@pytest.fixture
def records(spark):
    rows = [(ip, *request) for ip, requests in REQUESTS.items() for request in requests]
    return get_valid_records(
        create_df(spark, "ip string, ua string, location string", rows)
    )


@pytest.mark.parametrize(
    ("rule", "max_records", "expected"),
    [
        (SelectionRule.LITERAL, 2, SINGLE_RECORD_ENTRIES),
        (SelectionRule.AGREE, 2, SINGLE_RECORD_ENTRIES + TWO_RECORD_ENTRIES),
        (
            SelectionRule.AGREE,
            3,
            [*SINGLE_RECORD_ENTRIES, *TWO_RECORD_ENTRIES, ("5.5.5.5", "Alva", "North")],
        ),
    ],
)
def test_entries_follow_selection_rule_and_record_limit(
    records, rule, max_records, expected
):
    assert collect_multiset(
        directory.entries(records, rule, max_records)
    ) == to_multiset(expected)


def test_publish_directory_includes_conflicting_keys_in_count(records, tmp_path):
    assert (
        directory.publish_directory(records, str(tmp_path)).region_keys
        == len(SINGLE_RECORD_ENTRIES + TWO_RECORD_ENTRIES) + 1
    )
    assert (
        directory.publish_directory(
            records.where("ip = 'none'"), str(tmp_path)
        ).region_keys
        == 0
    )
