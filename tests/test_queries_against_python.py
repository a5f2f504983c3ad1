"""Compare exact queries that have no SQL equivalent with brute-force Python implementations."""

import re
import unicodedata
from collections import Counter, defaultdict
from ipaddress import IPv4Address, IPv4Network, summarize_address_range

from loglocus.plans import sql
from loglocus.plans.ad_log import ad_dump_preflight, city_spelling_variants
from loglocus.plans.directory import ip_directory_from_binary_file
from loglocus.plans.ranges import range_to_cidr
from loglocus.plans.streams import stream_unknown_ips
from loglocus.plans.unknown_traffic import heavy_unknown_prefixes
from tests.support import to_multiset, collect_multiset, fetch_sql_rows


def is_public_ip(text):
    if not re.fullmatch(r"([0-9]{1,3}\.){3}[0-9]{1,3}", text):
        return False
    a, b, *rest = map(int, text.split("."))
    return max(a, b, *rest) < 256 and not (
        a == 10 or (a == 172 and 16 <= b < 32) or (a, b) == (192, 168)
    )


def test_directory_from_binary_file(spark, tables):
    places_by_ip = defaultdict(list)
    for row in set(
        fetch_sql_rows(
            tables, "FROM ad_dump WHERE ip IS NOT NULL AND location IS NOT NULL"
        )
    ):
        ip, fields = row[0].decode(errors="replace"), row[2].decode(
            errors="replace"
        ).rstrip(",").split(",")
        if is_public_ip(ip) and len(fields) >= 2:
            places_by_ip[ip].append((fields[0], fields[len(fields) > 2]))
    expected = {
        (ip, city, region)
        for ip, places in places_by_ip.items()
        for city, region in places
        if len(places) <= 2
        and all(other[0] == city for other in places if other[1] == region)
    }
    assert collect_multiset(
        ip_directory_from_binary_file(spark, tables)
    ) == to_multiset(expected)


def test_ad_dump_preflight(spark, tables):
    def is_well_formed(ip):
        return (
            re.fullmatch(rb"([0-9]{1,3}\.){3}[0-9]{1,3}", ip)
            and max(map(int, ip.split(b"."))) < 256
        )

    rows = fetch_sql_rows(
        tables, "SELECT ip, location FROM ad_dump WHERE location IS NOT NULL"
    )
    malformed_counts = Counter(
        ip
        for ip, location in rows
        if ip and not is_well_formed(ip) and b"," in location.rstrip(b",")
    )
    expected = [
        (ip.hex().upper(), ip.decode(errors="replace"), count)
        for ip, count in malformed_counts.items()
    ]
    assert collect_multiset(ad_dump_preflight(spark, tables)) == to_multiset(expected)


def test_range_to_cidr(spark, tables):
    expected = [
        (line_id, str(block), block.num_addresses)
        for line_id, low, high, _ in fetch_sql_rows(
            tables, f"WITH {sql.RANGES_CTES} FROM ranges"
        )
        if high >= 0 and low < 2**32
        for block in summarize_address_range(
            IPv4Address(max(low, 0)), IPv4Address(min(high, 2**32 - 1))
        )
    ]
    assert collect_multiset(range_to_cidr(spark, tables)) == to_multiset(expected)


def test_heavy_unknown_prefixes(spark, tables):
    unknown_ips_sql = f"WITH {sql.VIEWS_CTES} SELECT ip FROM marked WHERE NOT covered AND ip BETWEEN 0 AND 4294967295"
    view_ips = [ip for (ip,) in fetch_sql_rows(tables, unknown_ips_sql)]
    expected, remaining_ips = [], view_ips
    for host_bits in range(33):
        totals, residuals = Counter(ip >> host_bits for ip in view_ips), Counter(
            ip >> host_bits for ip in remaining_ips
        )
        heavy_hitters = {
            prefix
            for prefix, count in residuals.items()
            if 200 * count >= len(view_ips)
        }
        expected += [
            (
                str(IPv4Network((prefix << host_bits, 32 - host_bits))),
                totals[prefix],
                residuals[prefix],
            )
            for prefix in heavy_hitters
        ]
        remaining_ips = [
            ip for ip in remaining_ips if ip >> host_bits not in heavy_hitters
        ]
    assert collect_multiset(heavy_unknown_prefixes(spark, tables)) == to_multiset(
        expected
    )


def test_city_spelling_variants(spark, tables):
    def normalize_city(city):
        unaccented = "".join(
            char
            for char in unicodedata.normalize("NFD", city)
            if unicodedata.category(char) != "Mn"
        )
        return " ".join(filter(None, unaccented.lower().split(" ")))

    city_counts_sql = f"WITH {sql.DIRECTORY_CTES} SELECT city_name, count(*) FROM requests WHERE city_name IS NOT NULL GROUP BY 1"
    canonical_names, expected = {}, []
    for city, request_count in sorted(
        fetch_sql_rows(tables, city_counts_sql),
        key=lambda row: (-row[1], row[0].encode()),
    ):
        if normalized := normalize_city(city):
            expected.append(
                (
                    city,
                    normalized,
                    canonical_names.setdefault(normalized, city),
                    request_count,
                )
            )
    assert collect_multiset(city_spelling_variants(spark, tables)) == to_multiset(
        expected
    )


def test_stream_unknown_ips(spark, tables):
    unknown_views_sql = f"WITH {sql.VIEWS_CTES} SELECT ip, event_id FROM marked WHERE NOT covered AND ip IS NOT NULL"
    unknown_views = set(fetch_sql_rows(tables, unknown_views_sql))
    emitted_rows = list(collect_multiset(stream_unknown_ips(spark, tables)).elements())
    assert sorted(ip for ip, _ in emitted_rows) == sorted(
        {ip for ip, _ in unknown_views}
    )
    assert unknown_views.issuperset(emitted_rows)
