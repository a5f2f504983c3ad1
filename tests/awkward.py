"""Small edge-case tables. All values, including the corrupted text, are synthetic test data."""

from datetime import UTC, date, datetime, timedelta
from ipaddress import IPv4Address
from random import Random

MIN, MAX = -(2**63), 2**63 - 1
HOT_IP = int(IPv4Address("203.0.113.77"))

NETWORKS = [
    int(IPv4Address(start))
    for start in ("9.0.0.0", "11.0.255.0", "11.1.0.0", "198.51.100.0", "203.0.113.0")
]
PRIVATE_RANGE_BOUNDS = [
    167772160,
    184549375,
    2886729728,
    2887778303,
    3232235520,
    3232301055,
]
SPECIAL_IPS = [
    bound + offset for bound in PRIVATE_RANGE_BOUNDS for offset in (-1, 0, 1)
] + [0, 2130706433, 2851995649, 2**32 - 1]
OUT_OF_RANGE_IPS = [
    MIN,
    MIN + 1,
    -(2**40),
    -70000,
    -1,
    2**32,
    2**32 + 5,
    2**40 + 3,
    2**48 - 1,
    2**55,
    MAX - 1,
    MAX,
]

FOLDERS = [
    *(
        "2018_06_30",
        "2018_07_01",
        "2018_07_01",
        "2018_07_02",
        "2018_07_02",
        "2018_08_01",
        "2018_07",
        "2018_07_",
    ),
    *(
        "2018_07_14_retry",
        "2018_7_09",
        "2018_075_1",
        "2018_13_01",
        "2018_06_31",
        "staging",
        "old copy [1]",
        "007",
    ),
]
LOCATIONS = [
    *(
        "Alva,North,XA",
        "Alva,North,XA",
        "Alva,South,XA",
        "Brin,North,XA",
        "Alva,XA",
        "Brin,XA,,",
        "Corm,XA",
    ),
    *(
        "alva,North,XA",
        " Alva  Bay ,North,XA",
        "Alva Bay,North,XA",
        "Álva,North,XA",
        "Álva,North,XA",
    ),
    *(
        ",North,XA",
        "Alva,,XA",
        ",XA",
        ",,,x",
        "-,North,XA",
        'Alva "Old",No:rth,XA',
        "Alva,North,XA,extra",
    ),
    *(
        "\U0001f3d4,North,XA",
        "Ａ,North,XA",
        "İΣ ΟΣ,XA",
        " ́ ,XA",
        "Al\nva,Nor\r\nth,XA",
    ),
    *("back\\,North\\,XA", "null,#1,XA"),
]
BAD_LOCATIONS = [None, "", ",", ",,", "Alva", "Alva,", "Alva,,"]
BAD_IPS = [
    None,
    "",
    " 9.0.0.1",
    "9.0.0.1\n",
    "9.0.0",
    "9.0.0.1.",
    "9.0.0.256",
    "9.0.0.0001",
    "::1",
    "9.0.0.١",
]
BAD_RANGE_LINES = [
    *(
        "",
        "ip_from,ip_to,label",
        "# note",
        "5",
        "5,",
        ",5",
        "1;9",
        " 1,9",
        "1, 9",
        "1,9 ",
        '"1","9"',
        "1.0,9",
    ),
    *(
        "1e1,99",
        "1,9223372036854775808",
        "-9223372036854775809,0",
        "+-1,9",
        "١,9",
        "1,9L",
        "0x1,9",
        "1_0,99",
    ),
]
CSV_LINES = [
    *(
        "ip,city_name,region_name",
        "",
        ",,",
        "9.0.0.1,Alva,North",
        "9.0.0.1,Alva,North",
        '"9.0.0.2","A,b","say ""hi"""',
    ),
    *(
        "9.0.0.3,,",
        '9.0.0.3,"",""""',
        " 9.0.0.4,a,b",
        "9.0.0.4, a ,b ",
        '9.0.0.5,"open,b',
        '9.0.0.5,a"b,c',
    ),
    *(
        '9.0.0.5,"a"b,c',
        "9.0.0.6,a",
        "9.0.0.6,a,b,",
        "9.0.0.256,a,b",
        "009.000.000.007,a,b ",
    ),
    '9.0.0.8,"' + 'x""' * 20000 + '",b',
]
CSV_NAMES = [
    *(
        "directory_2_FEBRUARY_2018.csv",
        "other_29_FEBRUARY_2016.csv",
        "directory_29_FEBRUARY_2018.csv",
        "latest.csv",
    ),
    *(
        "directory_02_MAY_2018.csv",
        "directory_2_May_2018.csv",
        "directory_2_SMARCH_2018.csv",
        "2_MAY_2018.csv",
    ),
]
WORDS = [
    "a",
    "a",
    "b",
    "A",
    "ab",
    "á",
    "á",
    "",
    "",
    "x\ty",
    "x y",
    "\U0001f3d4",
    "Ａ",
    *"cdefgh",
]


def tables(seed):
    random = Random(seed)
    ranges = range_lines(random)
    next_ranges = [line for line in ranges if random.random() < 0.8] + range_lines(
        random
    )[:25]
    requests = ad_requests(random)
    return {
        "page_views": page_views(random),
        "ad_requests": requests,
        "ad_dump": ad_dump(random, requests),
        "range_lines": with_ids((line,) for line in ranges),
        "range_lines_next": with_ids((line,) for line in next_ranges),
        "past_entries": past_entries(random),
        "export_lines": with_ids(
            (name, line) for name in CSV_NAMES for line in CSV_LINES
        ),
        "text_lines": with_ids(text_lines(random)),
    }


def with_ids(rows):
    return [(3 * position - 20, *row) for position, row in enumerate(rows)]


def random_ip(random):
    if random.random() < 0.3:
        return HOT_IP
    return (
        random.choice(SPECIAL_IPS)
        if random.random() < 0.1
        else random.choice(NETWORKS) + 7 * random.randrange(45)
    )


def random_ip_string(random):
    if random.random() < 0.08:
        return random.choice(BAD_IPS)
    width = 3 if random.random() < 0.15 else 1
    return ".".join(
        str(octet).zfill(width) for octet in IPv4Address(random_ip(random)).packed
    )


def random_timestamp(random):
    if random.random() < 0.05:
        return None
    days = [(2018, 7, 1)] * 6 + [
        (2018, 7, 2),
        (2018, 7, 8),
        (2018, 7, 9),
        (2018, 8, 1),
        (2018, 11, 1),
        (1970, 1, 1),
    ]
    minutes = random.choice([-35, -5, 0, 0, 0, 0, 2, 5, 5, 10, 40, 70])
    offset = timedelta(minutes=minutes, microseconds=random.choice([-1, 0, 0, 0, 1]))
    return datetime(*random.choice(days), tzinfo=UTC) + offset


def page_views(random):
    rows = [
        (
            random.randrange(700),
            (
                random.choice([None, None, *OUT_OF_RANGE_IPS])
                if random.random() < 0.08
                else random_ip(random)
            ),
            random_timestamp(random),
            (
                random.choice([None, 0, 0, MIN])
                if random.random() < 0.4
                else random.randrange(450)
            ),
            random.choice([None, "", "a.example", "A.example"]),
            random.choice([None, "", "/"]),
            random.choice([None, "", "one", "two"]),
            random.choice(FOLDERS),
        )
        for _ in range(900)
    ]
    return rows + [
        (*row[:-1], random.choice([row[-1], *FOLDERS[:3]]))
        for row in random.choices(rows, k=100)
    ]


def ad_requests(random):
    rows = [
        (
            random_ip_string(random),
            random.choice([None, "", "one", "two"]),
            random.choice(
                random.choice(
                    [BAD_LOCATIONS, LOCATIONS, LOCATIONS, LOCATIONS[:2], LOCATIONS[:4]]
                )
            ),
            random_timestamp(random),
            random.choice(FOLDERS),
        )
        for _ in range(700)
    ]
    # One IP block for each location vote outcome: a winner, a tie and too few voters.
    votes_by_block = {
        "12.0.0": [(1, 0), (2, 0), (3, 2)],
        "12.0.1": [(1, 0), (2, 0), (3, 2), (3, 3)],
        "12.0.2": [(1, 0), (2, 0)],
    }
    vote_rows = [
        (f"{block}.{host}", "one", LOCATIONS[location_index], None, "2018_07_01")
        for block, votes in votes_by_block.items()
        for host, location_index in votes
    ]
    return rows + random.choices(rows, k=150) + vote_rows


def ad_dump(random, requests):
    corruption_prefixes = [b""] * 12 + [
        b"\xff",
        b"\xe2\x82",
        b"\xed\xa0\x80",
        b"\xf0\x9f\x8f",
        b"\xc0\xaf",
    ]
    rows = [
        tuple(
            text and random.choice(corruption_prefixes) + text.encode()
            for text in row[:3]
        )
        for row in requests
    ]
    # Three records with distinct bytes that would become duplicates after decoding.
    return rows + [
        (b"8.8.8.8", agent, b"Alva,North,XA") for agent in (b"\xfd", b"\xfe", b"\xff")
    ]


def range_lines(random):
    labels = [
        "",
        ",",
        ",-",
        ",XA",
        *("," + text for text in LOCATIONS if "\n" not in text),
    ]
    bounds = [
        (MIN, MIN),
        (MIN + 1, MIN + 70000),
        (-70000, 3),
        (2**32 - 300, 2**32 + 2),
        (2**40, 2**48 - 2),
    ]
    bounds += [
        (2**48 + 9, MAX),
        (2**54, 2**56),
        (MAX, MAX),
        (NETWORKS[1] + 200, NETWORKS[2] + 20),
    ]
    for _ in range(60):
        start = (
            random.choice(NETWORKS)
            + 7 * random.randrange(45)
            + random.choice([-1, 0, 1])
        )
        bounds.append((start, start + random.choice([-5, -1, 0, 0, 6, 7, 13, 40])))
    bounds += random.choices(bounds[9:], k=15)
    lines = [
        f"{low},{high}{random.choice(random.choice([labels, labels[:6]]))}"
        for low, high in bounds
    ]
    lines += [
        *BAD_RANGE_LINES,
        f"+{NETWORKS[0]},{NETWORKS[0] + 3:030d},Alva,XA",
        "-0,+0",
    ]
    return random.sample(lines, len(lines))


def past_entries(random):
    run_dates = [
        date(2018, 3, 1),
        date(2018, 6, 30),
        date(2018, 7, 1),
        date(2018, 7, 8),
        date(2018, 8, 5),
        date(2018, 9, 1),
    ]
    locations = [("Alva", "North")] * 4 + [
        ("alva", "North"),
        ("Alva", None),
        (None, "Alva"),
        (None, None),
        ("", ""),
    ]
    rows = [
        (
            random_ip_string(random) or "",
            *random.choice(locations),
            random.choice(run_dates),
        )
        for _ in range(600)
    ]
    return rows + random.choices(rows, k=60)


def text_lines(random):
    rows = [("blank.txt", "   "), ("empty.txt", "")]
    for _ in range(150):
        name = random.choice(["big.txt", "big.txt", "small.txt", "with space.txt"])
        rows.append((name, " ".join(random.choices(WORDS, k=random.randrange(7)))))
    return sorted(rows, key=lambda row: row[0])
