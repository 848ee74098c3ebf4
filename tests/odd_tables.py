"""Small synthetic input tables that exercise edge cases.

Values are sampled from short lists, so ties, duplicates and exact boundary intervals are common.
The data is skewed: one IP address, track, server and file each account for a large share of their table.
"""

import csv
import random
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path

import pyarrow.parquet as pq

from tallyline.sources.tables import SCHEMAS
from tests.helpers import arrow_table, at

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)

ADDRESSES = [
    *(
        "10.1.2.3",
        "10.1.2.200",
        "10.1.9.1",
        "10.2.0.1",
        "010.001.002.003",
        "255.255.255.255",
    ),
    *(
        "0.0.0.0",
        "10.300.1.7",
        "10.1.2",
        "10.1.2.3\n",
        "2001:db8::1",
        "unknown",
        "",
        None,
    ),
]
PRODUCTS = [f"/product/{product_id}" for product_id in (1, 2, 3, 4, 5, 10, 11, "007")]
PAGES = [
    "/",
    "/cart",
    "/checkout",
    "/category/a",
    "/category/b?page=2",
    "/help/é",
    *PRODUCTS,
]
EDGE_CASE_URLS = [
    *(
        "/assets/a.css?v=1",
        "/media/12/x.jpg",
        "/api/stock/7",
        "/product/",
        "/product/1/",
        "/product/٣",
    ),
    *(
        "/product/2?x=1",
        "/a//b/",
        "/a/../b",
        "/a/1/2/33x/4",
        "12/3",
        "*",
        "",
        "?",
        "//",
        "/x#y?z",
        None,
    ),
    *(
        "/search?q=Caf%C3%A9",
        "/search?q=+caf%c3%a9++",
        "/search?aq=x&q=a+++b&q=c",
        "/search?q=%",
    ),
    *(
        "/search?q=%FF",
        "/search?q=%+1",
        "/search?q=%EF%BF%BD",
        "/search?q=",
        "/search?q=a%2Bb?c",
    ),
    *(
        "/search?q=%ED%A0%80",
        "/search?q=%2520",
        "/search?x=1",
        "/search?q=É",
        "/search",
    ),
]
SEARCH_URLS = [url for url in EDGE_CASE_URLS if url and url.startswith("/search")]
EDGE_CASE_REFERERS = [
    *(
        None,
        "",
        "-",
        "https://shop.example",
        "HTTPS://WWW.Shop.Example:443/x",
        "https:///",
        "x.example/",
    ),
    *(
        "http://www.www.a.example?q",
        "https://www./",
        "h2://a.example/",
        "https://b.example#f",
    ),
]
USER_AGENTS = [
    *(
        "Quill/1 (Desktop)",
        "Quill/2 (MOBILE; Tablet)",
        "Mobile thing",
        "RoBOT/1",
        "a-spider b/c",
    ),
    *("/lead", " lead", "tool/8", "desKtop", "", "-", None),
]
ARTISTS = [
    "Ann",
    "ann",
    "Bo",
    "Cy",
    "Di  Da",
    "Di Da",
    "Émi",
    "\U0001f3b5",
    "ｚ",
    "Zed",
    "",
    "\tTab",
]
TITLES = [
    "Song",
    " song",
    "SONG  two",
    "Song two",
    "É",
    "é",
    'a "b", c\\',
    "line\nbreak",
    " ",
    "",
    None,
]
PERCENTS = [0, 1, 50, 50, 51, 99, 100, 100, 101, -1, None]
# Gaps between requests in seconds, many at or near a threshold used by an analysis.
REQUEST_GAPS = [
    0,
    0,
    0,
    0,
    0.25,
    1,
    1,
    2,
    20,
    59,
    60,
    61,
    599,
    600,
    600.000001,
    1800,
    1801,
    3600,
    3601,
]
ARRIVAL_DELAYS = [0, 0.5, 1, 1, 1, 1, 2, 600, 600.001, 3600, 3601, 90000, -5, -40000000]
# Timestamps from misconfigured clocks.
OUTLIER_TIMESTAMPS = [
    datetime(1, 1, 8),
    datetime(1582, 10, 10),
    datetime(1969, 12, 31, 23, 59, 59, 500000),
]


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[len(rows) // 2]] * 40
    rng.shuffle(rows)
    return rows


def _generate_client_requests(rng: random.Random) -> list[dict]:
    """Generate a short sequence of consecutive requests from one IP address."""
    scenario = rng.choice(
        ["browse", "browse", "buy", "guess", "odd", "odd", "outage", "probe", "search"]
    )
    if scenario == "browse":
        return [{"url": url} for url in rng.choices(PAGES, k=rng.randint(1, 8))]
    if scenario == "buy":
        product = rng.choice(PRODUCTS)
        steps = [
            ("GET", product),
            ("POST", "/cart"),
            ("GET", "/checkout"),
            ("POST", "/order?a"),
        ]
        return [
            {"method": method, "url": url}
            for method, url in steps
            if rng.random() < 0.9
        ]
    if scenario == "guess":
        statuses = rng.choices([401, 302, 200], [12, 1, 1], k=rng.randint(3, 12))
        return [
            {"method": "POST", "url": "/login?next=/", "status": status}
            for status in statuses
        ]
    if scenario == "probe":
        paths = rng.choices([*(f"/admin{i}" for i in range(25)), "/cart"], k=3)
        return [
            {"url": path, "status": rng.choice([403, 404]), "referer": "-"}
            for path in paths
        ]
    if scenario == "search":
        search_url = rng.choice(SEARCH_URLS)
        next_url = rng.choice(SEARCH_URLS + PAGES)
        return [
            {"url": search_url},
            {"url": next_url, "referer": f"https://shop.example{search_url}"},
        ]
    if scenario == "outage":
        return [
            {"status": rng.choice([500, 503, 599, 404])}
            for _ in range(rng.randint(2, 6))
        ]
    return [
        {
            "url": rng.choice(EDGE_CASE_URLS + PAGES),
            "method": rng.choice(["GET", "GET", "GET", "get", "", None]),
            "status": rng.choice(
                [200, 200, 200, 204, 301, 404, 404, 99, 600, INT_MAX, None]
            ),
        }
        for _ in range(6)
    ]


def _generate_requests(rng: random.Random) -> list[dict]:
    rows, offset_seconds = [], -14 * 86400.0
    for _ in range(320):
        ip = "203.0.113.1" if rng.random() < 0.35 else rng.choice(ADDRESSES)
        offset_seconds += rng.choice([0, 0, 30, 600, 1800, 5000, 40000])
        is_burst = rng.random() < 0.04
        for overrides in [{}] * 45 if is_burst else _generate_client_requests(rng):
            offset_seconds += rng.choice([0, 1, 2] if is_burst else REQUEST_GAPS)
            internal_referer = f"https://shop.example{rng.choice(PAGES)}"
            rows.append(
                {
                    "ip": ip,
                    "ts": at(offset_seconds) if rng.random() < 0.98 else None,
                    "method": "GET",
                    "url": rng.choice(PAGES),
                    "status": 200,
                    "bytes": rng.choice(
                        [None, 0, 1, 1, 7, 500, -3, 3_000_000_000, rng.randrange(99)]
                    ),
                    "referer": rng.choice(
                        [internal_referer, rng.choice(EDGE_CASE_REFERERS)]
                    ),
                    "user_agent": rng.choice([USER_AGENTS[0], rng.choice(USER_AGENTS)]),
                    "received_at": at(
                        offset_seconds + (1 if is_burst else rng.choice(ARRIVAL_DELAYS))
                    ),
                    **overrides,
                }
            )
    # IDs only roughly follow timestamp order, so they matter as tie-breakers for equal timestamps.
    for i, row in enumerate(rows):
        row["request_id"] = (i ^ 1) - 100
    for row, timestamp in zip(
        rng.sample(rows, len(OUTLIER_TIMESTAMPS)), OUTLIER_TIMESTAMPS
    ):
        row["ts"] = timestamp
    return _add_duplicates(rng, rows)


def _generate_log_line(rng: random.Random, timestamp: datetime) -> str:
    timestamp_str = f"{timestamp:%d/%b/%Y:%H:%M:%S} {rng.choice(['+0000', '+0330', '-0800', '+1800'])}"
    if rng.random() < 0.15:
        date_str = rng.choice(
            ["31/Feb/2024", "29/FEB/2024", "29/feb/2023", "01/Foo/2024", "1/Mar/2024"]
        )
        time_str = rng.choice(
            ["02:30:00", "02:30:00", "24:00:00", "23:59:60", "00:60:00"]
        )
        timestamp_str = f"{date_str}:{time_str} {rng.choice(['+0100', '+0100', '+1801', '-0060', ''])}"
    request_line = rng.choice(
        [
            *(f"GET {page} HTTP/1.1" for page in PAGES),
            "POST /a b HTTP/1.0",
            "-",
            "\\x16",
        ]
    )
    size = rng.choice(["0", "512", "007", "3000000000", "9" * 25, "-"])
    suffix = rng.choice(
        [' "-" "UA"'] * 6 + ["", ' "" ""', ' "r" "a \\"b\\" c"', ' "-" "U A" "more" $1']
    )
    ip = rng.choice(ADDRESSES[:9])
    line = f'{ip} - - [{timestamp_str}] "{request_line}" {rng.choice(["200", "200", "404", "503", "099"])} {size}{suffix}'
    malformed_lines = [
        "",
        "  ",
        "\t",
        " " + line,
        line[: rng.randrange(len(line))],
        "stray message",
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.12 else line


def _generate_access_log(rng: random.Random) -> list[dict]:
    rows, offset_seconds = [], -86400.0
    for line_id in range(500):
        offset_seconds += rng.choice(REQUEST_GAPS)
        row = {
            "line_id": line_id,
            "server_name": rng.choice(["web-1", "web-1", "web-2", "Web-2", ""]),
        }
        line = _generate_log_line(rng, at(offset_seconds - rng.choice(ARRIVAL_DELAYS)))
        rows.append(row | {"received_at": at(offset_seconds), "value": line})
    for row, timestamp in zip(
        rng.sample(rows, len(OUTLIER_TIMESTAMPS)), OUTLIER_TIMESTAMPS
    ):
        row["received_at"] = timestamp
    return _add_duplicates(rng, rows)


def _generate_artist_credit(rng: random.Random) -> str | None:
    if rng.random() < 0.3:
        chain_index = rng.randrange(60)
        return f"chain {chain_index * 7 % 61}, chain {(chain_index + 1) * 7 % 61}"
    names = rng.choices(ARTISTS, k=rng.choice([0, 1, 1, 1, 2, 2, 5]))
    return rng.choice([",", ", ", " , "]).join(names) if names else None


def _generate_track(rng: random.Random) -> dict:
    return {
        "track_name": rng.choice(TITLES),
        "artists_name": _generate_artist_credit(rng),
        "released_year": rng.choice(
            [2020, 2020, 2020, 2019, 1999, 0, -5, INT_MAX, None]
        ),
        "streams": rng.choice(
            [None, -1, 0, 5, 5, 5, 4_000_000_000, rng.randrange(1000)]
        ),
        "in_playlists": rng.choice([None, -2, 0, 3, 3, rng.randrange(50)]),
        "bpm": rng.choice([None, 0, 1, 89, 90, 119, 120, 149, 150, 300, 301]),
        "danceability_percent": rng.choice([*PERCENTS, INT_MAX]),
        "energy_percent": rng.choice([*PERCENTS, INT_MAX]),
        "valence_percent": rng.choice([*PERCENTS, INT_MIN]),
        "acousticness_percent": rng.choice(PERCENTS),
    }


def _generate_track_csv(rng: random.Random) -> list[dict]:
    headers = [
        "track_name,artist(s)_name,released_year,streams,in_playlists,bpm,danceability_%,energy_%",
        '"Streams",Track Name,"Artist(s) Name",,Energy (%),"Note, long",Valence %',
        "Track Name,streams,track_name",
        "bpm",
        "",
    ]
    cells = [
        "",
        "7",
        "7",
        "50",
        " 12 ",
        "+5",
        "-1",
        "101",
        "n/a",
        "1,234",
        "12.5",
        "1.",
        "9" * 11,
        "9" * 20,
    ]
    cells += ["Song", " ", 'say "hi", ok', "٣", "\t1"]
    lines = [(file_id, header) for file_id, header in enumerate(headers)]
    for _ in range(300):
        file_id = rng.choice([0, 0, 0, 1, 1, 2, 4])
        buffer = StringIO()
        num_fields = len(next(csv.reader([headers[file_id]]))) + rng.choice(
            [0, 0, 0, 0, 1, -1]
        )
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        pool = rng.choice([cells, cells[1:4]])
        csv.writer(buffer, lineterminator="", quoting=quoting).writerow(
            rng.choices(pool, k=max(num_fields, 0))
        )
        lines.append(
            (
                file_id,
                rng.choice(
                    [buffer.getvalue()] * 8 + ["  ", headers[file_id], lines[-1][1]]
                ),
            )
        )
    rows = [
        {"line_id": n, "file_id": file_id, "value": text}
        for n, (file_id, text) in enumerate(lines)
    ]
    rng.shuffle(rows)
    return rows


def _generate_track_updates(rng: random.Random) -> list[dict]:
    rows = [
        {
            "update_id": update_id,
            "track_id": rng.choice([7, rng.randrange(-5, 40), rng.randrange(-5, 40)]),
            "updated_at": rng.choice(
                [None] + [at(0) + timedelta(hours=12 * rng.randrange(-40, 40))] * 20
            ),
            "removed": rng.choice([True, False, False, False, None]),
            "track_name": rng.choice([None] * 20 + TITLES),
            "artists_name": rng.choice([None] * 20 + ARTISTS),
            "streams": rng.choice([None, 5, 5, -1, rng.randrange(2000), 5_000_000_000]),
            "in_playlists": rng.choice([None, None, 3, 4]),
        }
        for update_id in range(500)
    ]
    return _add_duplicates(rng, rows)


def make_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    cidrs = [
        *(
            "10.0.0.0/8",
            "10.1.2.99/24",
            "10.1.2.0/24",
            "10.1.2.3/32",
            "10.1.0.0/016",
            "128.0.0.0/01",
        ),
        *(
            "10.2.0.0/33",
            "10.2.0.0",
            "10.256.0.0/16",
            "2001:db8::/32",
            "10.2.0.0/16/1",
            "",
            None,
        ),
    ]
    network_kinds = ["home", "crawler", None]
    return {
        "requests": _generate_requests(rng),
        "access_log": _generate_access_log(rng),
        "ip_ranges": [
            {
                "range_id": n,
                "cidr": cidr,
                "network_name": f"net {n}",
                "network_kind": network_kinds[n % 3],
            }
            for n, cidr in enumerate(cidrs)
        ],
        "client_labels": [
            {
                "label_id": n,
                "ip": rng.choice(ADDRESSES[:-1]),
                "is_bot": rng.choice([True, False, None]),
            }
            for n in range(30)
        ],
        "tracks": [
            {"track_id": track_id, **_generate_track(rng)} for track_id in range(400)
        ],
        "track_csv": _generate_track_csv(rng),
        "track_updates": _generate_track_updates(rng),
    }


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each input table as two Parquet files. Tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        path = output_dir / f"{name}.parquet"
        path.mkdir()
        for part in range(2):
            pq.write_table(
                arrow_table(name, tables.get(name, [])[part::2]),
                path / f"{part}.parquet",
            )
    return str(output_dir)
