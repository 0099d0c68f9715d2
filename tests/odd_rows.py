"""Edge-case row generators, one per input table. All data is synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timezone
from itertools import pairwise
from math import inf, nan

from tests.rows import at, make_feed_line, make_post, write

HOT_POINT = (27.25, 36.5)
EDGE_POINTS = [
    *[
        (0.0, 0.0),
        (-0.0, -0.0),
        (5.0, 5.0),
        (-5.0, -5.0),
        (10.0, -20.0),
        (-1e-300, 1e-300),
    ],
    *[(90.0, 0.0), (90.0, 180.0), (-90.0, -180.0), (89.9995, 10.0), (89.9995, -170.0)],
    *[(0.0, 180.0), (0.0, -180.0), (0.001, 179.9995), (0.001, -179.9995), (85.0, 0.25)],
    *[
        (20.0, 20.0),
        (30.0, 40.0),
        (25.0, 30.0),
        (40.0, 25.0),
        (-30.0, -60.0),
        (-25.0, -100.0),
    ],
]
INVALID_POINTS = [
    *[None, (None, None), (None, 3.0), (3.0, None), (nan, 1.0), (1.0, nan), (inf, 0.0)],
    *[
        (1.0, -inf),
        (90.001, 0.0),
        (0.0, 180.001),
        (150.0, 20.0),
        (10.0, -600.0),
        (1e308, 1e308),
    ],
]
WORDS = [
    "rain",
    "Rain",
    "SUN",
    "the",
    "Of",
    "café",
    "café",
    "дождь",
    "あめ",
    "７",
    "𝐳",
    "x_y",
]
TAGS = [
    "#Storm",
    "#storm#wind",
    "#a_1",
    "#",
    "mid#tag",
    "@zq1",
    "https://link.example/1",
    "🌧️",
]


def posts() -> list[dict]:
    rng = random.Random(7)

    def random_point() -> tuple | None:
        draw = rng.random()
        if draw < 0.34:
            return HOT_POINT
        if draw < 0.5:
            return (rng.gauss(-12, 0.015), rng.gauss(111, 0.015))
        if draw < 0.62:
            return (rng.gauss(60, 0.6), (rng.gauss(0, 0.6) % 360) - 180)
        if draw < 0.72:
            return (rng.uniform(-90, 90), rng.uniform(-180, 180))
        return rng.choice(EDGE_POINTS if draw < 0.9 else INVALID_POINTS)

    def random_post(post_id: int) -> dict:
        # Whole seconds make ties and exact 60 s intervals common. Nothing arrives from 30 to 290 s.
        second = rng.choice([*range(-70, 30), *range(290, 400), *range(520, 640)])
        received_s = second + rng.choice([0, 0, 0, 0.000001, 0.999999])
        delay = rng.choice([0, 0.5, 1, 6, 6.000001, 200, 4000, -3])
        point = random_point()
        text = " ".join(rng.choices(WORDS + TAGS, k=rng.randrange(6)))
        return make_post(
            post_id,
            received_s,
            point,
            ts=rng.choice([at(received_s - delay)] * 15 + [None]),
            user_id=1 if point == HOT_POINT else rng.choice([None, -5, *range(2, 60)]),
            text=rng.choice([text] * 9 + [None]),
            lang=rng.choice(["qaa", "QAA", " qab ", "qab", "", "und", None]),
            place_id=rng.choice([None, 999, *range(12)]),
        )

    rows = [
        random_post(post_id) for post_id in [-(2**63), 2**63 - 1, *range(-100, 1300)]
    ]
    seen_keys = {(row["post_id"], row["received_at"]) for row in rows}
    redeliveries = (random_post(post_id) for post_id in range(80))
    rows += [
        row
        for row in redeliveries
        if (row["post_id"], row["received_at"]) not in seen_keys
    ]
    rows += rng.sample(rows, 40) + [make_post(5000, 12, HOT_POINT, text="copy")] * 150
    rows += [
        make_post(6000 + n, 380 + n % 4, (-41.0, -71.0), text="quake")
        for n in range(60)
    ]
    rows += [
        make_post(7000 + n, n, (0.0 * (-1) ** n, 7.0), user_id=77) for n in range(4)
    ]
    rows += [
        make_post(8000, 1, ts=datetime(1970, 1, 1, tzinfo=timezone.utc)),
        make_post(
            8001, 2, ts=datetime(1969, 12, 31, 23, 59, 58, 500, tzinfo=timezone.utc)
        ),
        make_post(8002, 3, text="long " * 5000 + "tail " * 6000),
        make_post(8003, -90_000, ts=at(-90_001)),
        make_post(8004, 657, None),
    ]
    rng.shuffle(rows)
    return rows


def feed_lines() -> list[dict]:
    rng = random.Random(11)
    # Synthetic payloads, most of them deliberately malformed or of the wrong type.
    payloads = [
        *[
            None,
            "",
            " \t\r\n",
            " ",
            "null",
            "[]",
            "17",
            '"text"',
            "{}",
            "<html></html>",
        ],
        *[
            '{"post_id":1',
            '{"post_id":1} tail',
            '{"post_id":1}{"post_id":2}',
            "{'post_id':1}",
        ],
        *[
            '{"post_id":1},{"post_id":2}',
            '[{"post_id":1}]',
            '{"post_id":01}',
            '{"post_id":1}]}',
        ],
        *['{"post_id":"3"}', '{"post_id":3.0}', '{"post_id":3e2}', '{"post_id":true}'],
        *[
            '{"post_id":9223372036854775808}',
            '{"post_id":9223372036854775807}',
            '{"POST_ID":4}',
        ],
        *[
            '{"delete":5}',
            '{"delete":{}}',
            '{"delete":{"post_id":"6"}}',
            '{"limit":[1]}',
        ],
        *[
            '{"limit":{"track":-4}}',
            '{"limit":{"track":7.5}}',
            '{"limit":{"track":"90"}}',
        ],
        ' {"geo":{"longitude":-0.0,"latitude":5},"post_id":-7,"text":"a\\n\\"b\\" \\u00e9"} ',
        '{"post_id":108,"user_id":"8","text":8,"ts_ms":1.5,"geo":[1,2],"lang":{}}',
        '{"post_id":109,"geo":{"latitude":"1.5","longitude":1e2},"ts_ms":253402300800000}',
        '{"post_id":110,"quoted":{"post_id":2,"geo":{"latitude":1,"longitude":1}},"ts_ms":-1}',
        '{"post_id":111,"delete":{"post_id":108},"limit":{"track":500},"text":"\\ud83d\\ude42"}',
    ]
    for _ in range(150):
        lat, lon = rng.choice([*EDGE_POINTS, (None, 3.0), (91.0, 0.0)])
        body = {
            "post_id": rng.randrange(60),
            "user_id": 2**53 + 1,
            "ts_ms": 1_704_067_200_123,
            "geo": {"latitude": lat, "longitude": lon},
        }
        payloads.append(json.dumps(body))
    payloads += [
        json.dumps({"delete": {"post_id": rng.randrange(70)}}) for _ in range(30)
    ]
    payloads += [json.dumps({"limit": {"track": rng.randrange(99)}}) for _ in range(5)]
    rng.shuffle(payloads)
    rows = [
        make_feed_line(n, text, rng.randrange(100), n % 3)
        for n, text in enumerate(payloads)
    ]
    return [*rows, make_feed_line(999, "", 105, conn_id=9)]


def location_strings() -> list[dict]:
    # Synthetic strings, most of them deliberately malformed.
    locations = [
        *[
            None,
            "",
            ",",
            "(no location)",
            " (no location)",
            "12.5",
            "a,b",
            "1,",
            ",1",
            "1;2",
        ],
        *[
            "1.0E-4,-0.0",
            " 5 ,\t-5\r\n",
            "+.5,5.",
            "1,2,3,x",
            "90,180",
            "-90,-180",
            "\v1\f,2",
        ],
        *[
            "90.1,0",
            "0,-181",
            "1e999,0",
            "NaN,1",
            "Infinity,1",
            "0x1p3,1",
            "5f,1",
            "1d,1",
            ".,1",
        ],
        *[
            "1e,1",
            "--1,1",
            "1 2,3",
            "−1,1",
            "١,٢",
            "1°N,2°E",
            " 1,2",
            "1" * 5000 + "x,1",
        ],
    ]
    return [{"post_id": n % 30, "location": text} for n, text in enumerate(locations)]


def region_writes() -> list[dict]:
    rng = random.Random(13)
    points = [
        (2.5, 2.5),
        (2.5, 2.5),
        (57.5, 17.5),
        (0.0, 179.0),
        (-87.5, 2.5),
        (-267.5, 177.5),
    ]
    points += [
        (None, 2.5),
        (2.5, None),
        (nan, 2.5),
        (2.5, inf),
        (90.0, 0.0),
        (68.5, -30.0),
    ]
    rows = [
        write(
            write_id,
            rng.choice(
                [1260] * 15 + [-1, 0, 471, 2591, 2592, 2**31 - 1, *range(700, 724)]
            ),
            rng.choice([0, 3, 3, 3, 40, 900, None, -2]),
            rng.choice([*range(-65, 130), 3600, 90_000]),
            rng.choice(points),
        )
        for write_id in range(600)
    ]
    rows += rng.sample(rows, 30)
    rng.shuffle(rows)
    return rows


def canvases() -> list[dict]:
    def make_gradient(*stops) -> list[dict | None]:
        return [stop and {"stop": stop[0], "color": stop[1]} for stop in stops]

    invalid = make_gradient(
        None, (None, "#000000"), (nan, "#000000"), (1.1, "#000000"), (0.5, None)
    )
    invalid += make_gradient(
        (0.5, "red"), (0.5, "#12345"), (0.5, "#123456\n"), (0.5, "#12345g")
    )
    hard_edge = make_gradient(
        (1.0, "#ffFFff"), (0.5, "#FF0000"), (0.5, "#0000ff"), (0.0, "#000000")
    )
    tied_stops = make_gradient((100.5 / 256, "#0A141E"), (100.5 / 256, "#C8C8C8"))
    columns = (
        "width",
        "height",
        "radius",
        "blur",
        "max_value",
        "min_opacity",
        "gradient",
    )
    settings = [
        (200, 300, 4, 3, 7.3, 0.01, hard_edge),
        (140, 60, None, None, None, None, None),
        (129, 129, 3, 0, 4.0, 0.0, []),
        (50, 50, 0, 0, 9.7, 2.0, invalid),
        (50, 50, 0, 1, 9.7, 0.3, invalid + make_gradient((0.3, "#0a0B0c"))),
        (1, 1, 6, 1, 1e-310, 0.0, tied_stops),
        (0, 50, 3, 2, 5.0, 0.0, None),
        (50, -1, 3, 2, 5.0, 0.0, None),
        (50, 50, -1, 2, 5.0, 0.0, None),
        (50, 50, 3, 2, 0.0, 0.0, None),
        (50, 50, 3, 2, nan, 0.0, None),
        (50, 50, 3, 2, 5.0, inf, None),
    ]
    return [
        {"canvas_id": n} | dict(zip(columns, values))
        for n, values in enumerate(settings)
    ]


def heat_points() -> list[dict]:
    rng = random.Random(17)
    edge_values = [
        -7.5,
        -3.5,
        -0.5,
        0.0,
        0.5,
        49.5,
        127.5,
        128.0,
        131.4,
        None,
        nan,
        inf,
        -1e300,
    ]
    rows = [
        {
            "canvas_id": rng.choice([0] * 6 + [*range(13)]),
            "x": rng.choice([rng.uniform(-10, 210), rng.choice(edge_values)]),
            "y": rng.choice([rng.uniform(-10, 310), rng.choice(edge_values)]),
            "activity": rng.choice([1, 1, 2, 5, 1000, 0, -3, None]),
        }
        for _ in range(900)
    ]
    return rows + rows[:60]


def _make_box_rows(leading_columns: tuple[str, ...], rows: list[tuple]) -> list[dict]:
    columns = (*leading_columns, "west", "south", "east", "north")
    return [dict(zip(columns, (row_id, *row))) for row_id, row in enumerate(rows)]


def places() -> list[dict]:
    return _make_box_rows(
        ("place_id", "place_name", "kind"),
        [
            ("Twin", "city", 36.0, 27.0, 37.0, 28.0),
            ("Twin", "city", 35.0, 26.0, 38.0, 29.0),
            (None, "city", 179.0, 59.0, -177.0, 61.3),
            ("Seam", "city", 170.0, -10.0, -170.0, 11.0),
            ("West of seam", "province", 160.0, 0.0, -170.0, 10.0),
            ("Polar", "city", -10.0, -90.0, 30.0, -88.0),
            ("Upside down", "city", 0.0, 10.0, 1.0, 5.0),
            ("Unbounded", "city", None, 0.0, 1.0, 1.0),
            ("Not a number", "city", 0.0, nan, 1.0, nan),
            ("Capitalised", "City", 111.0, -12.0, 111.0, -12.0),
            ("Corner", None, -5.0, -5.0, -5.0, -5.0),
            ("Too wide", "venue", 0.0, 0.0, 181.0, 1.0),
        ],
    )


def watch_boxes() -> list[dict]:
    return _make_box_rows(
        ("box_id", "filter_id"),
        [
            (1, -180.0, -90.0, 180.0, 90.0),
            *[
                (2, -5.0, -5.0, 5.0, 5.0),
                (2, -5.0, -5.0, 5.0, 5.0),
                (2, 0.0, 0.0, 40.0, 30.0),
            ],
            (3, 179.5, -1.0, -179.5, 61.0),
            (4, 180.0, -90.0, 180.0, 90.0),
            (5, 111.01, -13.0, 111.0, -11.0),
            (6, 36.5, 27.25, 36.5, 27.25),
            *[
                (7, None, 0.0, 9.0, 9.0),
                (7, 0.0, 9.0, 9.0, 0.0),
                (7, 0.0, 0.0, 200.0, 9.0),
            ],
            *[(8, nan, 0.0, 9.0, 9.0), (8, -0.0, -0.0, 0.0, 0.0)],
        ],
    )


def border_arcs() -> list[dict]:
    def encode_arc(*vertices: tuple[float, float]) -> list[dict]:
        quantized = [
            (0, 0),
            *[(int((lon + 180) * 128), int((lat + 90) * 128)) for lon, lat in vertices],
        ]
        return [
            {"dx": x1 - x0, "dy": y1 - y0} for (x0, y0), (x1, y1) in pairwise(quantized)
        ]

    arcs = [
        encode_arc((30, 20), (30, 40)),
        encode_arc((30, 40), (20, 40), (20, 20), (30, 20)),
        encode_arc((30, 20), (50, 20), (45.5, 31.25), (50, 40), (30, 40)),
        encode_arc((36, 27), (37, 27), (37, 28), (36, 28), (36, 27)),
        encode_arc(
            (-180, -90),
            (180, -90),
            (180, 61),
            (100, -30),
            (0, 70),
            (-180, 60),
            (-180, -90),
        ),
        encode_arc((-50, -60), (-70, -10), (-20, 12)),
        [*encode_arc((0, 0), (9, 9)), {"dx": None, "dy": 4}],
        [*encode_arc((0, 0), (9, 9)), None],
        [],
        encode_arc((-400, -300), (500, -200), (150, 700), (-400, -300)),
    ]
    return [{"arc_no": arc_no, "deltas": deltas} for arc_no, deltas in enumerate(arcs)]


def countries() -> list[dict]:
    shapes = [
        ("West", [[[0, 1]]]),
        ("East with a hole", [[[2, -1], [-4]]]),
        (None, [[[3, 8]]]),
        ("Overlapping all", [[[4]]]),
        ("Open ring", [[[5]]]),
        ("Drawn twice", [[[3]], [[3]]]),
        ("Beyond the globe", [[[9]]]),
        *[
            ("Null step", [[[4, 6]]]),
            ("Null point", [[[4, 7]]]),
            ("Missing arc", [[[4, 99]]]),
        ],
        *[
            ("Null arc", [[[4, None]]]),
            ("Null ring", [[[4], None]]),
            ("Null part", [[[4]], None]),
        ],
        *[("No shape", None), ("Empty", [])],
    ]
    return [
        {"country_id": country_id, "country_name": name, "polygons": polygons}
        for country_id, (name, polygons) in enumerate(shapes)
    ]


def stop_words() -> list[dict]:
    return [{"word": word} for word in ("The", "the", "OF", "", "x y")]
