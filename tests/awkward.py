"""Small seeded tables covering the edge cases and malformed data that the jobs must handle.

All names, results and corrupted file contents are synthetic.
"""

import random
from datetime import date, datetime, time, timedelta

HOT_TEAM = "Alba"
TEAMS = [
    *(
        "Alba",
        "alba",
        "ALBA",
        " Alba",
        "Brük",
        "BRÜK",
        "Bru\u0308k",
        "Cor, Free State of",
    ),
    *(
        'The "Dale"',
        "Val d'Est",
        "Fen",
        "Gorm",
        "Ｚed",
        "😀 XI",
        "Hm" * 150,
        "",
        "Unranked",
        None,
    ),
]
DAYS = [
    *(date(1700, 5, 1), date(1849, 12, 31), date(1899, 12, 31), date(1900, 1, 1)),
    *(date(1969, 12, 31), date(1970, 1, 1), date(1999, 12, 31), date(2000, 1, 1)),
    *(
        date(2020, 12, 31),
        date(2021, 1, 1),
        date(2022, 3, 5),
        date(2022, 3, 6),
        date(2023, 7, 9),
    ),
    *(
        date(2024, 5, 31),
        date(2024, 6, 1),
        date(2024, 6, 2),
        date(2042, 1, 1),
        date(2077, 2, 3),
    ),
    None,
]
SCORES = [0, 0, 1, 1, 1, 2, 2, 3, 4, 31, -1, None]
RANKS = [1, 2, 2, 9, 10, 11, 57, 120, 200, 215, None]
TIPS = [
    0.0,
    1.0,
    1.0,
    2.0,
    0.5,
    1.5,
    2.5,
    -0.5,
    -0.6,
    1.49,
    None,
    float("nan"),
    float("inf"),
]

CSV_VALUES = {
    "date": [
        *["2022-03-05", "2024-06-01", "2020-02-29", "1999-12-31"] * 6,
        *(
            "2023-02-29",
            "2022-3-5",
            "2022-03",
            " 2022-03-05",
            "2022-03-05T00:00",
            "NA",
            '""',
        ),
    ],
    "int": [
        *["0", "1", "2.0", "57", '"3"'] * 6,
        *(
            "-1",
            "007",
            "7.5",
            "2.00",
            "+2",
            " 2",
            "2147483647",
            "2147483648",
            "\u0663",
            "NaN",
            "",
        ),
    ],
    "boolean": [*["TRUE", "False", "true"] * 6, "yes", "1", "t", "NA", ""],
    "string": [
        *["Alba", "Fen", "Gorm", "Brük", '"Cor, Free State of"', '"The ""Dale"""'] * 4,
        *(
            " Alba",
            '"NA"',
            "na",
            "",
            '"open',
            'mid"dle',
            '"a"b',
            "car\rriage",
            "line\u2028break",
        ),
    ],
}
CSV_COLUMNS = {
    "results": {
        "date": "date",
        "home_team": "string",
        "away_team": "string",
        "home_score": "int",
        "away_score": "int",
        "neutral": "boolean",
    },
    "rankings": {"country_full": "string", "rank_date": "date", "rank": "int"},
    "fixtures": {"home_team": "string", "away_team": "string"},
    "notes": {"text": "string"},
}


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_team():
        return HOT_TEAM if rng.random() < 1 / 3 else choice(TEAMS)

    def random_result():
        return (
            choice(DAYS),
            random_team(),
            random_team(),
            choice(SCORES),
            choice(SCORES),
            choice([False, True, None]),
        )

    def random_ids(count):
        return rng.sample(range(-50, 5_000), count - 2) + [-(2**63), 2**63 - 1]

    def random_timestamp():
        midnight = datetime.combine(choice(DAYS[8:16]), time())
        return midnight + timedelta(microseconds=choice([-1, 0, 0, 1]))

    matches = [
        (i, *random_result(), choice(["Cup", "Cup", "Friendly", f"T{i}", None]))
        for i in random_ids(900)
    ]
    matches.append(
        (8_000, date(2023, 7, 9), "Only Host", "Only Visitor", 2, 1, False, "Cup")
    )
    rankings = [
        (
            i,
            name,
            choice(DAYS),
            choice(RANKS),
            choice(["North", "North", "South", None]),
        )
        for i in random_ids(400)
        if (name := random_team()) != "Unranked"
    ]
    feed_match_ids = [match[0] for match in matches[:60]] + list(range(9_000, 9_020))

    def random_match_id():
        return feed_match_ids[0] if rng.random() < 1 / 3 else choice(feed_match_ids)

    feed = [
        (i, random_match_id(), random_timestamp(), rng.random() < 0.2, *random_result())
        for i in random_ids(300)
    ]
    feed += rng.choices(feed, k=60)
    rng.shuffle(feed)
    return {
        "match_results": matches,
        "team_rankings": rankings,
        "fixtures": [(i, random_team(), random_team()) for i in random_ids(260)],
        "rank_snapshot": [(random_team(), choice(RANKS)) for _ in range(30)],
        "csv_files": [_generate_csv_file(rng, i) for i in random_ids(70)],
        "saved_networks": _generate_networks(rng),
        "result_feed": feed,
        "league_tips": [
            (
                i,
                choice([1, 1, 2, 3]),
                rng.randrange(30),
                random_match_id(),
                random_timestamp(),
                choice(TIPS),
                choice(TIPS),
            )
            for i in random_ids(1_500)
        ],
    }


def _generate_csv_file(rng, file_id):
    kind = rng.choice(["results", "rankings", "fixtures"] * 4 + ["notes"])
    columns = list(CSV_COLUMNS[kind].items())
    columns += rng.choice([[], [], [("extra", "string")], columns[:1], [("", "int")]])
    rng.shuffle(columns)
    header_formatters = [str] * 30 + ['"{}"'.format] * 8 + [str.upper, " {}".format]
    header = ",".join(rng.choice(header_formatters)(name) for name, _ in columns)
    lines = [header]
    for _ in range(rng.choice([0, 3, 20, 150])):
        line = ",".join(rng.choice(CSV_VALUES[sql_type]) for _, sql_type in columns)
        lines.append(rng.choice([line] * 20 + ["", " ", header, f"{line},", line[:-4]]))
    line_ending = rng.choice(["\n", "\r\n"])
    body = (
        rng.choice(["", "", "\ufeff"])
        + line_ending.join(lines)
        + rng.choice(["", line_ending])
    )
    body = rng.choice(
        [body] * 30 + [None, "", "\ufeff", line_ending + body, '"' + body]
    )
    return file_id, f"file ({file_id}).csv", kind, body


def _generate_networks(rng):
    """Generate network weights as small multiples of powers of two.

    This keeps floating-point sums exact and produces rounding ties at .5.
    """
    weight_scales = (1 / 256, 1 / 256, 1 / 2**18, 1 / 4, 1 / 2, 1 / 4)
    units = [
        (version, side, *[rng.randint(-4, 4) * scale for scale in weight_scales])
        for version in (2, 5, 9)
        for side in ("home", "away")
        for _ in range(rng.randint(3, 6))
    ]
    units += [
        (9, "home", 0.0, 0.0, 0.0, 0.0, 1.0, 0.5),
        (9, "away", 0.0, 0.0, 0.0, 0.0, -1.0, 3.0),
    ]
    rng.shuffle(units)
    return [(unit_id, *unit) for unit_id, unit in enumerate(units)]
