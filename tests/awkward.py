"""Small synthetic source tables covering many edge cases. The malformed text and JSON are
intentional. The data is skewed: one podcast, one author and one store ID each account for about
a third of their table.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

PODCAST_COUNT = 40
GENRES = ("Sea Tales", "Mind, Body", "Stories [Serial]", "Café 😀", None)

_EDGE_CASE_TEXTS = (
    "",
    " ",
    "NULL",
    "\\N",
    '"quoted"',
    "a;b\tc\r\nd\\",
    "日本語",
    "é😀 ok",
    "\x00\x1f\x7f",
)
_EDGE_CASE_RATINGS = (None, float("nan"), 0.0, -0.0, 4.5, 10.0, 1e-7)
_EDGE_CASE_TIMES = (
    None,
    "",
    "2021",
    "2021-02-30",
    "0000-01-01",
    "2021-03-01T24:00:00",
    "2021-03-01T10:00:60",
    "2021-03-01T10:00",
    "2021-03-01Z",
    " 2021-03-01",
    "2021-03-01\n",
    "2021-03-01T10:00:00.1234567",
    "2021-03-01\r",
    "2021-03-01é",
    "2021-01-01",
    "2021-03-14T02:30:00-07:00",
    "2021-03-01 10:00:00.000001+14:00",
    "2021-03-01 10:00:00.000002Z",
    "1500-02-28T01:02:03",
    "9999-12-31T23:59:59.999999",
)
_EDGE_CASE_BODIES = (
    None,
    "",
    " \n",
    "null",
    "[1]",
    "<html>busy</html>",
    '{"results": []}',
    '{"results": [1, {}]}',
    '{"results": [null]}',
    '{"results": [[{"collectionId": 1001}]]}',
    '{"results": {"collectionId": 1001}}',
    '{"results": "[{\\"collectionId\\": 1001}]"}',
    '{"results": ["{\\"collectionId\\": 1001}"]}',
    '[{"results": [{"collectionId": 1001}]}]',
    '{"results": [{}, 5]}',
    '{"results": [{"collectionId": 1001}]} junk',
    '{"results": [{"collectionId": 1001}',
)
_EDGE_CASE_FIELDS = (
    {"collectionPrice": "1,99"},
    {"collectionPrice": "+.5e1", "trackCount": "007"},
    {"collectionPrice": "NaN", "artistName": None},
    {"trackCount": 12.0},
    {"trackCount": 2**31},
    {"trackCount": -3, "releaseDate": None},
    {"releaseDate": "soon"},
    {"genres": []},
    {"genres": "Sea Tales, [x]"},
    {"genres": ["A", None, "A", 7, 'say "hi"\n']},
    {"collectionId": None},
    {"collectionId": "1001"},
    {"artistName": 42, "country": True, "extra": {"trackCount": 1}, "trackCount": None},
)


def _make_document(number: int, **overrides: object) -> dict:
    genre = GENRES[number % len(GENRES)]
    return {
        "collectionId": 1000 + number,
        "artistName": f"Artïst {number % 3}",
        "collectionName": f'Show "{number}"\\\n',
        "collectionPrice": (0.0, 1.5)[number % 2],
        "genres": [genre, "Podcasts"],
        "primaryGenreName": genre,
        "collectionExplicitness": ("cleaned", None)[number % 7 == 3],
        "contentAdvisoryRating": ("Clean", "Explicit", "Clean", None)[number % 4],
        "trackCount": 10 * number,
        "country": ("USA", "IRL")[number % 2],
        "releaseDate": f"{2019 + number % 4}-04-10T21:00:00Z",
    } | overrides


def _make_podcast(number: int) -> tuple:
    return f"p{number}", str(1000 + number), f"slug-{number}", "url", f"Tïtle; {number}"


def _catalog() -> list[tuple]:
    chain = [
        (f"c{9 - step // 2}", f"c{(step + 1) // 2}", "s", "u", "t")
        for step in range(18)
    ]
    return [
        *map(_make_podcast, range(PODCAST_COUNT)),
        *chain,
        *[_make_podcast(5)] * 12,
        ("p6", "1007", "relisted", "url", "Again"),
        ("p8", "1099", "second id", "url", "Again"),
        ("p9", "", "", "", ""),
        ("pé2", "01002", " padded ", '"', "\\N"),
        ("dropped", "a;b\r\n é%2B+", None, "url", "No slug"),
        ("", "1098", "s", "u", "t"),
        (None, "1097", "s", "u", "t"),
        ("p10", None, "s", "u", "t"),
    ]


def _make_review(rng: random.Random, start: datetime, hours: int) -> tuple:
    def maybe_edge_case(edge_cases: tuple, default: object) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.08 else default

    def sample_skewed_id(count: int) -> int:
        return 0 if rng.random() < 0.33 else rng.randrange(count)

    rating = float(rng.choice((1, 2, 3, 4, 5, 5, 5)))
    sentiment_words = (
        ("Superb", "warm", "lively") if rating > 3 else ("dull", "SMUG", "tedious")
    )
    created_at = start + timedelta(minutes=15 * rng.randrange(4 * hours))
    return (
        maybe_edge_case(
            (None, "", "P1", "p1\r", "dropped", "nowhere"),
            f"p{sample_skewed_id(PODCAST_COUNT + 3)}",
        ),
        maybe_edge_case((None, *_EDGE_CASE_TEXTS), rng.choice(sentiment_words)),
        maybe_edge_case(
            (None, *_EDGE_CASE_TEXTS), f"A {rng.choice(sentiment_words)} show, isn't it"
        ),
        maybe_edge_case(_EDGE_CASE_RATINGS, rating),
        maybe_edge_case((None, "", "ü"), f"a{sample_skewed_id(60)}"),
        maybe_edge_case(_EDGE_CASE_TIMES, f"{created_at.isoformat()}-07:00"),
    )


def _make_metadata_files() -> list[tuple]:
    edge_cases = dict(enumerate(_EDGE_CASE_FIELDS, 12))
    documents = [
        _make_document(number, **edge_cases.get(number, {}))
        for number in range(PODCAST_COUNT - 6)
    ]
    valid_json = json.dumps(_make_document(35))
    duplicate_keys_json = (
        '{"collectionId": 4040, "kind": 1, "kind": "x", "\\u00e9": {"a": 1, "a": 2}}'
    )
    return [
        *(
            (f"{1000 + number}.json", json.dumps(doc))
            for number, doc in enumerate(documents)
        ),
        *((f"copy {copy}.json", json.dumps(documents[3])) for copy in range(20)),
        (
            "1099.json",
            "\r\n"
            + json.dumps(_make_document(99), indent=2, ensure_ascii=False)
            + "\n",
        ),
        ("4040.json", duplicate_keys_json),
        ("1034.json", valid_json[:-1]),
        ("1035.json", valid_json + valid_json),
        ("1036.json", f"[{valid_json}]"),
        ("1037.json", " \n"),
        ("1038.JSON", valid_json),
        ("1039.json.bak", valid_json),
        ("quotes.json", "{'collectionId': 1039}"),
        ("null.json", "null"),
        (".json", "{}"),
    ]


def _make_lookup_responses(rng: random.Random) -> list[tuple]:
    edge_cases = dict(enumerate(_EDGE_CASE_FIELDS, 20))
    responses = []
    for response_id in rng.sample(range(10_000), 400):
        number = 0 if rng.random() < 0.33 else rng.randrange(PODCAST_COUNT + 3)
        overrides = rng.choice(
            ({}, {}, {}, {"artistName": "New"}, {"contentAdvisoryRating": None})
        )
        payload = {
            "results": [
                _make_document(number, **overrides | edge_cases.get(number, {})),
                {},
            ]
        }
        body = (
            rng.choice(_EDGE_CASE_BODIES)
            if rng.random() < 0.25
            else f"\n{json.dumps(payload)}\n"
        )
        run_start = rng.choice((datetime(2022, 1, 31, 23), datetime(2022, 3, 13, 1)))
        fetched_at = run_start + timedelta(minutes=5 * rng.randrange(30))
        status = rng.choice((200,) * 9 + (503, None))
        elapsed = rng.choice((None, *range(100, 900, 50)))
        responses.append(
            (response_id, str(1000 + number), fetched_at, status, None, elapsed, body)
        )
    return responses


def _make_staged_lines() -> list[tuple]:
    valid_line = "p1;Title;Text;5;a1;2021-03-14 02:30:00-07:00"
    files = {
        "a_reviews.csv": [valid_line] * 30
        + [';"; \\N;+.5e1;\\N;2021-01-01', "p2;\\N;é\r;\\N;;\\N"],
        "_a b+c%41=é:[x]reviews.csv": ["p3;;;\\N;;\\N"],
        "reviews.csv": [valid_line],
        "blank_reviews.csv": [valid_line, ""],
        "bad_reviews.csv": [
            valid_line,
            valid_line + ";",
            "\\N;t;c;x;a;2021-01-01",
            "p1;t;c;;a;never",
            "p1;t;c;NaN;a;2021-01-01",
            "p1;t;c; 5;a;2021-01-01",
            "p1;t;c;5;a;",
            "p1;t;c;5;a;2021-01-01\r",
        ],
        "a_podcasts.csv": ["p1;1001;\\N;;Title\r", ";;;;", ";;;;"],
        "b_podcasts.csv": ["p1;\\N;s;u;t", "p2;1002;s;u;t"],
        "a_categories.csv": ["p1;\\N", "p1;humour", ";"],
        "b_categories.csv": ["p1"],
        "a_REVIEWS.CSV": [valid_line],
        "a_reviews.csv.bak": ["", valid_line],
        "": [valid_line],
    }
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    reviews = [_make_review(rng, datetime(2020, 10, 1), 24 * 150) for _ in range(900)]
    reviews += [
        ("p1", "t", "c", 4.0, "a1", timestamp) for timestamp in _EDGE_CASE_TIMES
    ]
    reviews += [
        ("p2", "Flood", "dull", 1.0, f"bot{n % 25}", "2020-12-24") for n in range(40)
    ]
    reviews += [("p4", "t", "c", float("inf"), "a2", "2020-11-11"), *reviews[:20]]

    feed_reviews = [_make_review(rng, datetime(2022, 3, 12), 48) for _ in range(400)]
    feed_reviews += feed_reviews[:30] + reviews[880:930] + [feed_reviews[1]] * 20
    feed_reviews += [(*review[:3], 2.0, *review[4:]) for review in reviews[:20]]
    arrival_times = (
        datetime(2022, 2, 28, 23),
        datetime(2022, 3, 20, 2, 30),
        datetime(2022, 4, 1),
    )
    feed_ids = rng.sample(range(10_000), len(feed_reviews))

    labels = ("sea", "Sea", "sea ", "café", "mind\r", "", None)
    return {
        "reviews": reviews,
        "podcasts": _catalog(),
        "podcasts_next": [
            *_catalog()[4:-1],
            _make_podcast(0),
            ("p2", "1002", None, "url", "Renamed"),
            ("p3", "1003", "slug-3", "url", "Renamed"),
            ("p6", "1006", "relisted", "url", "Again"),
            _make_podcast(PODCAST_COUNT + 1),
        ],
        "categories": [
            (
                rng.choice((None, "p0", "p0", *(f"p{n}" for n in range(30)))),
                rng.choice(labels),
            )
            for _ in range(90)
        ],
        "metadata_files": _make_metadata_files(),
        "lookup_responses": _make_lookup_responses(rng),
        "staged_lines": _make_staged_lines(),
        "review_feed": [
            (feed_id, rng.choice(arrival_times), *review)
            for feed_id, review in zip(feed_ids, feed_reviews)
        ],
    }
