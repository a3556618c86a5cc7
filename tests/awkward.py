"""Generate a small dataset of edge cases. All of the data is synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from tests.support import write_tables

HOT_MOVIE_ID = 5_000_000_007
CRAWLER_USER_ID = 9_000_000_001
LAST_SECOND_OF_JANUARY = 1_612_137_599
FEED_START = datetime(2025, 1, 1, tzinfo=UTC)

_EDGE_CASE_CATALOG_ENTRIES = [
    (None, None),
    ("", ""),
    ("2140: Tram (1968)", "Drama|Drama|"),
    ("31000 Steps (2000)  ", " Drama | comedy "),
    ("No Year", "|"),
    ('"Quoted"\tand \\ slashed (1999-2001)', "Comedy||Sci-Fi"),
    ("Wide digits １９９５ (1995) ", "Sci-Fi| |Drama"),
]
_EDGE_CASE_RATINGS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -1.0,
    3.75,
    3.6,
    10.0,
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -86_401,
    LAST_SECOND_OF_JANUARY,
    LAST_SECOND_OF_JANUARY + 1,
]
# Deliberately corrupted lines.
_EDGE_CASE_RATING_LINES = [
    "",
    " ",
    "user::movie::rating::time",
    "1::2::3",
    "1::2::3::4::",
    "1:::2::3::4",
    " 007 :: 02 :: 04.50 :: 0 ",
    "1::2::NA::NA",
    "1::2::::",
    "1::2::na::5",
    "1::2::3,5::5",
    "1::2::3.::5",
    "1::2::-1::",
    "1::2::1e1::5",
    "\t1::2::3::4",
    "-1::2::3::4",
    "1::٢::3::4",
    "1234567890123456789::2::3::4",
    "1::2::3::1612137599000",
    "1::2::3::4 ",
]
_EDGE_CASE_CATALOG_LINES = [
    "",
    "id::title::genres",
    "3::Short",
    " 04 ",
    "2::A::B (2000)::C",
    "5:::Colon (1990)::Drama",
    "6::Twice (1980)::Drama",
    "6::Twice (1980)::Drama",
    "6::Another (1981)::Drama",
]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    """Write all eight tables with nulls, ties, malformed text, hot movie and user keys, and heavy duplication."""
    rng = random.Random(seed)
    movie_ids = [HOT_MOVIE_ID, *range(1, 40)]

    def make_rating(
        user_id: int, movie_id: int, start_ts: int, span_seconds: int
    ) -> tuple:
        rating = min(
            5.0,
            max(
                0.5,
                round(2 * rng.gauss(2.5 + movie_id % 3 * 0.5 + user_id % 2 * 0.5, 0.8))
                / 2,
            ),
        )
        rating = rng.choice(_EDGE_CASE_RATINGS) if rng.random() < 0.06 else rating
        timestamp = (
            rng.choice(_EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.08
            else start_ts + rng.randrange(span_seconds)
        )
        return user_id, movie_id, rating, timestamp

    def make_ratings(
        count: int, n_users: int, n_movies: int, start_ts: int, span_seconds: int
    ) -> list[tuple]:
        sampled_movie_ids = (
            HOT_MOVIE_ID if rng.random() < 0.3 else int(rng.triangular(1, n_movies, 1))
            for _ in range(count)
        )
        return [
            make_rating(
                int(rng.triangular(1, n_users, 1)), movie_id, start_ts, span_seconds
            )
            for movie_id in sampled_movie_ids
        ]

    history_window = (1_500_000_000, 150_000_000)
    ratings = make_ratings(700, 45, 50, *history_window)
    ratings += [
        make_rating(CRAWLER_USER_ID, movie_id, *history_window)
        for movie_id in [HOT_MOVIE_ID, *range(1, 70)]
    ]
    ratings += [
        make_rating(user_id, HOT_MOVIE_ID, *history_window)
        for user_id in range(100, 130)
    ]
    ratings += (
        [(2, HOT_MOVIE_ID, 4.0, 1_550_000_000)] * 400
        + ratings[:20]
        + [(200, 200, None, 5)]
    )
    probe_ratings = make_ratings(200, 60, 90, *history_window)

    entries = [
        (f"Film {'x' * i} ({1990 + i % 5})", "Drama|Comedy"[: 5 + i % 2 * 7])
        for i in range(40)
    ]
    movies = [
        (movie_id, *entry)
        for movie_id, entry in zip(
            movie_ids, entries[:5] + _EDGE_CASE_CATALOG_ENTRIES + entries[5:]
        )
    ]
    movies += [(75, "Never Rated (1901)", "Western"), (300, "Nor This (1902)", None)]

    feed_window = (int(FEED_START.timestamp()), 80 * 86_400)
    events = []
    for event_id, event in enumerate(make_ratings(200, 70, 90, *feed_window)):
        delay = timedelta(seconds=rng.choice([1, 86_400, 86_400.000001, 2_000_000]))
        events.append(
            (
                event_id,
                *event,
                datetime.fromtimestamp(max(event[3] or 0, feed_window[0]), UTC) + delay,
            )
        )
    requests = [
        (
            None if rng.random() < 0.1 else user_id,
            movie_id,
            timestamp and timestamp - rng.choice([-1, 0, 50, 604_800, 604_801]),
        )
        for _, user_id, movie_id, _, timestamp, _ in events[:120] + events[:10]
    ]
    edits = [
        (
            edit_id,
            rng.randrange(1, 50),
            *rng.choice(movies)[1:],
            FEED_START + timedelta(days=rng.randrange(3)),
        )
        for edit_id in range(40)
    ]
    edits.append((40, *movies[0], FEED_START))

    rating_lines = [
        "::".join("" if field is None else str(field) for field in row)
        for row in ratings
    ]
    catalog_lines = [
        f"{movie_id}::{title or ''}::{genres or ''}"
        for movie_id, title, genres in movies
    ]
    return write_tables(
        data_dir,
        ratings=ratings,
        probe_ratings=probe_ratings + probe_ratings[:10] + ratings[:5],
        movies=movies,
        rating_feed=events + events[:30],
        movie_edits=edits + edits[:5],
        score_requests=[
            (request_id, *request) for request_id, request in enumerate(requests)
        ],
        rating_lines=enumerate(rating_lines + _EDGE_CASE_RATING_LINES),
        movie_lines=enumerate(catalog_lines + _EDGE_CASE_CATALOG_LINES),
    )
