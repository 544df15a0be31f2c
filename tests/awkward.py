"""A small synthetic catalogue in which nearly every value is an edge case or malformed."""

from __future__ import annotations

import json
import random
from datetime import timedelta
from typing import Any

from showshelf.schemas import (
    AUDIENCE_COUNT_COLUMNS,
    ENTITIES,
    PCT_COLUMNS,
    VOTE_COLUMNS,
)
from tests.builders import (
    NOON,
    Record,
    to_json_text,
    make_character_entry,
    make_landed_file,
    make_api_response,
)

IDS = [-3, 0, *range(1, 57), 2**40, 2**62]

TITLES = [
    *(
        None,
        "",
        " ",
        " \t",
        ": Foo",
        "ぜんぶ",
        "Foo",
        "FOO 2!",
        "The Foo 2nd Season",
        "K-On!",
    ),
    *("Foo  Bar Part 3", "Théâtre – Movie", "Bar　2", "100% _Bar_", "ŌKAMI", "😀", "￮"),
    *('Say "Hi", then\\', "Two\nlines", "Two\r\nlines", " padded ", "#1", "null"),
]
TIMES = [
    *(
        None,
        "",
        "unknown",
        "2013-04-07",
        "2013-04-07T00:30:00Z",
        " 2013-04-07T00:30:00+09:00",
    ),
    *(
        "2013-02-30T00:00:00+00:00",
        "2013-04-07T24:00:00+00:00",
        "2013-04-07T00:30:00+09:00\n",
    ),
    *(
        "2010-01-01T00:30:00+09:00",
        "2019-12-31T23:30:00-05:00",
        "2012-02-29T12:00:00+05:45",
    ),
    *(
        "1917-06-30T00:00:00+00:00",
        "1969-12-31T23:59:59+00:00",
        "2015-10-01T00:00:00+00:00",
    ),
]
TAGS = [
    *(
        None,
        "",
        "Action",
        "Action",
        "action",
        "Action, Action",
        "Action,Drama",
        ", Drama",
    ),
    *(
        "Drama, Action, Sports, Horror",
        "Action, , Sports",
        " Action",
        "(none)",
        "Éclat, Zen",
    ),
]
STUDIOS = [
    None,
    "",
    "A",
    "A, B",
    "B,A , C",
    "A, A",
    "C, D",
    "E, Ltd.",
    ",",
    "a, É",
    "F, G",
]
SCORES = [None, None, 0.0, 0.01, 1.0, 7.0, 7.01, 7.01, 8.35, 9.99, 10.0]
COUNTS = [
    None,
    -5,
    0,
    0,
    1,
    999,
    1500,
    2500,
    999_999,
    1_050_000,
    1_250_000,
    3_000_000_000,
]

FIELDS = {
    "descriptions": {
        **dict.fromkeys(("title", "title_english", "title_japanese"), TITLES),
        "status": [
            None,
            "Finished Airing",
            "Finished Airing",
            "finished airing",
            "Hiatus",
        ],
        "airing": [None, True, False],
        "score": [None, 1.0, 7.05, 7.05, 10.0],
        **dict.fromkeys(("rank", "popularity"), [None, 0, 1, 1, 2, 30]),
        "synopsis": [
            *(None, "", " ", "[Written by Staff Rewrite]", "Ünï 猫 x2 don't\n\nstop"),
            "A [Written by X Rewrite]\n [Written by Y Rewrite] b [written by Z Rewrite]\n",
        ],
        "year": [None, None, 1999, 2000, 2025],
        "rating": [None, "", "G", "PG", "PG-13", "g"],
        "image_url": [None, "", "poster.jpg"],
        **dict.fromkeys(("airing_start", "airing_end"), TIMES),
        "studios": STUDIOS,
        **dict.fromkeys(("genres", "themes", "demographics"), TAGS),
        "anime_type": [None, "", "TV", "TV", "TV", "ONA", "tv", "Movie"],
        "source": [None, "", "Manga", "manga"],
    },
    "statistics": {
        **dict.fromkeys(AUDIENCE_COUNT_COLUMNS, COUNTS),
        **dict.fromkeys(VOTE_COLUMNS, [None, -1, 0, 0, 0, 0, 0, 0, 3, 3, 40]),
        **dict.fromkeys(PCT_COLUMNS, [None, 0.0, 9.9, 10.0, 10.1, 20.0]),
    },
    "characters": {
        "character_id": [None, 0, 0, *range(1, 150)],
        "name": [
            None,
            "",
            "Last, First",
            "LAST, FIRST",
            "A, B, C",
            "Foo,Bar",
            ", ",
            "😀",
            "￮",
        ],
        "image_url": [None, "a.jpg", "b.jpg"],
    },
    "episodes": {
        "episode_id": [None, -1, 0, *range(1, 9)],
        "title": TITLES,
        "score": SCORES,
        "filler": [None, True, True, False],
    },
}


class _RowGenerator(random.Random):
    """Generates random records from the edge-case values."""

    def fields(self, entity: str) -> Record:
        return {name: self.choice(values) for name, values in FIELDS[entity].items()}

    def some_ids(self) -> list[int]:
        return self.sample(IDS, 50)

    def busy_id(self) -> int:
        return self.choice([1, self.choice(IDS), self.choice(IDS)])

    def time(self, days: int) -> Any:
        return NOON + timedelta(
            hours=6 * self.randrange(4 * days), seconds=-self.randrange(2)
        )

    def with_repeats(self, records: list[Record]) -> list[Record]:
        with_duplicates = records + self.sample(records, len(records) // 8)
        return self.sample(with_duplicates, len(with_duplicates))

    def worn(self, value: Any) -> Any:
        """Return a JSON value with a few keys, at any depth, randomly dropped or set to null."""
        if isinstance(value, list):
            return [self.worn(entry) for entry in value]
        if not isinstance(value, dict):
            return value
        retained_keys = (key for key in value if self.random() > 0.02)
        return {
            key: self.worn(value[key]) if self.random() > 0.02 else None
            for key in retained_keys
        }

    def text(self, document: Record) -> str:
        """Serialize a document to JSON, occasionally pretty-printed or malformed."""
        text = to_json_text(self.worn(document))
        malformed = [
            text[:-1],
            text + "}",
            text + text,
            f"[{text}]",
            "",
            "null",
            "<html>",
            "{}",
        ]
        return self.choice(
            [*[text] * 50, *[json.dumps(document, indent=2)] * 5, *malformed]
        )

    def document(self, entity: str, anime_id: int) -> Record:
        extra_values = [
            None,
            1,
            1.5,
            1e300,
            10**50,
            "1",
            True,
            [{"deep": [{}]}],
            {"a": 1},
        ]
        extra = {"extra": self.choice(extra_values)}
        if entity in ("descriptions", "statistics"):
            return {
                "anime_id": self.choice([anime_id] * 5 + [1]),
                **self.fields(entity),
                **extra,
            }
        entries = [{**self.fields(entity), **extra} for _ in range(self.randrange(4))]
        return {"anime_id": anime_id, entity: entries}

    def payload(self, entity: str) -> Any:
        fields = self.fields(entity)
        entry_range = range(self.choice([0, 1, 2, 3, 3, 3]))
        if entity == "descriptions":
            list_fields = ("studios", "genres", "themes", "demographics")
            return {
                **fields,
                "type": fields["anime_type"],
                "images": {"jpg": {"large_image_url": fields["image_url"]}},
                "aired": {"from": fields["airing_start"], "to": fields["airing_end"]},
                **{
                    name: [{"name": self.choice(TAGS[1:])} for _ in entry_range]
                    for name in list_fields
                },
            }
        if entity == "statistics":
            tiers = (self.choice([0, 1, 7, 7, 10, 11]) for _ in entry_range)
            scores = [
                {"score": n, "votes": self.choice(COUNTS), "percentage": n}
                for n in tiers
            ]
            return {**fields, "scores": scores}
        if entity == "characters":
            roles = (
                self.choice(["Main", "Main", "main", "Supporting"]) for _ in entry_range
            )
            return [
                make_character_entry(self.randrange(9), fields["name"], role)
                for role in roles
            ]
        return [{"id": self.randrange(9), **self.fields(entity)} for _ in entry_range]

    def listing(self) -> list[Record]:
        ids = self.choices([None, *IDS[:20], 999], k=self.choice([0, *[3] * 30]))
        return [{"id": anime_id, **self.fields("descriptions")} for anime_id in ids]

    def tries(
        self, requests: list[tuple[str, int, int]], attempt_counts: list[int]
    ) -> list[Record]:
        """Generate responses, sampling the number for each request from ``attempt_counts``."""
        attempts = [
            request for request in requests for _ in range(self.choice(attempt_counts))
        ]
        self.shuffle(attempts)
        records = []
        for response_id, (entity, resource_id, page) in enumerate(attempts):
            data = self.listing() if entity == "listing" else self.payload(entity)
            status = self.choice([*[200] * 14, None, 400, 404, 429, 503])
            body = None if status is None else self.text({"data": data})
            metadata = {
                "attempt": self.randint(1, 3),
                "fetched_at": self.time(3),
                "page": page,
            }
            record = make_api_response(
                response_id, entity, resource_id, body, http_status=status, **metadata
            )
            records.append({**record, "crawl_id": resource_id})
        return self.with_repeats(records)

    def poll(self, poll_id: int) -> Record:
        timestamps = {"polled_at": self.time(16), "received_at": self.time(20)}
        ids = {"poll_id": poll_id, "anime_id": self.busy_id()}
        return {**ids, **timestamps, **self.fields("statistics")}

    def state(self, state_id: int) -> Record:
        def sample_selection(*values: str) -> list | None:
            return self.choice(
                [None, [], [], [None], self.choices([None, "", "?", *values], k=3)]
            )

        return {
            "state_id": state_id,
            "genres": sample_selection("Action", "Drama", "Horror"),
            "themes": sample_selection("Action", "action", "Sports"),
            "studios": sample_selection("A", "B", "Ltd."),
            "anime_types": sample_selection("TV", "ONA"),
            "search_text": self.choice(
                [None, "", " ", " FOO\t", "%", "_", ".", "ō", "o  b"]
            ),
        }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[Record]]:
    """Generate edge-case records for every input table."""
    rng = _RowGenerator(seed)
    embeddings = [
        [0.0] * 64,
        *([rng.gauss(0, 1) for _ in range(64)] for _ in range(20)),
    ]
    requests = [(entity, anime_id, 1) for entity in ENTITIES for anime_id in IDS]
    requests += [("episodes", anime_id, page) for anime_id in IDS for page in (2, 3, 4)]
    listing_requests = [
        ("listing", crawl_id, page) for crawl_id in range(12) for page in range(1, 23)
    ]
    return {
        "listing_pages": rng.tries(listing_requests, [0, *[2, 3] * 20]),
        "tracked_titles": [
            {"anime_id": anime_id, **rng.fields("descriptions")}
            for anime_id in rng.choices(IDS, k=120)
        ],
        "api_responses": rng.tries(requests, [0, 1, 1, 2, 2, 3]),
        "landed_files": [
            make_landed_file(
                entity,
                anime_id,
                rng.text(rng.document(entity, anime_id)),
                rng.time(100),
            )
            for entity in ENTITIES
            for anime_id in rng.sample(IDS, 25)
        ],
        **{
            f"raw_{entity}": [
                {"anime_id": anime_id, **rng.fields(entity)}
                for anime_id in rng.some_ids()
            ]
            for entity in ("descriptions", "statistics")
        },
        **{
            f"raw_{entity}": rng.with_repeats(
                [
                    {"anime_id": rng.busy_id(), **rng.fields(entity)}
                    for _ in range(count)
                ]
            )
            for entity, count in (("characters", 160), ("episodes", 600))
        },
        "title_vectors": [
            {"anime_id": anime_id, "embedding": rng.choice(embeddings)}
            for anime_id in rng.some_ids()
        ],
        "statistics_feed": rng.with_repeats(
            [rng.poll(poll_id) for poll_id in range(400)]
        ),
        "filter_states": [rng.state(state_id) for state_id in range(30)],
        "refetch_responses": [
            {**record, "response_id": 10_000 + record["response_id"]}
            for record in rng.tries(requests, [0, 0, 1, 2])
        ],
        "vector_updates": rng.with_repeats(
            [
                {
                    "update_id": n,
                    "anime_id": rng.busy_id(),
                    "embedding": rng.choice(candidates),
                }
                for n, candidates in enumerate([embeddings, embeddings, [None]] * 6)
            ]
        ),
    }
