"""Generate a small synthetic test snapshot with frequent nulls, ties, duplicates and skewed keys."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from tests.support import add_snapshot_file, at

_NAMES = [
    None,
    "",
    " ",
    "Ana",
    "ana",
    " Ana\xa0",
    "Bo",
    "Bo, Cy",
    "Autres",
    "Éli",
    "🎵",
    "～",
    "ΟΔΟΣ",
]
_DATES = [
    None,
    "",
    "0000",
    "97",
    "1999",
    "2000-03",
    "2000-3",
    "2024-1-5",
    "2024-01-12",
    "2024-02-30",
    "2027-01-01",
]


class _RandomDataGenerator(random.Random):
    def key(self, prefix: str, cardinality: int) -> str | None:
        """Return a random ID, heavily skewed toward suffix 0. The ID may be null or empty."""
        return self.choice(
            [
                None,
                "",
                *[f"{prefix}0"] * cardinality,
                *(f"{prefix}{n}" for n in range(cardinality)),
            ]
        )

    def maybe(self, value):
        return None if self.random() < 0.15 else value

    def credits(self) -> list | None:
        artists = (
            {"id": self.key("a", 25), "name": self.choice(_NAMES)}
            for _ in range(self.randrange(4))
        )
        return self.maybe([self.maybe(artist) for artist in artists])

    def entity(self, prefix: str, cardinality: int) -> dict:
        images = [
            {
                "url": self.choice([None, "u1", "u2"]),
                "height": self.choice([None, 64, 640]),
            }
            for _ in range(3)
        ]
        return {
            "id": self.key(prefix, cardinality),
            "name": self.choice(_NAMES),
            "external_urls": self.maybe({"web": self.choice([None, "w1", "w2"])}),
            "images": self.maybe(images[: self.randrange(4)]),
        }

    def artist(self) -> dict:
        genres = self.choices([None, "", "Pop", " pop", "rap"], k=self.randrange(4))
        return self.entity("a", 20) | {
            "genres": self.maybe(genres),
            "followers": self.maybe({"total": 5}),
        }

    def album(self) -> dict:
        return self.entity("b", 50) | {
            "album_type": self.choice([None, "album", "album", "single", "ALBUM", ""]),
            "total_tracks": self.choice([None, 0, 1, 2, 5]),
            "release_date": self.choice(_DATES),
            "release_date_precision": self.choice([None, "day", "day", "DAY"]),
            "artists": self.credits(),
        }

    def track(self) -> dict:
        return self.entity("t", 40) | {
            "duration_ms": self.choice([None, 0, 33_900, -33_900, 60_300, 200_000]),
            "explicit": self.choice([None, True, False]),
            "album": self.maybe(self.album()),
            "artists": self.credits(),
        }

    def playlist(self) -> dict:
        return self.entity("p", 60) | {
            "name": self.choice([None, "Mix", "Mix ", "Mix"]),
            "public": self.maybe(True),
            "collaborative": self.maybe(False),
            "items": self.maybe(
                {"total": self.choice([None, 0, 9, 9, 9, 10, 199, 1000])}
            ),
            "owner": self.maybe(
                {"id": self.key("o", 2), "display_name": self.choice(_NAMES)}
            ),
        }

    def stamped(self, record: dict) -> dict:
        extracted_at = at(self.randint(1, 3), self.randrange(12))
        metadata = {
            "_extraction_timestamp": extracted_at,
            "_extraction_date": extracted_at.date(),
        }
        return record | metadata | {"month": self.randint(1, 4)}

    def chart_line(self) -> dict:
        country = self.choice(["GLOBAL", "GLOBAL", "GLOBAL", "FR", "FR", "BE", "fr"])
        return {
            "chart_date": date(2025, 12, 25)
            + timedelta(weeks=self.randrange(0, 18, 3 if country == "BE" else 1)),
            "country": country,
            "chart_type": self.choice(["weekly", "weekly", "WEEKLY", "daily"]),
            "rank": self.choice([None, 0, 1, 2, 5, 11, 250]),
            "track_id": self.key("t", 50) or "",
            "track_name": self.choice(_NAMES) or "",
            "artist_names": ", ".join(self.choices(_NAMES[1:], k=self.randrange(3))),
            "streams": self.maybe(
                0
                if country == "fr"
                else self.choice([0, -5_000, 5_000, 15_000, 10**13])
            ),
            "peak_rank": self.maybe(self.randint(1, 3)),
            "previous_rank": self.maybe(self.choice([-1, 1, 2])),
            "weeks_on_chart": self.maybe(self.randint(1, 3)),
            "source": self.choice(["", "Label", "Other label"]),
            "loaded_at": datetime(
                2026, 4, 20 if self.random() < 0.01 else self.randint(1, 19), tzinfo=UTC
            ),
        }

    def page(self, resource: str, request_id: str, page_no: int) -> dict:
        make_record = {
            "tracks": self.track,
            "album_tracks": self.track,
            "playlists": self.playlist,
        }.get(resource, self.album if resource.endswith("albums") else self.artist)
        entries = [
            self.choice([None, {}, 7, make_record(), make_record(), make_record()])
            for _ in range(self.randrange(9))
        ]
        envelope = {
            "items": entries,
            "next": self.choice([None, "", "more", "more", "more"]),
        }
        body = (
            {"artists": entries}
            if resource == "artist_enriched"
            else self.choice([envelope, {resource: envelope}])
        )
        body_json = json.dumps(
            body, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )
        return {
            "resource": resource,
            "request_id": request_id,
            "parent_id": self.key("a" if resource == "artist_albums" else "b", 25),
            "page_no": page_no,
            "status": self.choice([200] * 20 + [429]),
            "body": self.choice([body_json] * 30 + [None, body_json[:-1], "[]"]),
        }

    def delivery(self, file_id: int) -> dict:
        header = self.sample(
            ["rank", "uri", "track_name", "streams", "note"], self.randint(2, 5)
        )
        cells = ["1", " 2 ", '"1,234"', "n/a", "", "x:t0", '"a ""b""\nc"']
        records = [
            ",".join(self.choices(cells, k=self.randint(1, 6)))
            for _ in range(self.randrange(5))
        ]
        chart_date = f"2026-0{self.randint(1, 4)}-{self.choice([12, 30])}"
        file_name = (
            f"regional-fr-weekly-{chart_date}.{self.choice(['csv'] * 5 + ['txt'])}"
        )
        return {
            "file_id": file_id,
            "file_name": file_name,
            "arrived_at": datetime(2026, 4, self.randint(27, 28), tzinfo=UTC),
            "content": self.choice(["\n", "\r\n"]).join([",".join(header), *records]),
        }


def write_edge_case_snapshot(snapshot_dir: Path, seed: int = 1) -> None:
    generator = _RandomDataGenerator(seed)
    record_factories = {
        "artists": generator.artist,
        "artist_enriched": generator.artist,
        "albums": generator.album,
        "artist_albums": generator.album,
        "tracks": generator.track,
        "album_tracks": generator.track,
        "playlists": generator.playlist,
    }
    tables = {
        f"bronze_{resource}": [generator.stamped(make_record()) for _ in range(200)]
        for resource, make_record in record_factories.items()
    }
    tables["chart_entries"] = [generator.chart_line() for _ in range(1500)]
    tables["chart_entries"] += [
        {"chart_date": chart_date, "streams": -7}
        for chart_date in (date.min, date(1582, 10, 10))
    ]
    tables["api_pages"] = [
        generator.page(resource, f"{resource}{request_no}", page_no)
        for resource in record_factories
        for request_no in range(10)
        for page_no in range(generator.randint(1, 4))
        if generator.random() < 0.95
    ]
    for table, rows in tables.items():
        add_snapshot_file(snapshot_dir, table, rows)
        add_snapshot_file(
            snapshot_dir, table, generator.choices(rows[:20], k=len(rows) // 4)
        )
    add_snapshot_file(
        snapshot_dir,
        "chart_files",
        [generator.delivery(file_id) for file_id in range(30)],
    )
