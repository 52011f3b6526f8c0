"""Generate a small source dataset consisting mostly of edge cases.

All data is synthetic, including the deliberately corrupted API responses and files.
Values are sampled from short lists so that ties, duplicates and collisions are common.
"""

from __future__ import annotations

import json
from pathlib import Path
from random import Random

from tests.support.rows import (
    chart_response,
    date_at,
    timestamp_at,
    catalog_page_response,
    catalog_probe_response,
    upload_row,
    write_source,
)

LONG_MAX = 2**63 - 1
TITLES = ["Rain", " rain ", "RAIN", "Rain (Live)", "Räin", "Rain\t", "Raim"]
TITLES += ["Sun", "Moon 🌙", 'A "b"\\\n', "", " ", None]
NAMES = ["Ana", "ANA ", "Bo", "Çé", "Дом", "", None]
ARTIST_IDS = ["a", "A", "b", "c", "d", "e", "", None]
COUNTS = [
    "0",
    "5",
    "5",
    "70",
    "900",
    " 12 ",
    "+12",
    "\t7\n",
    "-1",
    "-0",
    "12.7",
    "1,234",
    "",
    "n/a",
    None,
]
COUNTS += [str(LONG_MAX), "9" * 20]
POPULARITIES = [0, 1, 50, 50, 50, 73, 100, 101, -4, None]
MARKETS = ["US", "US", "DE", "JP", "us", "", None]
RELEASES = [
    "2020",
    "2020-02",
    "2020-02-29",
    "2021-02-29",
    "0000",
    "1999-13",
    "2020-1-1",
    "2020-01-01x",
    "",
    None,
]
ISRCS = ["XX1", "xx-1", "XX 2", "XX3", "XX4", "-", "", None]
BROKEN_JSON = [
    None,
    "",
    " ",
    "<html>",
    '{"tracks": {',
    "[1, 2",
    "[1] x",
    "{} {}",
    "{'a': 1}",
]
DAYS = [0, 1, 2, 3, 4, 6, 7, 8, 9, 10, 11, 12, 21, 22]
FILES_PER_TABLE = 3


class EdgeCaseRowGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def maybe(self, value):
        return None if self.random.random() < 0.08 else value

    def some(self, factory, max_size: int = 3):
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.random.randint(0, max_size))]
        )

    def chart_entry(self) -> dict:
        def make_image():
            return {
                "#text": self.pick(["u1", "u2", "", None]),
                "size": self.pick(["small", "extralarge", None]),
            }

        return {
            "name": self.pick(TITLES),
            **{
                field: self.pick(COUNTS)
                for field in ("playcount", "listeners", "duration")
            },
            "mbid": self.pick(["m", "", None]),
            "artist": self.maybe(
                {
                    "name": self.pick(NAMES),
                    "mbid": self.pick(["m1", "m2", "M2", "", None]),
                }
            ),
            "image": self.some(make_image),
        }

    def catalog_item(self) -> dict:
        def make_image():
            return {
                "height": self.pick([64, 300, 640, None]),
                "url": self.pick(["u1", "u2", None]),
            }

        album = {
            "id": self.pick(["x", "y", "z", "", None]),
            "name": self.pick(TITLES),
            "album_type": self.pick(["album", "single", None]),
            "release_date": self.pick(RELEASES),
            "release_date_precision": self.pick(["year", "month", "day", "Day", None]),
            "total_tracks": self.pick([0, 2, 500, None]),
            "images": self.some(make_image),
        }
        return {
            "id": self.pick([None, "", " ", "T0", *(f"t{i}" for i in range(40))]),
            "name": self.pick(TITLES),
            "artists": self.some(
                lambda: {"id": self.pick(ARTIST_IDS), "name": self.pick(NAMES)}, 4
            ),
            "album": self.maybe(album),
            "available_markets": self.some(lambda: self.pick(MARKETS), 4),
            "popularity": self.pick(POPULARITIES),
            "duration_ms": self.pick([150300, 302700, 8700, 200000, 0, -8700, None]),
            "explicit": self.pick([True, False, None]),
            "is_playable": self.pick([True, True, None]),
            "external_ids": self.maybe({"isrc": self.pick(ISRCS)}),
        }

    def mistyped(self, record: dict):
        """Occasionally replace a field, or the whole record, with a value of another JSON type."""
        if self.random.random() < 0.3:
            field = self.pick(list(record))
            replacements = (
                [7, 12.5]
                if field in ("name", "id")
                else [7, 12.5, "7", True, [3, {"name": "Bo"}], {"x": []}]
            )
            record[field] = self.pick(replacements)
        return self.pick([None, 5, "text", [record], *[record] * 20])

    def entries(self, factory) -> list:
        return [self.mistyped(factory()) for _ in range(self.random.randint(0, 14))]

    def records(self, factory, num_rows: int, missing_day: int) -> list[dict]:
        rows = []
        for record_id in range(num_rows):
            day_offset = self.pick([day for day in DAYS if day != missing_day])
            landed_at = timestamp_at(
                day_offset,
                self.pick(
                    [0, 2, 2, 2, 23.99, *([24, 50, -1] if day_offset % 3 == 0 else [])]
                ),
            )
            rows.append(
                {
                    "record_id": record_id,
                    "run_date": date_at(day_offset),
                    "landed_at": landed_at,
                }
                | factory()
            )
        return [
            *rows,
            {
                "record_id": num_rows,
                "run_date": date_at(23),
                "landed_at": timestamp_at(23),
            },
        ]

    def steady_songs(self) -> list[dict]:
        """Generate songs whose cumulative play counts grow daily, with spikes and downward corrections."""
        rows = []
        for song in range(6):
            playcount = 1000
            for day_offset in range(13):
                playcount += self.pick([0, 10, 10, 11, 12, 33, 34, 500, -7])
                entry = {
                    "name": f"Steady {song}",
                    "artist": {"name": "Ana"},
                    "playcount": str(playcount),
                }
                rows.append(
                    {
                        "record_id": 10_000 + len(rows),
                        "run_date": date_at(day_offset),
                        "landed_at": timestamp_at(day_offset),
                    }
                    | entry
                )
        return [row for row in rows if row["run_date"] != date_at(2)]

    def spoilt(self, response: dict) -> dict:
        """Randomize the fetch time and occasionally inject a failure status or an invalid body."""
        response["fetched_at"] = timestamp_at(
            (response["run_date"] - date_at(0)).days, self.pick([0, 0.99, 1, 5.5, 30])
        )
        if self.random.random() < 0.08:
            response["http_status"] = self.pick([None, 400, 429, 500, 304])
        if self.random.random() < 0.12:
            response["body"] = self.pick(
                [*BROKEN_JSON, "{}", " {}\n", "[]", "null", '{"tracks": 3}']
            )
        return response

    def chart_responses(self) -> list[dict]:
        responses = []
        for _ in range(40):
            entries = self.pick(
                [
                    self.chart_entry(),
                    "none",
                    None,
                    *[self.entries(self.chart_entry)] * 6,
                ]
            )
            chart = self.pick(["x", "X", "y", ""])
            day_offset = self.pick([0, 1, 3])
            attempt = self.pick([1, 2])
            responses.append(
                self.spoilt(chart_response(entries, chart, day_offset, attempt))
            )
        return [*responses, chart_response([], on=4, http_status=500)]

    def catalog_responses(self) -> list[dict]:
        responses = []
        for _ in range(45):
            fetch_params = {
                "term": self.pick("abcdeAB"),
                "on": self.pick([0, 1, 2]),
                "attempt": self.pick([1, 2]),
            }
            total = self.pick(
                [0, 1, 2, 99, 101, 102, 102, 203, 400, -8, "102", 102.5, None]
            )
            fetch_responses = [catalog_probe_response(total, **fetch_params)]
            for offset in (0, 50, 100, 25, -50):
                fetch_responses.append(
                    catalog_page_response(
                        offset,
                        self.pick([{}, *[self.entries(self.catalog_item)] * 8]),
                        **fetch_params,
                    )
                )
            responses += [
                self.spoilt(response)
                for response in fetch_responses
                if self.random.random() < 0.93
            ]
        return responses

    def raw_files(self) -> list[dict]:
        feeds = [
            ("chart/top_tracks", self.chart_entry),
            ("catalog/track_lists", self.catalog_item),
        ]
        files = []
        for _ in range(70):
            folder, factory = self.pick(feeds)
            date_str = self.pick(
                ["20250213", "20250214", "20250215"] * 4
                + ["20250230", "00000101", "2025021"]
            )
            file_name = self.pick(
                ["a.json", "b.json", "ü n.json", "c.json"] * 3
                + [".json", "a.json.tmp", "x/a.json"]
            )
            valid_json = json.dumps(self.entries(factory), indent=2, ensure_ascii=False)
            text = self.pick(
                [*BROKEN_JSON, "[]", "{}", "null", "7", *[valid_json] * 30]
            )
            files.append(
                upload_row(f"{folder}/{date_str}/{file_name}", text, self.pick([1, 2]))
            )
        nested_json = '[{"a": [[{"b": {"c": [{"d": {"e": [1.5, null]}}]}}]]}]'
        misplaced_upload = upload_row("chart/track_lists/20250213/a.json", "[]")
        return [
            *files,
            upload_row("chart/top_tracks/20250216/deep.json", nested_json),
            misplaced_upload,
        ]

    def labels(self) -> list[dict]:
        def make_label(label_id: int) -> dict:
            pair = {
                "chart_record_id": self.random.randrange(420),
                "catalog_record_id": self.random.randrange(720),
            }
            return {
                "label_id": label_id,
                "same_song": self.pick([True, False, None]),
                "labeled_at": timestamp_at(40),
            } | pair

        return [make_label(i) for i in range(80)]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 6)
        self.random.shuffle(rows)
        return rows


def write_edge_case_source(folder: Path, seed: int = 1) -> str:
    """Write each source table as multiple files, with duplicates and late-arriving rows spread across them."""
    generator = EdgeCaseRowGenerator(seed)
    tables = {
        "chart_tracks": generator.with_copies(
            generator.records(generator.chart_entry, 400, missing_day=2)
            + generator.steady_songs()
        ),
        "catalog_tracks": generator.with_copies(
            generator.records(generator.catalog_item, 700, missing_day=7)
        ),
        "chart_responses": generator.with_copies(generator.chart_responses()),
        "catalog_responses": generator.with_copies(generator.catalog_responses()),
        "raw_files": generator.raw_files(),
        "match_labels": generator.labels(),
    }
    for file_index in range(FILES_PER_TABLE):
        write_source(
            folder,
            **{
                name: rows[file_index::FILES_PER_TABLE] for name, rows in tables.items()
            },
        )
    return str(folder)
