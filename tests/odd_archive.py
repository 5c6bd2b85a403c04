"""Generate a small archive with the data quality issues of real feeds. All data is synthetic.

Values are sampled from short lists, so ties, duplicates, shared URLs and boundary timestamps are
frequent. Keys are skewed: a third of all rows go to one URL, one event, one outlet and one account.
"""

import datetime
import itertools
import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from storylink.sources import archive
from storylink.sources.topics import MESSAGE_SCHEMA
from tests.support import make_arrow_table, utc_timestamp

SCHEMAS = {
    "news_events": archive.NEWS_EVENTS_SCHEMA,
    "news_mentions": archive.NEWS_MENTIONS_SCHEMA,
    "social_posts": archive.SOCIAL_POSTS_SCHEMA,
    "url_lookups": archive.URL_LOOKUPS_SCHEMA,
    "event_lines": archive.FILE_LINES_SCHEMA,
    "mention_lines": archive.FILE_LINES_SCHEMA,
    "post_lines": archive.FILE_LINES_SCHEMA,
    "post_topic": MESSAGE_SCHEMA,
    "result_topic": MESSAGE_SCHEMA,
}

URLS = [
    "https://www.wire.example/live",
    "HTTP://WIRE.example/live//?utm_source=x&&#top",
    " https://wire.example/live?b=1&utm_=2&a ",
    "wire.example/live?b=1&a",
    "http://d.example/o'clock%_*",
    "https://www.www.É.example:8080/é",
    "ftp://files.example/a\tb",
    "https://",
    "http://www./",
    "",
    None,
    *(f"http://paper{n % 5}.example/section{n % 3}/story-{n}" for n in range(30)),
]
ACTORS = [
    "IRELAND",
    "Ireland",
    "IRELAND ",
    "NORTH, EAST",
    '"COURT',
    "D'ÉTAT",
    "A B C D",
    "--",
    "",
    None,
    "𝐀",
    "ﬀ",
]
OUTLETS = [
    "wire.example",
    "WWW.Wire.example",
    "",
    None,
    "é.example",
    *(f"paper{n}.example" for n in range(12)),
]
TEXTS = [
    "ireland, IRELAND!",
    "north-east\tcourt",
    'd état\n"a b c d"',
    "detat a b c",
    "😀 𝐀 \\",
    "",
    None,
]
EVENT_IDS = [
    7,
    -3,
    0,
    999_999_999_999_999_999,
    999_999_999_999_999_998,
    *range(100, 220),
]
MALFORMED_JSON = [
    "",
    " \t",
    "not json",
    "[1, 2",
    "[]",
    "{}",
    '{"ping": 1}',
    "null",
    "5",
    '"text"',
    "['a', [], 'b']",
]


def write_archive(folder: Path, **tables) -> str:
    """Write all archive tables as Parquet, leaving unspecified tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_tsv_line(n_columns: int, fields: dict) -> str:
    return "\t".join(
        str(fields.get(index) or "").replace("\t", " ") for index in range(n_columns)
    )


class EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict:
        return {
            "news_events": self.with_copies(
                [self.event(event_id) for event_id in EVENT_IDS[:100]]
            ),
            "news_mentions": self.with_copies(
                [self.mention() for _ in range(400)] + self.twins()
            ),
            "social_posts": self.with_copies(
                [self.post(post_id) for post_id in range(-5, 400)] + self.campaign()
            ),
            "url_lookups": [
                (n, self.skewed(URLS), self.date(), self.date()) for n in range(150)
            ],
            "event_lines": self.news_lines(".export.csv", self.event_line, 150),
            "mention_lines": self.news_lines(".mentions.csv", self.mention_line, 300),
            "post_lines": [
                (self.pick(["posts_1.jsonl", "a b+%41[é].json"]), n, self.post_line())
                for n in range(200)
            ],
            "post_topic": self.topic(self.post_slots),
            "result_topic": self.topic(self.result_slots),
        }

    def pick(self, values):
        return self.random.choice(values)

    def skewed(self, values):
        return values[0] if self.random.random() < 1 / 3 else self.pick(values)

    def sometimes(self, value, *alternatives):
        return self.pick(alternatives) if self.random.random() < 0.12 else value

    def with_copies(self, records):
        records = (
            records
            + self.random.sample(records, len(records) // 10)
            + [records[0]] * 30
        )
        self.random.shuffle(records)
        return records

    def time(self):
        offset = datetime.timedelta(
            days=self.pick(range(22)), minutes=self.pick([0, 30, 60, 360, 1425])
        )
        return (
            utc_timestamp("2015-07-26")
            + offset
            + datetime.timedelta(seconds=self.pick([0, 0, 0, 1, -1]))
        )

    def near(self, timestamp):
        seconds = self.pick(
            [
                0,
                0.5,
                -0.5,
                59.9,
                -61,
                1800,
                3600,
                21600,
                86399,
                86400,
                86401,
                -90000,
                600000,
            ]
        )
        return timestamp + datetime.timedelta(seconds=seconds)

    def date(self):
        return self.sometimes(
            self.time().date(),
            None,
            datetime.date(2014, 8, 3),
            datetime.date(1969, 12, 31),
        )

    def links(self):
        return self.sometimes(
            [self.skewed(URLS) for _ in range(self.pick([1, 1, 2, 3]))], None, []
        )

    def event(self, event_id):
        counts = [self.sometimes(self.pick(range(5)), None, -1) for _ in range(3)]
        return (
            event_id,
            self.date(),
            self.skewed(ACTORS),
            self.pick(ACTORS),
            *counts,
            self.skewed(URLS),
            self.time(),
        )

    def mention(self):
        event_time = self.time()
        article_url = self.sometimes(
            f"http://other.example/{self.pick(range(300))}", *URLS
        )
        timestamps = self.sometimes(event_time, None), self.sometimes(
            self.near(event_time), None
        )
        return (
            self.skewed(EVENT_IDS),
            *timestamps,
            self.skewed(OUTLETS),
            article_url,
            self.near(event_time),
        )

    def twins(self):
        """Return mentions for events with article-set similarity just above, at and below 0.8."""
        article_sets = [
            range(5),
            range(4),
            range(5),
            range(1, 6),
            range(3),
            range(3),
            range(2),
            range(2),
            range(6),
        ]
        return [
            (900 + n, None, None, None, f"twin{article_id}", self.time())
            for n, article_ids in enumerate(article_sets)
            for article_id in article_ids
        ]

    def post(self, post_id):
        created_at = self.time()
        parent_id = self.pick(
            [None, post_id - 1, post_id - 1, post_id + 1, post_id, 0, 9999]
        )
        user_id = self.skewed([1, None, *range(2, 9)])
        return (
            post_id,
            self.sometimes(created_at, None),
            self.links(),
            self.pick(TEXTS),
            user_id,
            parent_id,
            self.near(created_at),
        )

    def campaign(self):
        """Return posts sharing one text and link, with gaps just below, at and above 30 minutes."""
        gaps = [
            datetime.timedelta(seconds=self.pick([0, 5, 1799, 1800, 1801]))
            for _ in range(40)
        ]
        timestamps = itertools.accumulate(
            gaps, initial=utc_timestamp("2015-08-09 20:00")
        )
        return [
            (
                500 + n,
                ts,
                URLS[:1],
                "read this",
                self.pick([None, 1, 2, 3, 4]),
                None,
                ts,
            )
            for n, ts in enumerate(timestamps)
        ]

    def number(self, value):
        return self.sometimes(value, "", "n/a", " 4", "+4", "4.0", "٤", "1" * 19, "-07")

    def news_lines(self, suffix, make_line, count):
        timestamps = [
            "20150831140000",
            "20150831141500",
            "20150830000700",
            "20150901000000",
            "20150231000000",
        ]
        file_names = [stem + suffix for stem in [*timestamps, "x y%[1]"]] + [
            f"{timestamps[0]}{suffix}.tmp",
            timestamps[0] + suffix.upper(),
        ]
        lines = [make_line() for _ in range(count)]
        lines = [
            self.sometimes(line, "", " ", line + "\t", line[:20], line + line, lines[0])
            for line in lines
        ]
        return [(self.skewed(file_names), 3 * n, line) for n, line in enumerate(lines)]

    def event_line(self):
        event_date = self.sometimes(
            f"{self.time():%Y%m%d}", "", "20150230", "2015-08-01", "2015081"
        )
        fields = {
            0: self.number(str(self.pick(EVENT_IDS))),
            1: event_date,
            6: self.pick(ACTORS),
            16: self.pick(ACTORS),
        }
        return make_tsv_line(
            61,
            {
                **fields,
                31: self.number(3),
                32: self.number(2),
                33: self.number(1),
                60: self.skewed(URLS),
            },
        )

    def mention_line(self):
        event_id, _, _, outlet, article_url, base_time = self.mention()
        timestamps = [f"{ts:%Y%m%d%H%M%S}" for ts in (base_time, self.near(base_time))]
        event_time, mention_time = (
            self.sometimes(ts, "", "unknown", "20150801", "20150801246000")
            for ts in timestamps
        )
        return make_tsv_line(
            16,
            {
                0: self.number(str(event_id)),
                1: event_time,
                2: mention_time,
                4: outlet,
                5: article_url,
            },
        )

    def as_json(self, value):
        text = json.dumps(value, ensure_ascii=self.pick([True, False]))
        return self.sometimes(
            text,
            text[:-1],
            text + text,
            text + "]",
            f"{text}, {text}",
            f" {text} ",
            *MALFORMED_JSON,
        )

    def post_line(self):
        tz = datetime.timezone(datetime.timedelta(minutes=self.pick([0, 0, 330, -480])))
        created_at = f"Mon {self.time().astimezone(tz):%b %d %H:%M:%S %z %Y}"
        url_entities = [
            self.sometimes({"expanded_url": url}, {}, None, url, {"expanded_url": 5})
            for url in self.links() or []
        ]
        return self.as_json(
            {
                "quoted_status": {"full_text": "nested", "created_at": created_at},
                "created_at": self.sometimes(
                    created_at,
                    None,
                    5,
                    created_at + " ",
                    "Sun Feb 30 09:05:00 +0000 2015",
                ),
                "entities": self.sometimes(
                    {"urls": url_entities},
                    None,
                    "none",
                    [],
                    {"urls": "none"},
                    {"urls": {}},
                ),
                "full_text": self.sometimes(self.pick(TEXTS), 5, {"a": 1}, ["a"], True),
            }
        )

    def post_slots(self):
        created_at = self.sometimes(
            f"{self.time():%Y%m%d %H:%M:%S}",
            None,
            "",
            5,
            "20150801 1:00:00",
            "20150832 10:00:00",
        )
        links = self.sometimes(self.links(), URLS[0], [5, URLS[0]], [[URLS[0]]], {})
        return [created_at, links, self.sometimes(self.pick(TEXTS), 5, ["a"], False)]

    def result_slots(self):
        def fuzz_number(value):
            return self.sometimes(
                self.pick([value, self.number(str(value))]),
                None,
                2.5,
                True,
                [1],
                10**18,
            )

        delimited_values = self.pick(["b\ta\ta", "\t", "a", "", None, 5])
        minutes = fuzz_number(self.pick([0, 1439, 1440, -5, 2160]))
        event_fields = [
            fuzz_number(self.skewed(EVENT_IDS)),
            fuzz_number(3),
            self.pick(ACTORS),
            fuzz_number(1),
            fuzz_number(2),
            self.pick(URLS),
        ]
        fields = [
            *self.post_slots(),
            *event_fields,
            fuzz_number(self.pick(range(9))),
            minutes,
            delimited_values,
            delimited_values,
        ]
        return self.sometimes(fields, [*fields[:3], "q"], [*fields, 1])

    def topic(self, make_payload):
        values = [
            self.sometimes(self.as_json(make_payload()), None) for _ in range(250)
        ]
        values += self.random.sample(values, 30) + [values[0]] * 30
        self.random.shuffle(values)
        return [
            (n % 4, 2 * (n // 4) + self.pick([0, 1]), "key", value, self.time())
            for n, value in enumerate(values)
        ]
