"""Small edge-case tables with nulls, duplicates, hot keys, ties, extreme ids and boundary timestamps.

All data is synthetic, including the addresses, the names and the deliberately malformed lines.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from datetime import datetime, timedelta, timezone
from pathlib import Path

from footfall.sources.tables import SCHEMAS
from tests.support import T0, write_table

# The first value in each list is the hot key. Users 1386072 and 3000800 hash to the same visitor bitmap bit.
USERS = [7, 0, -5, -8, 1386072, 3000800, 2**63 - 1, -(2**63), *range(100, 118)]
ITEMS = [1, -2, 2**63 - 1, *range(10, 50)]
CATEGORIES = [1, 2, 3, 4, 5, 6, 7, 8, 99]
BEHAVIORS = ["pv"] * 6 + ["cart", "fav", "buy", "buy", "PV", "pv ", ""]
URLS = [
    "/",
    "/a",
    "/A",
    "/a?x=1",
    "/a#top",
    "/b",
    "/é",
    "/😀",
    "/\uffee",
    "/s.CSS",
    "/s.js?v=2",
    "/x.jsx",
    "?q",
]

BAD_BEHAVIOR_LINES = [
    "",
    "user,item,category,behavior,time",
    "1,2,3",
    "1;2;3;pv;5",
    f"7.0,2,3,pv,{T0}",
    f"9223372036854775808,2,3,pv,{T0}",
    f"1,2,2147483648,pv,{T0}",
    f"\u00a01,2,3,pv,{T0}",
    f"1\x7f,2,3,pv,{T0}",
    "1,2,3,pv,-1",
    "1,2,3,pv,9223372036854775807",
    "1,2,3,pv, ",
]
BAD_ACCESS_LINES = [
    "",
    "# log rotated",
    "192.0.2.1 - - 30/02/2024:00:00:00 +0000 GET /",
    "192.0.2.1 - - 01/03/2024:24:00:00 +0000 GET /",
    "192.0.2.1 - - 01/03/2024:00:00:60 +0000 GET /",
    "192.0.2.1 - - 31/12/1969:23:59:59 +0000 GET /",
    "192.0.2.1 - - 1/03/2024:00:00:00 +0000 GET /",
    "192.0.2.1 - - 01/03/2024:00:00:00 +0000 GET   ",
    " 192.0.2.1 - - 01/03/2024:00:00:00 +0000 GET /",
]
BAD_MEMBER_LINES = [
    "",
    "id,name,age",
    "7,Ann",
    " 7,Ann,30",
    "7,Ann,30 ",
    "7,Ann,3.5",
    "7,Ann,2147483648",
]
FEED_LINES = [
    "sale",
    "",
    "   ",
    " a  b  ",
    "a\tb",
    "A a a",
    '"quoted", \\N',
    "é e\u0301 😀",
    "a\u3000b",
    "w " * 900,
]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> None:
    generator = _RowGenerator(seed)
    for name in SCHEMAS:
        rows = getattr(generator, name)()
        generator.shuffle(rows)
        write_table(data_dir / f"{name}.parquet", name, rows)


class _RowGenerator(random.Random):
    def skewed(self, values: list):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def with_nulls(self, *values) -> tuple:
        return tuple(None if self.random() < 0.03 else value for value in values)

    def moment(self, *intervals: int) -> int:
        """Return an epoch timestamp within one second of an interval boundary, on a day near 1970-01-01."""
        day = self.choice([0, 0, 0, 1, 6, 7, -1])
        return (
            day * 86400
            + sum(self.randint(0, 2) * interval for interval in intervals)
            + self.choice([-1, 0, 0, 1])
        )

    def collected(self, num_rows: int, make_row: Callable[[int], tuple]) -> list[tuple]:
        """Generate rows with an increasing, non-contiguous ``seq``. About 10% duplicate the previous row's payload."""
        rows, seq = [], -20
        for index in range(num_rows):
            seq += self.choice([1, 1, 5, 10**9])
            rows.append(
                (
                    seq,
                    *(
                        rows[-1][1:]
                        if rows and self.random() < 0.1
                        else make_row(index)
                    ),
                )
            )
        return rows

    def behavior_line(self, ts_s: int) -> str:
        if self.random() < 0.15:
            return self.choice(BAD_BEHAVIOR_LINES)
        template = self.choice(
            ["{},{},{},{},{}"] * 4
            + [" {} ,\t{},+{}, {} ,00{} ", "{},{},{},{},{},extra,"]
        )
        return template.format(
            self.skewed(USERS), self.skewed(ITEMS), 3, self.choice(BEHAVIORS), ts_s
        )

    def behavior_events(self) -> list[tuple]:
        def make_row(_: int) -> tuple:
            ids = self.skewed(USERS), self.skewed(ITEMS), self.skewed(CATEGORIES)
            return self.with_nulls(*ids, self.choice(BEHAVIORS), self.moment(300, 1800))

        return self.collected(900, make_row)

    def behavior_lines(self) -> list[tuple]:
        return self.collected(
            400,
            lambda i: (
                f"part-{i // 150}.csv",
                self.behavior_line(self.moment(300, 1800)),
            ),
        )

    def behavior_topic(self) -> list[tuple]:
        rows, ts_s = [], 0
        for offset in range(400):
            value = self.behavior_line(ts_s).encode()
            value = self.choice(
                [value] * 20
                + [None, b"\xff" + value, value.replace(b"pv", b"p\xe2\x82")]
            )
            topic = self.choice(["behavior"] * 9 + ["behavior_staging"])
            for partition in range(self.choice([1] * 9 + [2])):
                rows.append(
                    (
                        topic,
                        partition,
                        offset,
                        _offset_to_datetime(offset * 7.5),
                        self.choice([None, b"k"]),
                        value,
                    )
                )
            ts_s += self.choice([0] * 6 + [1, 299, 300, 1800, 1801])
        return rows

    def access_lines(self) -> list[tuple]:
        def make_row(index: int) -> tuple:
            if self.random() < 0.1:
                return (self.choice(BAD_ACCESS_LINES),)
            seconds = (
                index * 2
                + index // 100 * 1790
                - self.choice([0] * 8 + [1, 2, 30, 61, 62, 66, 300, 700])
            )
            timestamp = _offset_to_datetime(seconds).strftime("%d/%m/%Y:%H:%M:%S")
            template = self.choice(
                ["{} - - {} +0000 {} {}"] * 4 + ["{}\t u7 - \t{} +0800 {} {}\t extra  "]
            )
            ip_address = f"192.0.2.{self.skewed(list(range(8)))}"
            return (
                template.format(
                    ip_address,
                    timestamp,
                    self.choice(["GET", "GET", "POST", "get"]),
                    self.skewed(URLS),
                ),
            )

        return self.collected(400, make_row)

    def text_feed(self) -> list[tuple]:
        return self.collected(
            120,
            lambda i: (_offset_to_datetime(i // 2 * 2.5 - 60), self.skewed(FEED_LINES)),
        )

    def member_lines(self) -> list[tuple]:
        def make_row(_: int) -> tuple:
            name = self.choice(["Ann", "", " Bo ", '"Cy"', "李😀", "x" * 40_000])
            line = f"{self.skewed(USERS)},{name},{self.choice(['30', '+4', '-1', '007,extra'])}"
            return (self.choice(BAD_MEMBER_LINES) if self.random() < 0.2 else line,)

        return self.collected(80, make_row)

    def member_cities(self) -> list[tuple]:
        cities = ["Oslo", "OSLO", " oslo ", "", " ", "Århus", "Bern\t"]
        return [
            self.with_nulls(self.skewed(USERS[:16]), self.skewed(cities))
            for _ in range(60)
        ]

    def categories(self) -> list[tuple]:
        chain = [
            (1, 2, "a, b"),
            (2, 3, '"q" '),
            (3, 4, None),
            (4, 10, "é"),
            (10, 11, ""),
            (11, None, "root"),
        ]
        cycles = [
            (5, 6, "loop"),
            (6, 7, "loop"),
            (7, 5, "loop"),
            (8, 7, "below a loop"),
            (12, 12, "own parent"),
        ]
        return [*chain, *cycles, (13, 99, "unknown parent")]

    def item_feedback(self) -> list[tuple]:
        def make_row(_: int) -> tuple:
            ids = self.skewed(USERS), self.skewed(ITEMS[:8]), self.skewed(CATEGORIES)
            tags = self.choices(
                ["a", "A", " a ", "b", "c", "d", "É", "é", "😀", "", " ", None],
                k=self.randint(0, 4),
            )
            feedback_type = self.choice(["rate", "rate", "tag", "like", "RATE"])
            return self.with_nulls(
                *ids, feedback_type, self.randint(0, 6), tags, self.moment()
            )

        return self.collected(500, make_row)

    def login_events(self) -> list[tuple]:
        def make_row(index: int) -> tuple:
            user_id = self.skewed(USERS)
            outcome = self.choice(["fail"] * 8 + ["success"] * 3 + ["FAIL", "timeout"])
            device_id = (
                f"d{user_id % 100}"
                if self.random() < 0.85
                else f"d{(user_id + 1) % 100}"
            )
            ts_s = T0 + index // 5 * 10 - self.choice([0] * 9 + [1, 11, 300])
            return self.with_nulls(
                user_id,
                f"192.0.2.{self.skewed([1, 2, 3, 4])}",
                device_id,
                outcome,
                ts_s,
            )

        return self.collected(500, make_row)

    def order_events(self) -> list[tuple]:
        def make_row(index: int) -> tuple:
            order_id = self.skewed([0, *range(index // 4, index // 4 + 12)])
            event_type = self.choice(["create"] * 4 + ["pay", "pay", "cancel", "PAY"])
            ts_s = T0 + index // 40 * 900 + self.choice([-900, -1, 0, 0, 0, 1])
            details = (
                self.skewed(USERS[:5]),
                self.skewed(ITEMS[:3]),
                self.choice([500, 500, 499]),
                ts_s,
            )
            return (
                order_id,
                event_type,
                *self.with_nulls(*details),
                self.choice([None, True, False]),
            )

        rows = self.collected(400, make_row)
        return rows + self.sample(rows, 40)

    def promo_events(self) -> list[tuple]:
        def make_row(_: int) -> tuple:
            behavior = self.choice(
                ["click"] * 7
                + ["show"] * 3
                + ["download", "install", "uninstall", "CLICK"]
            )
            placement = self.skewed([1, 1, 2]), self.choice(["/", "/A", "/a"])
            channel = self.choice(["mail", "Mail "])
            return self.with_nulls(
                self.skewed(USERS), channel, behavior, *placement, self.moment(600)
            )

        return self.collected(700, make_row)


def _offset_to_datetime(seconds: float) -> datetime:
    return datetime.fromtimestamp(T0, timezone.utc) + timedelta(seconds=seconds)
