"""Generate synthetic test data for a small site, with a high density of edge cases.

Timestamps fall on a coarse grid with a microsecond of jitter, so ties and exact interval boundaries are common.
Values are sampled from short lists that include nulls, empty strings, case variants and non-BMP characters.
"""

import json
from datetime import date, timedelta
from pathlib import Path
from random import Random

from entrylens.sources import schemas
from tests.builders import EPOCH, entry, feed_lines, micros, payload, report_row, write

DAYS = (
    [date(2024, 4, 7)] * 5
    + [date(2024, 3, 31)] * 2
    + [date(2024, 3, 25), date(2024, 4, 2), date(2024, 4, 6)]
)
BAD_DATES = [
    "",
    "2024-04-07",
    "20240431",
    "2024040",
    "202404011",
    "20240401 ",
    "20240401\n",
    "２０２４０４０１",
    "00000101",
]
PAUSES = [0, 0, 0, 10, 10, 10, 20, 50, 60, 60, 600, 1790, 1800]
DELAYS = [-5, 0, 3600, 3600.000001, 64_800, 200_000]
URLS = [
    None,
    "",
    "?x",
    "/A",
    "/a/",
    "/b/c",
    "/b/d?x=1",
    "/b/d#e?utm_source=no",
    "/é",
    "/é",
    "/￮",
    "/😀",
]
URLS += [
    "/a?utm_source=&utm_medium=m?n&utm_source=z",
    "/a?xutm_source=1&utm_source=a=b\nc#utm_medium=f",
    "/a?",
]
PAGE_TYPES = [
    None,
    "",
    "liste",
    "Tunnel",
    "tunnel_panier",
    "avant_tunnel",
    "configurateur_offre",
]
PAGE_TYPES += ["configurateur_tunnel"]
DEVICES = [{"category": "desktop"}, {"category": "tablet"}, {}, None]
CODES = [None, "", "C0", "c1", "c2", "c3", "￮", "😀"]
EVENTS = ["page_view"] * 8 + [
    "debug",
    "debug",
    "purchase",
    "scroll",
    "add_to_cart",
    "session_start",
]


class EdgeCaseSite:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)

    def write_to(self, output_dir: Path) -> str:
        hits = [row for i in range(900) for row in self.session(i)]
        self.random.shuffle(hits)
        exported, late = hits[600:], hits[:600]
        exported += [self.redelivered(row) for row in exported[:150]] + exported[
            :1
        ] * 30
        write(output_dir / "web_hits.parquet", exported)
        write(
            output_dir / "hit_feed.parquet",
            self.feed(late + late[:40] + exported[:80]),
            schemas.FEED_LINE_SCHEMA,
        )
        write(
            output_dir / "funnel_report.parquet", self.report(), schemas.REPORT_SCHEMA
        )
        write(
            output_dir / "tracking_codes.parquet",
            self.register(),
            schemas.TRACKING_CODE_SCHEMA,
        )
        write(
            output_dir / "funnel_settings.parquet",
            self.profiles(),
            schemas.FUNNEL_PROFILE_SCHEMA,
        )
        visitors_to_erase = [
            None,
            "",
            "x",
            "v1",
            "v1",
            " v2",
            "nobody",
            *(f"v{i}" for i in range(100, 130)),
        ]
        requests = [
            {"request_id": i, "user_pseudo_id": visitor}
            for i, visitor in enumerate(visitors_to_erase)
        ]
        write(
            output_dir / "erasure_requests.parquet",
            requests,
            schemas.ERASURE_REQUEST_SCHEMA,
        )
        return str(output_dir)

    def mostly(self, default, alternatives, probability: float = 0.12):
        return (
            self.random.choice(alternatives)
            if self.random.random() < probability
            else default
        )

    def session(self, index: int) -> list[dict]:
        choice = self.random.choice
        visitor = self.mostly(
            f"v{self.random.randrange(250)}",
            ["relay", "relay", "000001", "", "x", "x-"],
            0.2,
        )
        session_id = {"relay": index % 2, "x": -1, "x-": 1}.get(visitor, index)
        is_bot = index % 150 == 0
        event_names = ["session_start", "debug"][self.mostly(0, [1, 2]) :]
        event_names += (
            ["page_view"] * 70
            if is_bot
            else [choice(EVENTS) for _ in range(self.random.randrange(12))]
        )
        day = choice(DAYS)
        seconds = choice([0, 0, 600, 1800, 3600, 50_340])
        user_id = self.mostly(None, [f"v{index // 3}", f"v{index // 5}", ""], 0.3)
        rows = []
        for position, name in enumerate(event_names):
            time = micros(seconds, day) + self.mostly(0, [-1, 1])
            rows.append(
                self.hit(
                    name,
                    time,
                    visitor,
                    session_id,
                    user_id,
                    0.1 if position < 2 else 0.7,
                )
            )
            seconds += choice(
                [0, 3, 3, 6] if is_bot else PAUSES[3 if position < 2 else 0 :]
            )
        return rows

    def hit(
        self,
        name: str,
        time: int,
        visitor: str,
        session_id: int,
        user_id: str | None,
        variant_rate: float,
    ) -> dict:
        params = {
            "ga_session_id": self.mostly(session_id, [None, str(session_id)], 0.06),
            "page_location": self.mostly("/a", URLS, variant_rate),
            "type_page": self.mostly("accueil", PAGE_TYPES, variant_rate),
            "univers_affichage": self.mostly(
                "internet", ["mobile", "mobile", "tv", "Internet", None]
            ),
            "sous_univers": self.mostly(
                "fibre", ["terminal", "terminal", "adsl", " fibre", None]
            ),
            "demande_intention": self.mostly(
                None, ["nr", "nr", "NR", "", "achat"], 0.08
            ),
            "is_id_tracking": self.mostly("true", ["false", "True", None]),
            "id_tracking": self.mostly("c0", CODES, variant_rate),
        }
        event_datetime = EPOCH + timedelta(microseconds=time)
        transaction_id = self.mostly(
            f"T{self.random.randrange(200)}", [None, "", "(not set)"], 0.25
        )
        ecommerce = {
            "transaction_id": transaction_id,
            "purchase_revenue": self.random.choice([None, 0.1, 19.99, 250.0]),
        }
        return {
            "user_pseudo_id": self.mostly(visitor, [None], 0.02),
            "event_timestamp": time,
            "event_date": self.mostly(
                event_datetime.strftime("%Y%m%d"), BAD_DATES, 0.02
            ),
            "event_name": name,
            "event_params": self.bag(params, ["zz", "", None, 7]),
            "user_properties": self.bag(
                {"user_logged": self.mostly("non", ["oui", "Oui", None])}, ["oui", 1.5]
            ),
            "ecommerce": (
                ecommerce if name == "purchase" else self.mostly(None, [ecommerce, {}])
            ),
            "user_id": user_id,
            "device": self.mostly({"category": "mobile"}, DEVICES, 0.6),
            "received_at": event_datetime
            + timedelta(seconds=self.mostly(2, DELAYS, 0.2)),
        }

    def bag(self, params: dict, duplicate_key_values: list) -> list | None:
        included_params = {
            key: value
            for key, value in params.items()
            if value is not None or self.random.random() < 0.3
        }
        entries = [entry(key, value) for key, value in included_params.items()]
        duplicate_entry = entry(
            self.random.choice(list(params)), self.random.choice(duplicate_key_values)
        )
        float_entry = {"key": "f", "value": {"float_value": 0.5}}
        entries += self.mostly(
            [], [[duplicate_entry], [None], [entry(None, "x")], [float_entry]]
        )
        self.random.shuffle(entries)
        return self.mostly(entries, [None, []], 0.02)

    def redelivered(self, row: dict) -> dict:
        delayed = {"received_at": row["received_at"] + timedelta(days=9)}
        reordered = {"event_params": (row["event_params"] or [])[::-1]}
        return row | self.random.choice(
            [
                {},
                delayed,
                delayed | {"user_id": "late"},
                reordered,
                {"event_params": None},
            ]
        )

    def feed(self, hits: list[dict]) -> list[dict]:
        """Serialise hits as feed lines, deliberately corrupting some of them."""
        faults = [
            {"event_timestamp": "-1"},
            {"event_timestamp": 1.5},
            {"event_name": ""},
            {"event_name": 3},
        ]
        faults += [
            {"event_params": "[]"},
            {"user_properties": {}},
            {"event_date": 20240407},
            {"unknown": [1]},
        ]
        lines = []
        for row in hits:
            line = payload(
                row
                | self.mostly(
                    {},
                    [{"event_timestamp": str(row["event_timestamp"])}] * 20 + faults,
                    0.5,
                )
            )
            unescaped = json.dumps(json.loads(line), ensure_ascii=False)
            lines.append(
                self.mostly(
                    line,
                    [
                        unescaped,
                        f" {line}\n",
                        None,
                        "",
                        line[:-1],
                        line + line,
                        f"[{line}]",
                    ],
                )
            )
        return feed_lines(lines)

    def report(self) -> list[dict]:
        rows = []
        for offset in range(58):
            for page in ("/a", "/A", "") * self.mostly(1, [0, 2], 0.2):
                for is_tracked in (True, False):
                    row = report_row(
                        date(2024, 1, 29) + timedelta(offset),
                        is_tracked,
                        entry_page=page,
                    )
                    row["total_sessions"] = self.mostly(
                        200 + self.random.randrange(3), [0, 900], 0.05
                    )
                    row["converted_sessions"] = min(
                        self.mostly(20, [0, 60]), row["total_sessions"]
                    )
                    row["average_pages_per_session"] = self.random.choice(
                        [None, 2.5, 4.0]
                    )
                    rows += [row] * self.mostly(1, [0, 2])
        return rows

    def register(self) -> list[dict]:
        days = [None, date(2024, 1, 1), date(2024, 3, 31), date(2024, 4, 7)]
        channels = [None, "email", "sms", "social"]
        choice = self.random.choice
        return [
            {
                "id_tracking": choice([*CODES[:-1], "c0"]),
                "valid_from": choice(days),
                "channel": choice(channels),
            }
            for _ in range(40)
        ]

    @staticmethod
    def profiles() -> list[dict]:
        rows = [
            (
                "usual",
                ["internet", "mobile"],
                ["fibre", "terminal"],
                ["tunnel"],
                "purchase",
                True,
                "id_tracking",
                10,
            ),
            (
                "nulls",
                [None, "tv", "tv"],
                ["fibre", None],
                [None, "r_o"],
                "purchase",
                False,
                "absent",
                1,
            ),
            (
                "any type",
                ["internet"],
                ["fibre", "adsl"],
                ["", "%"],
                "add_to_cart",
                True,
                "demande_intention",
                0,
            ),
            ("nothing", [], ["fibre"], [], "purchase", True, "type_page", 1),
        ]
        return [dict(zip(schemas.FUNNEL_PROFILE_SCHEMA.names, row)) for row in rows]
