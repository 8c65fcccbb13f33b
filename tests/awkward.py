"""Small random feeds with valid keys and required columns, and as many edge cases as possible everywhere else.

All data is synthetic, including the malformed values. Value ranges are deliberately narrow so that ties,
duplicate keys and boundary cases occur frequently.
"""

import datetime
import random

from barloom.operators.snapshots import TRACKED_FIELDS
from barloom.sources.schemas import (
    BAR_FIELDS,
    PRICES,
    RANKING_FIELDS,
    SNAPSHOT_FIELDS,
    WARRANT_FIELDS,
)

CODES = [
    "096530",
    "252670",
    "000020",
    "00002A",
    "50G001",
    "50G002",
    "50G003",
    "777777",
    "0",
    "",
]
MARKETS = ["0", "0", "10", "10", "3", "8", "30", "50", "4", "99", "08", "", "a/b=c"]
NAMES = [
    "한국G166KOSPI200콜",
    "한국FP1KOSPI200풋",
    "한국G1kospi200",
    " 가나 ",
    "가나",
    '다,"라"',
    "KOSPI200",
    "",
    None,
]
MALFORMED_VALUES = [
    *(
        None,
        "",
        "  ",
        "0",
        "00",
        "+0",
        "-0",
        "+-5",
        "-+5",
        "--7",
        "++7",
        "1,200",
        "1e3",
        "N/A",
        "１２０",
        "-",
        "1 2",
    ),
    *(
        "1.5",
        "1.",
        ".5",
        "-0.00",
        "NaN",
        "Infinity",
        "7d",
        "0" * 18 + "7",
        "0" * 17 + "7",
        "5\n6",
        'q"\r\nq',
        "\\",
    ),
]
INVALID_DATES = [
    None,
    "",
    "00000000",
    "00000101",
    "20210229",
    "20211301",
    "2021-03-10",
    "2021031",
    "00010101",
    "15821010",
]
PADDING = [
    "",
    "",
    "",
    "",
    " ",
    "\t",
    "\r\n",
    "\N{NO-BREAK SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "\N{EM SPACE}",
]
DAYS = [
    datetime.date(2020, 3, 20) + datetime.timedelta(days=4 * step) for step in range(90)
]
FIRST_OPEN = datetime.datetime(2021, 3, 10, 9)


class _RandomDataGenerator(random.Random):
    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def padded(self, value: str | None) -> str | None:
        return (
            value
            if value is None
            else self.choice(PADDING) + value + self.choice(PADDING)
        )

    def word(self, *choices: str | None) -> str | None:
        return self.padded(self.choice([None, ""] if self.chance(0.08) else choices))

    def figure(self, *choices: object, junk: float = 0.1) -> str | None:
        if self.chance(junk):
            return self.padded(self.choice(MALFORMED_VALUES))
        return self.padded(self.choice(["", "", "+", "-"]) + str(self.choice(choices)))

    def date(self, *choices: str) -> str | None:
        return self.padded(self.choice(INVALID_DATES if self.chance(0.1) else choices))

    def moment(self) -> datetime.datetime:
        minutes = self.choice([0, 5, 10, 30, 60, 65, 120, 899, 900, 930])
        return FIRST_OPEN + datetime.timedelta(
            self.randrange(2), minutes * 60, self.choice([0, 0, 0, 1, -1, 500_000])
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def numbered(self, id_column: str, rows: list[dict]) -> list[dict]:
        """Assign unique, non-contiguous IDs that may be negative and are independent of any time column."""
        ids = self.sample(range(-len(rows), 4 * len(rows)), len(rows))
        return [{id_column: row_id, **row} for row_id, row in zip(ids, rows)]


def _generate_day_bars(dice: _RandomDataGenerator) -> list[dict]:
    rows = []
    moves = [dice.randint(-3, 3) for _ in DAYS]
    for index, code in enumerate(CODES):
        close, market = 100, dice.choice(MARKETS)
        for day, move in [
            *zip((f"{day:%Y%m%d}" for day in DAYS), moves),
            ("00000000", 0),
            ("20200631", 1),
            ("x", 0),
        ]:
            close = max(
                close + (move + dice.randint(-index, index) // 2 if index != 2 else 0),
                1,
            )
            market = dice.choice(MARKETS) if dice.chance(0.03) else market
            prices = {
                name: dice.choice([0, -close]) if dice.chance(0.04) else close
                for name in PRICES
            }
            volume = dice.choice(
                [0, -5, 10_000_000, 10_000_001, 2**31]
                if dice.chance(0.05)
                else [1, 1, 9]
            )
            if dice.chance(0.9):
                instrument = {
                    "stock_code": code,
                    "stock_name": "가" * dice.choice([0, 2, 201]),
                    "market_type": market,
                }
                metrics = {
                    "volume": volume,
                    "trading_value": dice.randint(-1, 9),
                    "day_num": dice.randint(0, 3),
                }
                rows.append({**instrument, "dt": day, **prices, **metrics})
    return rows


def _generate_bar_page(dice: _RandomDataGenerator, request_id: int) -> dict:
    request_rng = random.Random(request_id)
    bar_kind = request_rng.choice(
        ["day", "day", "day", "week", "month", "min5", "min30", "summary", "year"]
    )
    times = [f"{day:%Y%m%d}" for day in DAYS[-25:]] + ["20210310", "20210311"]
    if bar_kind.startswith("min"):
        times = [
            day + time
            for day in times[:9]
            for time in ("090000", "090500", "235959", "240000", "090060")
        ]

    def generate_bar() -> dict | None:
        fields = {
            name: dice.figure(9, 50, 100, 112_800, junk=0.04) for name in BAR_FIELDS
        }
        return None if dice.chance(0.02) else {**fields, "bar_time": dice.date(*times)}

    return {
        "request_id": request_id,
        "bar_kind": bar_kind,
        "market_type": request_rng.choice(MARKETS),
        "stock_code": dice.padded(request_rng.choice(CODES)),
        "page_no": dice.choice([0, 1, 1, 1, 2, 2, 3]),
        "prev_next": dice.choice(["2", "0", "", " 2"]),
        "status_code": dice.choice([0] * 12 + [-12, 12, 10, -(2**31)]),
        "received_at": dice.moment(),
        "bars": (
            None
            if dice.chance(0.05)
            else [generate_bar() for _ in range(dice.choice([0, 1, 5, 30, 59, 80]))]
        ),
    }


def _generate_snapshot(dice: _RandomDataGenerator) -> dict:
    values_by_type = {
        "bigint": (1, 2),
        "double": ("1.5", "2", "2.50"),
        "string": ("원",),
    }
    fields = {
        name: dice.figure(*values_by_type[dtype], junk=0.02)
        for name, dtype in SNAPSHOT_FIELDS.items()
    }
    tracked = {
        name: dice.choice(["7", "7", "7", "+7", "8", None]) for name in TRACKED_FIELDS
    }
    code = dice.word(*CODES * 4, *map(str, range(40)))
    received = dice.moment() - datetime.timedelta(dice.randrange(60))
    return {
        **fields,
        **tracked,
        "stock_code": code,
        "received_at": received,
        "market_type": dice.choice(MARKETS[:5]),
    }


def _generate_warrant(dice: _RandomDataGenerator) -> dict:
    def generate_value(dtype: str) -> str | None:
        if dtype == "date":
            return dice.date("20201214", "20210310", "20210311", "20210412", "20210614")
        if dtype == "string":
            return dice.word("한국투자증", "미래대우", '기,"타"\n증권')
        return dice.figure(
            *(
                (5, 300, 10_000, 10_001)
                if dtype == "bigint"
                else ("0.5", "100", "100.00", "102.5")
            )
        )

    return {
        **{name: generate_value(dtype) for name, dtype in WARRANT_FIELDS.items()},
        "polled_at": FIRST_OPEN
        + datetime.timedelta(
            dice.choice([-400, 0, 1]), microseconds=dice.choice([0, 1])
        ),
        "stock_code": dice.word(*(f"W{number}" for number in range(45))),
        "underlying": dice.word(
            "KOSPI200", "KOSPI200", "KOSPI200", "kospi200", "가나", "EMPTY"
        ),
        "right_type": dice.word("콜", "콜", "풋", "풋", "DC", "DP", "EX", "조기종료풋"),
    }


def _generate_tick(dice: _RandomDataGenerator) -> dict:
    fids = [
        fid
        for fid in (10, 10, 11, 12, 15, 20, 27, 28, 214, 215, 999, None)
        if dice.chance(0.75)
    ]
    entries = [
        {"fid": fid, "val": dice.figure(3, 50, 97, 112_799, 112_800)} for fid in fids
    ]
    entries += [None] * dice.chance(0.1)
    event_time = dice.moment()
    delay = datetime.timedelta(
        seconds=dice.choice([0, 0, 1, 599, 600, 600.000001, 9000, -7200])
    )
    return {
        "stock_code": dice.choice(CODES + CODES[:1] * 5 + [" 096530"]),
        "real_type": dice.choice(["주식체결"] * 12 + ["장시작시간", "호가알림", ""]),
        "ts": event_time,
        "received_at": event_time + delay,
        "tick_fields": (
            dice.choice([None, []])
            if dice.chance(0.05)
            else dice.sample(entries, len(entries))
        ),
    }


def _generate_execution(dice: _RandomDataGenerator) -> dict:
    return {
        "account_id": dice.choice([-1, 1, 1, 2**40]),
        "ts": dice.moment(),
        "event_kind": dice.choice(["0"] * 12 + ["1", "4", " 0"]),
        "order_no": dice.word(*map(str, range(30))),
        "stock_code": dice.choice([*CODES, None, " 096530"]),
        "stock_name": dice.word(*NAMES),
        "side": dice.word("+매수", "+매수", "-매도", "-매도", "-매도", "매수취소"),
        "unfilled": dice.word("0", "0", "0", "0", "00", "5", "-5", "N/A"),
        "price": dice.figure(50, 97),
    }


def generate_edge_case_feeds(seed: int) -> dict[str, list[dict]]:
    dice = _RandomDataGenerator(seed)

    def generate_feed(id_column: str, count: int, row_factory) -> list[dict]:
        return dice.with_copies(
            dice.numbered(id_column, [row_factory(dice) for _ in range(count)])
        )

    def generate_themes() -> list | None:
        return (
            None
            if dice.chance(0.1)
            else dice.choices(["가", "가", "가 ", "", None], k=dice.randrange(5))
        )

    def generate_code_list() -> str | None:
        return (
            None
            if dice.chance(0.1)
            else ";".join(
                dice.choices([*CODES, " 096530", "gone"], k=dice.randrange(9))
            )
        )

    def generate_ranking(dice: _RandomDataGenerator) -> dict:
        fields = {name: dice.figure(0, 7) for name in RANKING_FIELDS}
        return {**fields, "ranking_id": dice.randint(-1, 2), "polled_at": FIRST_OPEN}

    def generate_close() -> float | None:
        invalid_prices = [None, 0.0, -1.0, float("nan"), float("inf")]
        return (
            dice.choice(invalid_prices) if dice.chance(0.15) else dice.uniform(95, 105)
        )

    series = [
        {
            "symbol": symbol,
            "series_date": day,
            "close_price": None if symbol == "EMPTY" else generate_close(),
            "volume": 3,
        }
        for symbol in ("USD/KRW", "KS11", "ks11", "KOSPI200", "EMPTY")
        for day in DAYS[2:]
    ]
    books = [
        ("status", 0),
        ("status", 12),
        ("주식체결", 10),
        ("주식체결", 20),
        ("장시작시간", 20),
    ]
    instruments = [
        {
            "stock_code": code,
            "stock_name": dice.choice(NAMES),
            "themes": generate_themes(),
        }
        for code in [*CODES[1:], "new"]
    ]
    code_lists = [
        {"market_type": dice.choice(MARKETS), "codes": generate_code_list()}
        for _ in range(50)
    ]
    return {
        "instruments": instruments,
        "code_lists": dice.numbered("list_id", code_lists),
        "code_book": [
            {"book": book, "code_no": number, "code_name": f"{book}-{number}"}
            for book, number in books
        ],
        "day_bars": dice.with_copies(_generate_day_bars(dice)),
        "bar_pages": generate_feed(
            "page_id", 300, lambda dice: _generate_bar_page(dice, dice.randrange(150))
        ),
        "snapshot_feed": generate_feed("row_id", 300, _generate_snapshot),
        "warrant_feed": generate_feed("row_id", 600, _generate_warrant),
        "warrant_rank_feed": generate_feed("row_id", 60, generate_ranking),
        "ticks": generate_feed("tick_id", 1500, _generate_tick),
        "executions": generate_feed("event_id", 800, _generate_execution),
        "series_feed": dice.with_copies(series),
    }
