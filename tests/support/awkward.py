"""Generate a small random dataset covering the edge cases that the table schemas allow.

All data is synthetic, including names and passport numbers. Values are drawn from low-cardinality
sets so that ties, duplicates, conflicts and boundary values are common.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from fraudmart import schema

DAYS = [date(2024, 3, 28) + timedelta(days=n) for n in range(5)]
CLEAN_DAY = DAYS[1]
DAY_WITHOUT_BLACKLIST = DAYS[2]
# Transactions cluster around these times, so some span midnight and a DST transition.
BUSY_HOURS = [
    datetime(2024, 3, 9, 23),
    datetime(2024, 3, 20, 12),
    datetime(2024, 3, 31, 1, 30),
]
CITIES = ["Тверь", "Тверь", "ТВЕРЬ", "Орёл", "Оре\N{COMBINING DIAERESIS}л", None]
RESULTS = ["SUCCESS"] * 5 + ["REJECT"] * 4 + ["success", "SUCCESS ", None]
PADDING = ["", "", "", " ", "\t", "\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}\n"]
FILE_NAMES = [
    "transactions_{}.txt",
    "terminals_{}.xlsx",
    "passport_blacklist_{}.xlsx",
    "x_{}.txt",
]
BAD_AMOUNTS = ["1 000,00", "1e3", "5,", ",5", "NaN", "9999999999999999,995", "１２"]
BAD_TIMES = [
    "2024-02-30 10:00:00",
    "2024-03-29 24:00:00",
    "2024-03-29T10:00:00",
    "2024-03-29",
    "",
]


class EdgeCaseDataGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def tables(self):
        dwh_tables = {
            schema.CLIENTS: [self.client(f"K{n}") for n in range(24)],
            schema.ACCOUNTS: [self.account(f"A{n}") for n in range(24)],
            schema.CARDS: [self.card(f"C{n}") for n in range(24)],
            schema.TERMINALS: [self.terminal(f"T{n}") for n in range(12)],
            schema.TRANSACTIONS: self.transactions(range(900)),
        }
        # Ensure the hot key (card C0) always joins to an account and a client.
        dwh_tables[schema.CARDS][0]["account_num"] = "A0"
        dwh_tables[schema.ACCOUNTS][0]["client"] = "K0"
        for table in (schema.CLIENTS, schema.ACCOUNTS, schema.CARDS):
            for hour, row in enumerate(dwh_tables[table][::5]):
                row["update_dt"] = datetime(2024, 3, 15, hour)
        charge = dwh_tables[schema.TRANSACTIONS][0] | {"oper_result": "SUCCESS"}
        dwh_tables[schema.TRANSACTIONS] += [
            charge | {"trans_id": f"again{n}"} for n in range(3)
        ]
        return dwh_tables | {
            schema.SRC_CLIENTS: self.source(
                dwh_tables[schema.CLIENTS], self.client, "K"
            ),
            schema.SRC_ACCOUNTS: self.source(
                dwh_tables[schema.ACCOUNTS], self.account, "A"
            ),
            schema.SRC_CARDS: self.source(dwh_tables[schema.CARDS], self.card, "C"),
            schema.FEED_TRANSACTIONS: [
                r for day in DAYS for r in self.delivered_transactions(day)
            ],
            schema.FEED_TERMINALS: [
                row
                for day in DAYS
                for row in self.terminal_list(day, dwh_tables[schema.TERMINALS])
            ],
            schema.FEED_BLACKLIST: [row for day in DAYS for row in self.blacklist(day)],
            schema.RAW_FILES: [
                {
                    "folder": folder,
                    "file_name": template.format(date_token),
                    "content": b"?" * self.pick(0, 9),
                }
                for folder in ("branch_00001", "branch_00000", "Z", "я")
                for date_token in ("31012024", "01022024", "31022024")
                for template in self.random.sample(FILE_NAMES, k=self.pick(3, 4))
            ],
        }

    def pick(self, *values):
        return self.random.choice(values)

    def rarely(self, default, *edge_cases, chance=0.06):
        return self.pick(*edge_cases) if self.random.random() < chance else default

    def key(self, prefix, cardinality):
        return self.rarely(f"{prefix}{self.random.randrange(cardinality)}", None, "")

    def day(self):
        return self.pick(*BUSY_HOURS).date() + timedelta(days=self.pick(-1, 0, 1))

    def padded(self, text):
        return text and self.pick(*PADDING) + text + self.pick(*PADDING)

    def client(self, key):
        return {
            "client_id": key,
            "last_name": self.rarely(
                self.pick("Иванов", "Ли", "😀" * 64), None, "", "Я" * 65
            ),
            "first_name": self.pick("Анна", "", None),
            "patronymic": self.pick("Ильич", None),
            "date_of_birth": self.pick(date(1980, 2, 29), None),
            "passport_num": self.key("P", 22),
            "passport_valid_to": self.pick(None, None, None, self.day()),
            "phone": self.rarely(self.key("P", 30), "+0 000 000-00-00", chance=0.2),
        }

    def account(self, key):
        valid_to = self.pick(None, None, None, self.day())
        return {"account_num": key, "valid_to": valid_to, "client": self.key("K", 27)}

    def card(self, key):
        return {"card_num": key, "account_num": self.key("A", 27)}

    def terminal(self, key):
        return {
            "terminal_id": key,
            "terminal_type": self.pick("POS", "ATM", None),
            "terminal_city": self.pick(*CITIES),
            "terminal_address": self.pick("ул. Мира, 1", None),
        }

    def transactions(self, trans_ids):
        rows = []
        while len(rows) < len(trans_ids):
            card = self.rarely(self.key("C", 26), "C0", chance=0.35)
            event_time = self.pick(*BUSY_HOURS) + timedelta(
                minutes=5 * self.random.randrange(48)
            )
            # Mostly single transactions, with occasional runs of rejections at decreasing amounts.
            num_rejects = self.pick(0, 0, 0, 0, 0, 0, 2, 3, 4, 9)
            for attempt in range(num_rejects + 1):
                event_time += timedelta(
                    seconds=self.pick(0, 1, 1, 1, 2, 400, 400, 400.000001)
                )
                rows.append(
                    {
                        "trans_date": self.rarely(event_time, None, chance=0.03),
                        "card_num": card,
                        "oper_type": self.pick("PAYMENT", "WITHDRAW", None),
                        "amt": self.rarely(
                            Decimal(5 - attempt), None, Decimal("9999999999999999.99")
                        ),
                        "oper_result": (
                            "REJECT" if attempt < num_rejects else self.pick(*RESULTS)
                        ),
                        "terminal": self.rarely(self.key("T", 14), "T0", chance=0.3),
                    }
                )
        return [
            row | {"trans_id": str(trans_id)} for row, trans_id in zip(rows, trans_ids)
        ]

    def source(self, existing_rows, row_factory, prefix):
        rows = [row for row in existing_rows for _ in range(self.pick(0, 1, 1, 2))]
        rows += [
            row_factory(self.rarely(self.key(prefix, 27), f"{prefix}1 ", "9" * 33))
            for _ in range(24)
        ]
        dates = [None, date(2024, 1, 1), DAYS[0], DAYS[1], DAYS[3]]
        return [
            row
            | {"account": row.get("account_num")}
            | {"create_dt": self.pick(*dates), "update_dt": self.pick(None, *dates)}
            for row in rows
        ]

    def delivered_transactions(self, day):
        error_rate = 0 if day == CLEAN_DAY else 0.04
        rows = []
        for row in self.transactions(
            sorted(self.random.choices(range(850, 1500), k=150))
        ):
            amount = None if row["amt"] is None else str(row["amt"])
            if amount and "." not in amount:
                amount += self.pick("", ",00", ".005", ",0049")
            timestamp_str = (
                row["trans_date"] and f"{row['trans_date']:%Y-%m-%d %H:%M:%S}"
            )
            feed_fields = {
                "file_dt": day,
                "transaction_id": self.rarely(
                    row["trans_id"], None, "", "7" * 33, chance=error_rate
                ),
                "transaction_date": self.rarely(
                    timestamp_str, f"{timestamp_str}\n", *BAD_TIMES
                ),
                "amount": self.rarely(
                    self.padded(amount), " ", *BAD_AMOUNTS, chance=error_rate
                ),
                "card_num": self.padded(row["card_num"]),
                "terminal": self.padded(row["terminal"]),
            }
            rows += [row | feed_fields] * self.rarely(1, 2)
        return rows

    def terminal_list(self, day, existing_rows):
        rows = [
            self.rarely(row, self.terminal(row["terminal_id"]), chance=0.2)
            for row in existing_rows
        ]
        rows = self.random.sample(
            [*rows, self.terminal("T12"), self.terminal("T13")], k=11
        )
        if day != CLEAN_DAY:
            rows[0] = rows[0] | {"terminal_address": "д" * 257}
            rows += [
                rows[1],
                *(self.terminal(key) for key in (self.key("T", 14), None, " ")),
            ]
        columns = schema.FEED_TERMINALS.columns
        return [
            {name: self.padded(row[name]) for name in columns} | {"file_dt": day}
            for row in rows
        ]

    def blacklist(self, day):
        error_rate = 0 if day == CLEAN_DAY else 0.15
        rows = [
            {
                "file_dt": day,
                "passport": self.rarely(
                    self.padded(f"P{number}"), None, " ", "P" * 33, chance=error_rate
                ),
                "entry_dt": self.rarely(self.day(), None, chance=error_rate),
            }
            for number in self.random.choices(
                range(8), k=0 if day == DAY_WITHOUT_BLACKLIST else 4
            )
        ]
        return rows + rows[:1]
