"""Generate small raw tables with far more data quality issues than real data. All people, numbers and errors are synthetic.

Values are drawn from small pools so that ties, conflicts and key collisions are common.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from musterbook.schemas import FEEDS
from tests.support import to_csv_line

HOT_KEY = "HQR20GEN00000000"
KEYS = [f"TST2{n % 4}AAA{n * 37:08d}" for n in range(44)] + [
    HOT_KEY,
    "",
    "UNKNOWN",
    "tst20aaa00000000",
    "TST" + "9" * 25,
    "É😀7",
]
INVALID_DATES = [
    "2023-02-30",
    "31/04/2024",
    "0000-01-01",
    "5/3/2024",
    " 2024-03-05",
    "2024-03-05\r",
    "N/A",
    "٢٠٢٤-٠٣-٠٥",
]
BOUNDARY_DATES = [
    "1900-01-01",
    "2099-12-31",
    "2019-12-31",
    "2020-01-01",
    "2024-02-29",
    "31/12/2024",
    "2026-12-31",
]
NAMES = [
    "Asha Rao",
    "Ásha Rao",
    "Asha Roa",
    "Aasha Raoo",
    "Asha  Rao",
    'Ben "B" Oak, Jr',
    "Ben Oak",
]
NAMES += ["ASHA\N{NO-BREAK SPACE}RAO", "आशा राव", "आशा रा", "😀a", "Z" * 101]
PLACES = ["Northfield"] * 12 + [
    "Northfeild",
    "Nörthfield",
    "Northfields",
    "Southfield",
    "Nor",
    "L" * 51,
]


class _DirtyDataGenerator:
    """Seeded generator of raw records with missing, inconsistent and malformed values."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *values: object) -> object:
        return self.random.choice(values)

    def text(self, *values: str, dirt: float = 0.25) -> str | None:
        value = self.random.choice(values)
        if self.random.random() >= dirt:
            return value
        return self.pick(
            None,
            None,
            "",
            f" {value}",
            f"{value}  ",
            value.lower(),
            value.upper(),
            f"{value}\t",
        )

    def key(self, hot_share: float = 0.0) -> str | None:
        return (
            HOT_KEY if self.random.random() < hot_share else self.text(*KEYS, dirt=0.08)
        )

    def row_id(self, prefix: str, pool_size: int) -> str | None:
        return self.text(f"{prefix}{self.random.randrange(pool_size)}", dirt=0.08)

    def day(self, start_date: date, num_steps: int, step_days: int) -> str | None:
        if self.random.random() < 0.12:
            return self.pick(None, *INVALID_DATES, *BOUNDARY_DATES)
        day = start_date + timedelta(days=step_days * self.random.randrange(num_steps))
        return day.strftime(self.pick("%Y-%m-%d", "%d/%m/%Y"))

    def moment(self) -> datetime:
        return datetime(2023, 1, 7) + timedelta(
            days=45 * self.random.randrange(14), hours=self.pick(0, 0, 9, 23)
        )

    def phone(self) -> str | None:
        number = f"10{self.random.randrange(90):08d}"
        return self.text(
            number, f"+91 {number[:5]}-{number[5:]}", "0000000000", "0000000000", "123"
        )

    def registration(self) -> tuple:
        return (
            self.key(),
            self.text(*NAMES),
            self.text("Male", "Female", "F", "Prefers not to say"),
            self.day(date(2004, 12, 31), 3, 1),
            self.text(f"0000 0000 {self.random.randrange(150):04d}", "XXXX XXXX 0001"),
            self.text(f"Cadet{self.random.randrange(150)}@mail.example", "none"),
            self.phone(),
            self.phone(),
            self.text(*PLACES),
            self.text(*PLACES),
            self.text("000001", "000002"),
            self.text(*NAMES),
            self.text(*NAMES),
            self.text(
                "DTU",
                "D.T.U.",
                "Delhi Technological Uni",
                *["Hill College"] * 9,
                "Hill Colege",
            ),
            self.text("B.Sc, Physics", "B.A."),
            self.text("2023/1", "\\N", "NULL"),
        )

    def ncc_unit(self, hot_share: float = 0.02) -> tuple:
        return (
            self.key(hot_share),
            self.text("1 Wing", "1 Wing", "2 Battalion", dirt=0.15),
            self.text("Lake Group", "Hill Group"),
            self.text("North", "North", "South"),
            self.text("Alpha", "Alpha Sq", "bravo-2", "Charlie", "DELTA COY", "HQ"),
            self.pick(1, 2, 3, None),
            self.day(date(2021, 7, 1), 9, 90),
            self.text(
                "Active",
                "Enrolled",
                "Completed",
                "Passed Out",
                "Inactive",
                "Withdrawn",
                "?",
            ),
        )

    def attendance(self) -> tuple:
        return (
            self.row_id("ATT", 2500),
            self.key(hot_share=1 / 3),
            self.day(date(2023, 1, 7), 28, 45),
            self.text(
                "Present",
                "Present",
                "P",
                "Présent",
                "Absent",
                "absent",
                "A",
                "Leave",
                "?",
            ),
            self.text("Yes", "y", "No", "No", "N", "maybe"),
            self.text("Yes", "Y", "No", "No", "n", "1"),
        )

    def rank_details(self) -> tuple:
        ranks = (
            "SUO",
            "J U O",
            "CQMS",
            "CSM",
            "Sergeant",
            "SGT",
            "CPL",
            "L/Cpl",
            "LCPL",
            "Cadet",
            "CDT",
            "Major",
        )
        return (
            self.row_id("RNK", 500),
            self.key(1 / 3),
            self.text(*ranks),
            self.day(date(2021, 1, 31), 30, 61),
        )

    def camp_details(self) -> tuple:
        return (
            self.row_id("CMP", 200),
            self.key(1 / 3),
            self.text(
                "CATC",
                "CAT Camp",
                "NIC",
                "TSC",
                "Army Att.",
                "ALC",
                "Republic Day Camp",
                "EBSB",
                "T" * 51,
            ),
            self.text(
                *["Kerala"] * 9, "Kerla", "Dehli", "Asam", "Himachal Prdesh", "Goa"
            ),
            self.pick(2023, 2024, 2025, 2027, 24, 0, None),
        )

    def certificate_results(self) -> tuple:
        row_id = self.row_id("CRT", 700)
        return (
            row_id and row_id + self.pick("", "", "", "-R"),
            self.key(0.05),
            self.text("A", "B", "B", "B Cert", "C", "C Cert", "B-Cert"),
            self.text("A", "B", "C", "D", "F", "AB"),
            self.pick(2020, 2022, 2023, 2024, 2025, 2026, 2027, 0, None),
        )

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.choices(rows, k=len(rows) // 10)
        self.random.shuffle(rows)
        return rows

    def line(self, feed_name: str) -> str:
        row = getattr(self, feed_name)()
        line = to_csv_line(row)
        truncated = to_csv_line(row[:-1])
        last_fields = (
            "+7",
            " 007 ",
            "-0",
            "2147483648",
            "1.0",
            "x",
            "",
            " ",
            '"12"',
            '"NULL"',
            "1\t",
        )
        malformed = [
            "",
            " ",
            truncated,
            f"{line},",
            f'"{line}',
            f'{line}"',
            f'a"b{line}',
            f'"a"b{line}',
            f"{line}\r",
        ]
        text = self.pick(
            line, line, f"{truncated},{self.pick(*last_fields)}", self.pick(*malformed)
        )
        return text + self.pick("\r", "\r", "")

    def feed_lines(self) -> list[tuple]:
        lines = [
            ("payroll", "payroll.csv", line_no, text)
            for line_no, text in enumerate(["a,b\r", "1,2\r", "\r"], 1)
        ]
        for feed in FEEDS:
            header = ",".join(feed.columns)
            for file_no, (first_line, size) in enumerate(
                [(f"\ufeff{header.upper()}\r", 50), ("x", 20), (header, 0)]
            ):
                texts = [first_line, *(self.line(feed.name) for _ in range(size))]
                lines += [
                    (feed.name, f"file{file_no}.csv", line_no, text)
                    for line_no, text in enumerate(texts, 1)
                ]
        return [(line_id, *line) for line_id, line in enumerate(lines)]


def generate_raw_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all nine raw tables, keyed by table name."""
    generator = _DirtyDataGenerator(seed)
    row_counts = dict(zip(FEEDS, (110, 110, 2200, 330, 160, 500)))
    feeds = {
        feed.name: [getattr(generator, feed.name)() for _ in range(count)]
        for feed, count in row_counts.items()
    }
    feeds["attendance_updates"] = [
        (*generator.attendance(), generator.moment()) for _ in range(400)
    ]
    feeds["unit_updates"] = [
        (i, generator.moment(), *generator.ncc_unit(hot_share=1 / 3))
        for i in range(120)
    ]
    # Resend some updates with the same payload but a new ID and a later timestamp.
    resent = feeds["unit_updates"][:40]
    feeds["unit_updates"] += [
        (update_id + 1000, ts + timedelta(minutes=5), *rest)
        for update_id, ts, *rest in resent
    ]
    return {name: generator.with_repeats(rows) for name, rows in feeds.items()} | {
        "feed_lines": generator.feed_lines()
    }
