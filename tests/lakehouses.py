"""Generators for small test lakehouses.

All data is synthetic, including email addresses and phone numbers. The edge-case lakehouse satisfies
only the datasets' contracts: which columns are non-null and which rows are duplicates. Its values
are drawn from small pools of edge cases, so ties and collisions are frequent.
"""

import random
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowtide.sources import inputs
from rowtide.sources.inputs import Dataset

DATASETS = [value for value in vars(inputs).values() if isinstance(value, Dataset)]

IDS = [-(2**62), -7, -1, *range(90), 2**31, 2**53 + 1, 2**62]
COMMITS = [
    1,
    2,
    50,
    51,
    60,
    61,
    80,
    81,
    100,
    101,
    120,
    121,
    150,
    151,
    160,
    161,
    180,
    181,
    200,
    250,
]
POSITIONS = [
    *range(6),
    62,
    63,
    64,
    65,
    65534,
    65535,
    65536,
    65537,
    2**20 - 1,
    2**20,
    2**33,
]
ORDER_IDS = [None, 0, 0, -3, *range(1, 40), 4999, 5000, 5999, 6000, 2**62]
DATES = [
    None,
    date(1, 1, 1),
    date(1582, 10, 10),
    date(1970, 1, 1),
    date(9999, 1, 31),
] + [
    date.fromisoformat(day)
    for day in "2024-06-30 2024-07-01 2024-12-31 2025-01-01 2025-03-01 2025-03-31 2025-04-01".split()
]
PRODUCTS = [
    None,
    "",
    " ",
    "Lamp",
    "lamp",
    "Lamp ",
    "café",
    "café",
    "a'b\"c\t\n",
    "x" * 3000,
]
AMOUNTS = [None] + [
    Decimal(text)
    for text in (
        "0.00 0.05 -0.05 -1.00 10.15 -10.15 100.00 100.01 500.00 500.01 "
        "90909090.90 90909090.91 99999999.99 -99999999.99"
    ).split()
]
REGIONS = [
    None,
    "",
    "US",
    "US",
    "EU",
    "EU",
    "JP",
    "JP",
    "us",
    "EU ",
    "REVIEW",
    "\U0001f30d",
    "Ｕ",
]
DATE_TEXTS = [
    "2024-02-29",
    "2025-02-29",
    "2026-2-3",
    " 2026-02-03",
    "2026-02-03\n",
    "0000-01-01",
    "",
]
AMOUNT_TEXTS = [
    "-0",
    "007.5",
    "99999999.99",
    "123456789",
    "1.234",
    "1e3",
    "19.90\n",
    "４２",
    "+7",
    "",
]
NAMES = [
    "amount",
    "Amount",
    "region",
    "market",
    "delivery_note",
    "record_id",
    "a.b `c`",
    "",
    "_x",
]
TEXTS = [
    None,
    "",
    "EU",
    "EU",
    "US",
    "12.50",
    "ann@mail.invalid",
    "555-010-0199",
    "at 192.0.2.1",
    "a@b",
]
START = datetime(2026, 2, 3, 11, 40, tzinfo=UTC)


def write(dataset: Dataset, rows: Sequence[Sequence], path: str | Path) -> str:
    schema = to_arrow_schema(StructType.fromDDL(dataset.schema))
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(path)


def write_lakehouse(directory: Path, tables: dict[Dataset, list]) -> str:
    """Write each dataset as a directory of three Parquet files. Datasets missing from ``tables`` are empty."""
    for dataset in DATASETS:
        rows = tables.get(dataset, [])
        for part in range(3):
            write(
                dataset,
                rows[part::3],
                f"{dataset.path(str(directory))}/part-{part}.parquet",
            )
    return str(directory)


class EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.orders = [self.order() for _ in range(60)]

    def order(self) -> tuple:
        pools = (
            ORDER_IDS,
            [None, -1, 0, 1, 2, 3, 4],
            DATES,
            PRODUCTS,
            AMOUNTS,
            REGIONS,
        )
        return tuple(map(self.pick, pools))

    def values(self) -> tuple:
        """Return an order from the shared pool, sometimes with one field regenerated."""
        values = list(self.pick(self.orders))
        if self.random.random() < 0.3:
            index = self.random.randrange(len(values))
            values[index] = self.order()[index]
        return tuple(values)

    def instant(self) -> datetime:
        micros = self.pick([0, 0, 1, -1, 999_999])
        return START + timedelta(
            minutes=20 * self.pick([0, 1, 1, 2, 3, 37, -36]), microseconds=micros
        )

    def with_copies(self, rows: list) -> list:
        rows = (
            rows
            + self.random.sample(rows, len(rows) // 5)
            + rows[:1] * (len(rows) // 3)
        )
        self.random.shuffle(rows)
        return rows

    def changes(self, base: dict[int, tuple]) -> list:
        rows = []
        for row_id in self.random.sample(IDS, 80):
            current = base.get(row_id)
            for commit in sorted(
                self.random.sample(COMMITS, self.pick([1, 1, 2, 3, 8]))
            ):
                old = (
                    current if current and self.random.random() < 0.8 else self.values()
                )
                new = self.pick([old, self.values(), self.values()])
                actions = self.pick(
                    [("DELETE",), ("INSERT",), *[("DELETE", "INSERT")] * 2]
                )
                for action in actions:
                    rows.append(
                        (
                            row_id,
                            commit,
                            action,
                            self.instant(),
                            *(new if action == "INSERT" else old),
                        )
                    )
                current = new if "INSERT" in actions else None
        for duplicate_row_id, action in (
            (500, "DELETE"),
            (501, "DELETE"),
            (502, "INSERT"),
        ):
            rows.append((duplicate_row_id, 60, action, self.instant(), *self.orders[0]))
        return self.with_copies(rows)

    def arrivals(self) -> list:
        rows = []
        for arrival_id in IDS:
            order_id, customer, order_date, product, amount, region = self.values()
            date_text = self.pick(
                [order_date and order_date.isoformat()] * 20 + DATE_TEXTS
            )
            amount_text = self.pick(
                [None if amount is None else str(amount)] * 25 + AMOUNT_TEXTS
            )
            order_id = self.pick([order_id, order_id, self.random.randrange(-20, 200)])
            values = (order_id, customer, date_text, product, amount_text, region)
            rows.append((arrival_id, self.instant(), *values))
        return self.with_copies(rows)

    def stored(self) -> tuple[list, list]:
        positions = [
            (file_id, pos)
            for file_id in (-5, 0, 1, 2, 3, 4, 5, 6, 2**40)
            for pos in POSITIONS
        ]
        rows = [
            (
                *position,
                self.pick([None] * 15 + IDS),
                self.pick([0, *COMMITS]),
                *self.values(),
            )
            for position in self.random.sample(positions, 135)
        ]
        deleted_positions = [
            position
            for position in positions
            if position[0] != 1 and self.random.random() < 0.45
        ]
        delete_marks = [
            (*position, self.pick(COMMITS))
            for position in deleted_positions + deleted_positions[::4]
        ]
        delete_marks += [(2, pos, 60) for pos in POSITIONS] + [
            (2**40 + 1, pos, 300) for pos in (0, 1)
        ]
        return rows, self.with_copies(delete_marks)

    def catalog(self) -> tuple[list, list, list]:
        names = [None, "É", "é", "A$1", "A\n", *NAMES]
        objects = [
            (
                object_id,
                self.pick(["orders", "Orders", ""]),
                self.pick(["TABLE", "DYNAMIC_TABLE", "STREAM", "table"]),
                self.pick(
                    [
                        None,
                        None,
                        999,
                        object_id,
                        3,
                        self.pick(IDS),
                        *[IDS[index - 1]] * 12,
                    ]
                ),
                self.pick([None, 2, 3, 3]),
                self.pick([None, 0, 7]),
                self.pick([None, 0, 20, -5, 2**31 - 1]),
                self.pick([None, None, -1, 0, 99, 999, *COMMITS[::4]]),
                self.pick([None, [], *[self.random.choices(names, k=8)] * 4]),
            )
            for index, object_id in enumerate(IDS)
        ]
        owner_ids = [None, 999, 3, 3, 3, *IDS[:9]]
        suffixes = (
            [".parquet"] * 4
            + ["-deletes.puffin"] * 2
            + [".PARQUET", "_deletes.puffin", ".parquet\n"]
        )
        sizes = [None, 0, -1, 493, 2**25 - 1, 2**25 - 1, 2**25 - 1, 2**25, 2**24, 2**40]
        files = [
            (
                file_id,
                self.pick(owner_ids),
                f"{self.pick(REGIONS)}{self.pick(suffixes)}",
                self.pick(sizes),
                self.pick([None, 0, 14, 15, 16]),
            )
            for file_id in [*IDS[4:], *range(100, 300)]
        ]
        governance_log = [
            (
                event_id,
                self.instant(),
                self.pick([999, *IDS[:12], *IDS[::9]]),
                self.pick([None, None, *NAMES[:4]]),
                self.pick(["TAG", "TAG", "TAG", "MASK", "ROW_ACCESS", "tag"]),
                self.pick(
                    ["SEMANTIC_CATEGORY", "SEMANTIC_CATEGORY", "semantic_category", "p"]
                ),
                self.random.random() < 0.7,
                self.pick([None, "", "FINANCIAL", "PERSONAL", "financial"]),
            )
            for event_id in range(-50, 450)
        ]
        return objects, files, governance_log

    def records(self) -> tuple[list, list]:
        initial_ddl = [
            (0, "ADD", name, None) for name in ("region", "amount", "delivery_note")
        ]
        random_ddl = [
            (
                self.pick([1, 50, 100, 150, 200, 250]),
                self.pick(["ADD", "ADD", "DROP", "RENAME", "RENAME"]),
                self.pick([name for name in NAMES if name != "region"]),
                self.pick([None, *NAMES]),
            )
            for _ in range(40)
        ]
        statements = [
            (n - 9, *s)
            for n, s in enumerate(
                [*initial_ddl, *random_ddl, (150, "RENAME", "region", "zone")]
            )
        ]

        def generate_cell() -> dict | None:
            name = self.pick([None, "zone", "region", "contact", *NAMES])
            text = self.pick(TEXTS[-4:-2] + [None] if name == "contact" else TEXTS)
            return self.pick([None, *[{"column_name": name, "cell_text": text}] * 12])

        batches = [
            (
                record_id,
                self.pick([0, *COMMITS]),
                self.pick([None, [], *[[generate_cell() for _ in range(14)]] * 8]),
                self.pick([None, True, False]),
            )
            for record_id in IDS
        ]
        return batches, statements

    def tables(self) -> dict[Dataset, list]:
        base = {row_id: self.values() for row_id in self.random.sample(IDS, 65)}
        target = [
            (order_id, product, amount, region, self.pick([None, self.instant()]))
            for order_id, _, _, product, amount, region in self.random.sample(
                list(base.values()), 35
            )
            if order_id is not None
        ]
        commits = [
            (commit, self.instant(), self.pick([None, "a", "A"]), "merge")
            for commit in (-1, 0, 7, *COMMITS[:-6])
        ]
        commits = [
            (seq, timestamp + timedelta(hours=seq // 120 * 24), *rest)
            for seq, timestamp, *rest in commits
        ]
        rows, delete_marks = self.stored()
        objects, files, governance_log = self.catalog()
        batches, statements = self.records()
        return {
            inputs.ORDERS: [(row_id, *values) for row_id, values in base.items()],
            inputs.CHANGES: self.changes(base),
            inputs.COMMITS: commits,
            inputs.TARGET: self.with_copies(
                target + [(777, "left over", None, None, None)]
            ),
            inputs.ARRIVALS: self.arrivals(),
            inputs.STORED_ROWS: rows,
            inputs.DELETE_MARKS: delete_marks,
            inputs.OBJECTS: objects,
            inputs.FILES: files,
            inputs.GOVERNANCE_LOG: governance_log,
            inputs.BATCHES: batches,
            inputs.SCHEMA_CHANGES: statements,
            inputs.SALES_ORDERS: [(key,) for key in IDS],
        }
