"""Small tracker exports for the tests. All rows and names are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallystar.sources.schemas import TRACKER_SCHEMAS

Tables = dict[str, list[dict]]


def make_rows(table: str, *values: Sequence) -> list[dict]:
    """Build tracker table rows from tuples in column order; omitted trailing columns are null."""
    columns = TRACKER_SCHEMAS[table].names
    return [dict.fromkeys(columns) | dict(zip(columns, row)) for row in values]


def march_datetime(day: int, hour: int = 9, minute: int = 0) -> datetime:
    """Return a datetime in March 2024. March 4 is a Monday."""
    return datetime(2024, 3, day, hour, minute)


def make_shop_export() -> Tables:
    """Build an export that covers every placeholder type and is small enough to trace by hand."""
    return {
        "backlogs": make_rows(
            "backlogs",
            (1, "Shop", "Product"),
            (10, "Web", "Project", 1),
            (100, "Sprint 1", "Iteration", 10),
        ),
        "stories": make_rows(
            "stories",
            (1, "Login", 1, 5, None, 10, 100),
            (2, "Search", 9, None, 3, 1, None, 1),
        ),
        "story_labels": make_rows("story_labels", (1, "ui"), (1, "auth")),
        "tasks": make_rows(
            "tasks",
            (11, "Form", 120, None, 1, None, 1),
            (12, "Proofread", None, None, 0, None, 1),
            (13, "Standup", 60, 15, 5, 100, None),
        ),
        "hourentries": make_rows(
            "hourentries",
            (1, 30, None, None, 11, march_datetime(4), 1),
            (2, 45, None, None, 11, march_datetime(4, 14), 1),
            (3, 60, None, None, 11, march_datetime(5), 2),
            (4, 15, None, None, 13, march_datetime(4), 1),
            (5, 9, 100, None, 13, march_datetime(4, 10), 1),
            (6, 20, None, 2, None, march_datetime(6), 2),
            (7, 50, 10, None, None, march_datetime(6), 1),
            (8, 10, None, None, 11, march_datetime(6), 99),
        ),
        "tracker_users": make_rows("tracker_users", (1, "User A"), (2, "User B")),
    }


def write_table(
    path: Path, table: str, rows: Sequence[Mapping], drop_col: str = ""
) -> None:
    """Write rows of a tracker table as one Parquet file."""
    data = pa.Table.from_pylist(list(rows), to_arrow_schema(TRACKER_SCHEMAS[table]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        data.select([name for name in data.column_names if name != drop_col]), path
    )


def write_export(
    folder: Path, tables: Tables, suffix: str = "", older_layout: bool = False
) -> str:
    """Write an export and return its directory. Omitted tables are written with no rows."""
    for table in TRACKER_SCHEMAS:
        rows, drop_col = tables.get(table, []), ""
        if table == "stories" and older_layout:
            rows = [
                row | {"backlog_id": row["iteration_id"] or row["backlog_id"]}
                for row in rows
            ]
            drop_col = "iteration_id"
        write_table(folder / f"{table}{suffix}.parquet", table, rows, drop_col)
    return str(folder)


def write_dirty_exports(folder: Path, seed: int) -> str:
    """Write two successive exports with frequent data quality issues of every kind."""
    rng = random.Random(seed)
    previous = _DirtyExportGenerator(rng).tables()
    updates = _DirtyExportGenerator(rng).tables()
    current = {
        table: [
            {name: update[name] if rng.random() < 0.06 else row[name] for name in row}
            for row, update in zip(rows, updates[table])
        ]
        for table, rows in previous.items()
    }
    for tables in (previous, current):
        for table, rows in tables.items():
            tables[table] = [row for row in rows if rng.random() < 0.93]
    write_export(folder, previous, "_prev", older_layout=True)
    return write_export(folder, current)


class _DirtyExportGenerator:
    BIG = 1 << 52
    PRODUCTS, PROJECTS = [1, 2, BIG + 1], [*range(3, 9), BIG + 2]
    SPRINTS = [*range(10, 22), BIG + 3]
    BACKLOGS = [*PRODUCTS, *PROJECTS, *SPRINTS]
    STORIES, TASKS = [*range(1, 60), BIG + 4], [*range(3, 100), BIG + 5]
    USERS = [*range(1, 26), BIG + 6]
    NAMES = [
        "Plan",
        "plan",
        "Plan ",
        " Plan",
        "",
        "None",
        'Say "hi"\t\n',
        "Größe 😀",
        "x" * 300,
    ]
    PEOPLE = [
        "Zoë T",
        "Zoe\N{COMBINING DIAERESIS} T",
        "ZOE T ",
        "Zoe  T",
        "",
        *"ABCDEFG",
    ]
    TAGS = ["ui", "UI", " ui ", "a,b", "", " ", "要確認", "😀", "～", "é", "t" * 130]
    DAYS = [
        datetime(2021, 3, 14),
        *(datetime(2024, 3, 8) + timedelta(days) for days in (0, 1, 2, 3, 11, 23)),
        *(
            datetime(2024, 11, 29) + timedelta(days)
            for days in (0, 1, 2, 3, 19, 32, 33)
        ),
    ]

    def __init__(self, rng: random.Random):
        self.chance = rng

    def tables(self) -> Tables:
        entries = [self.entry() for _ in range(400)]
        entries += self.chance.choices(entries, k=30)
        tagged_stories = self.STORIES[:30]
        values = {
            "backlogs": map(self.backlog, self.BACKLOGS),
            "stories": map(self.story, self.STORIES),
            "story_labels": [
                (self.link(tagged_stories), self.pick(self.TAGS)) for _ in range(99)
            ],
            "tasks": map(self.task, self.TASKS),
            "hourentries": [
                (3 * index + 1, *entry) for index, entry in enumerate(entries)
            ],
            "tracker_users": [(user, self.pick(self.PEOPLE)) for user in self.USERS],
        }
        return {table: make_rows(table, *rows) for table, rows in values.items()}

    def pick(self, values: Sequence, null: float = 0.08):
        return None if self.chance.random() < null else self.chance.choice(values)

    def link(self, ids: Sequence[int], null: float = 0.08, wrong: Sequence[int] = ()):
        return self.pick([*wrong, 999] if self.chance.random() < 0.1 else ids, null)

    def moment(self) -> datetime | None:
        day = self.pick(self.DAYS)
        minutes = 30 * self.chance.choice([0, 1, 4, 5, 17, 18, 19, 20, 26, 46, 47])
        micros = self.chance.choice([0, 0, 0, 1, 999_999])
        return day and day + timedelta(minutes=minutes, microseconds=micros)

    def backlog(self, backlog_id: int) -> tuple:
        if backlog_id in self.SPRINTS:
            kind, parents = "Iteration", self.PROJECTS
        else:
            kind = "Project" if backlog_id in self.PROJECTS else "Product"
            parents = self.PRODUCTS
        raw_kind = self.pick([kind] * 20 + [kind.lower()], null=0.03)
        parent = self.link(parents, wrong=self.BACKLOGS)
        name = self.pick(self.NAMES, null=0.04)
        return backlog_id, name, raw_kind, parent, self.moment(), self.moment()

    def story(self, story_id: int) -> tuple:
        return (
            story_id,
            self.pick(self.NAMES),
            self.pick([-1, 0, 1, 3, 5, 5, 5, 6, 99]),
            self.pick([0, 1, 3, 13], null=0.3),
            self.pick([0, 4, 34], null=0.3),
            self.link([*self.PRODUCTS, *self.PROJECTS], wrong=self.SPRINTS[:2]),
            self.link(self.SPRINTS, null=0.35, wrong=self.PROJECTS[:2]),
            self.link(self.STORIES, null=0.1, wrong=[story_id]),
            self.pick(self.NAMES, null=0.4),
        )

    def task(self, task_id: int) -> tuple:
        return (
            task_id,
            self.pick(self.NAMES),
            self.pick([-75, 0, 3, 60, 75, 300, 2**31 - 1], null=0.25),
            self.pick([-3, 0, 45, 2**31 - 1], null=0.3),
            self.pick([0, 2, 4, 5, 5, 5, 7]),
            self.link(self.SPRINTS, null=0.3, wrong=self.PROJECTS[:2]),
            self.link(self.STORIES, null=0.25),
        )

    def entry(self) -> tuple:
        tasks = self.TASKS[:3] if self.chance.random() < 0.5 else self.TASKS[20:]
        return (
            self.pick([-75, -3, 0, 3, 30, 60, 75, 480, 1440, 1441, 2**31 + 5]),
            self.link(self.BACKLOGS, null=0.7),
            self.link(self.STORIES, null=0.5),
            self.link(tasks, null=0.25),
            self.moment(),
            self.link(self.USERS[:3] if self.chance.random() < 0.6 else self.USERS),
            self.pick(self.NAMES, null=0.6),
        )
