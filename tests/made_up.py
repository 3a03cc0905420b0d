"""Small staff tables for tests. All people, labels and corrupted values are synthetic."""

from __future__ import annotations

import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from talentloom.sources.staff import MODEL_OUTPUT_COLUMNS, QUESTIONS, SOURCE_COLUMNS

NAN = float("nan")
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "array<float>": pa.list_(pa.float32()),
}
_TABLE_COLUMNS = (
    SOURCE_COLUMNS
    | MODEL_OUTPUT_COLUMNS
    | {"survey_questions": {"question": "string", "raw_header": "string"}}
)

TOKENS = [
    "データ",
    "データ分析",
    "分析",
    "営業",
    "法務",
    "SQL",
    "🌱",
    "?x",
    "a.b",
    "\n",
]
LABELS = [
    *(
        "データ分析",
        "データ分析 ",
        "データ/分析",
        "データ・分析",
        "SQL",
        "sql",
        "ＳＱＬ",
        "🌱x営業",
        "～法務",
    ),
    *(
        "社内制作コース",
        "DX_基礎_SQL",
        "a.b`c",
        'it\'s \\ "quoted", too',
        "two\nlines\r\nthree",
        "{}",
        "NA",
        "all",
        "",
        None,
    ),
]
SLASHED_TIMESTAMPS = [
    *(
        "2023/3/12 2:30",
        "2023/3/13 2:30",
        "2023/11/5 1:30",
        "2023/3/31 23:59",
        "2023/4/1 0:0",
        "2024/02/29 23:00",
    ),
    *(
        "2024/3/1 1:00",
        "2025/3/31 9:00",
        "2026/4/1 9:00",
        "2022/4/1 9:03",
        "2019/1/1 0:00",
        "2017/6/1 0:00",
    ),
    *(
        "2016/6/1 0:00",
        "2012/6/1 0:00",
        "2011/6/1 0:00",
        "2023/2/29 9:00",
        "2023/4/5 24:00",
        "2023/4/5 9:60",
    ),
    *(
        "2023/4/5",
        "23/4/5 9:03",
        " 2023/4/5 9:03",
        "2023/4/5 9:03\n",
        "２０２３/4/5 9:03",
        "2023-04-05 09:03",
        "",
        None,
    ),
]
DASHED_TIMESTAMPS = [
    *(
        "2023-03-12 02:30:00",
        "2023-4-1 0:0:0",
        "2022-04-01 09:30:00",
        "2025-03-31 23:59:59",
        "2025-04-01 00:00:00",
    ),
    *(
        "2023-13-01 00:00:00",
        "2023-04-05 23:59:60",
        "2023-04-05",
        "2023-04-05T09:00:00",
        "未定",
        "",
        None,
    ),
]
HELD_ON = [
    *(
        "2023/11/6-2023/11/8",
        "2023/3/10-2023/3/14",
        "2023/11/8-2023/11/6",
        "2024/5/17,2024/6/1,2024/7/8",
        "2024/5/17",
    ),
    *(
        "2023/3/5,2023/7/83",
        "2024/2/30-2024/3/1",
        "2024/5/1-2024/5/2,2024/5/9",
        "2024/5/1,2024/5/2-2024/5/9",
    ),
    *(
        "2022/5/1-",
        "2022/5/1, 2022/5/3",
        "第3期 2023/6/123ごろ",
        "2023-6/1",
        "2024/2/30 か 2024/3/1",
        *DASHED_TIMESTAMPS,
    ),
]
ANSWERS = [
    "1 いいえ",
    "2 少し",
    "3 半々",
    "4 まあ",
    "5 はい",
    "４ 全角",
    " 3 先頭空白",
    "10 桁",
    "0",
    "②",
    '"5",\n長い',
    "",
    None,
]
HEADERS = [
    "今の 職場で\n学べる",
    "興味（社内）",
    "興味(社内)",
    "1on1",
    "1ON1",
    '"引用", と 10%',
    "a.b `c`",
    "全角　空白",
]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every staff table as Parquet and return the directory. Tables with no given or default rows are empty."""
    rng = random.Random(0)
    default_tables = {
        "token_vectors": [
            (token, [rng.gauss(0, 1) for _ in range(32)]) for token in TOKENS
        ],
        "survey_questions": list(
            zip(QUESTIONS, [*HEADERS, *QUESTIONS[len(HEADERS) :]], strict=True)
        ),
    }
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in _TABLE_COLUMNS.items():
        schema = pa.schema(
            [(column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()]
        )
        rows = [
            dict(zip(columns, row, strict=True))
            for row in (default_tables | tables).get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls, duplicates, ties and malformed values.

    Event logs are skewed: one employee accounts for a third of the rows in each.
    """
    rng = random.Random(7)
    choice = rng.choice
    employees = [
        "-lead",
        "Ab",
        "ab",
        "ab ",
        "～",
        "🌱",
        *(f"e{index}" for index in range(24)),
    ]
    categories = ["データ分析", "営業", "営業 ", "法務🌱", "all"]

    def make_event_log(n_rows: int, *value_pools: list) -> list[tuple]:
        active_employees = [*rng.sample(employees, 22), "in no pair"]
        rows = [
            (
                "-lead" if n % 3 == 0 else choice(active_employees),
                *map(choice, value_pools),
            )
            for n in range(n_rows)
        ]
        return [
            *rows,
            *rows[::7],
            ("e23", *[None] * len(value_pools)),
            ("only nulls", *[None] * len(value_pools)),
        ]

    def make_time_series(periods: list, *value_pools: list) -> list[tuple]:
        rows = []
        for employee in [*rng.sample(employees, 25), "in no pair"]:
            sampled_periods = rng.sample(periods, rng.randint(1, len(periods)))
            rows += [
                (employee, period, *map(choice, value_pools))
                for period in sampled_periods
            ]
        return [
            *rows,
            *rows[::5],
            ("only nulls", periods[0], *[None] * len(value_pools)),
        ]

    pairs = [
        (employee, category)
        for employee in employees
        for category in categories
        if rng.random() < 0.9
    ]
    train = [
        (*pair, int(pair[1] != "法務🌱" and rng.random() < 0.3)) for pair in pairs[:95]
    ]
    test = [*pairs[95:], ("no history", "never labelled")]
    fold_rows = [(*row[:2], len(row[0]) % 3) for row in train]
    fold_rows += [
        (*pair, fold) for pair in [*test, ("in no pair", "営業")] for fold in range(3)
    ]
    months = [
        date(2020 + month // 12, month % 12 + 1, 1)
        for month in range(9, 60)
        if month != 55
    ]
    logits = [0.0, 0.5, -1.25, 800.0, 799.0, -800.0]
    return {
        "train_pairs": train,
        "test_pairs": [
            (row_no, *pair)
            for row_no, pair in zip(
                rng.sample(range(1, 5000), len(test)), test, strict=True
            )
        ],
        "lesson_activity": make_event_log(
            700,
            [*range(1, 12), 2**40, None],
            [*LABELS, "長い" * 3000 + "法務"],
            ["Lecture", "Quiz", "quiz", "Quiz ", None],
            [1, 2, 3, None],
            [" padded ", "tab\there", "NA", "back\\", "#1", "", None],
            SLASHED_TIMESTAMPS,
            SLASHED_TIMESTAMPS,
            [0.0, -0.0, 12.5, 100.0, 140.0, NAN, None],
            [65.0, 80.5, NAN, None, None],
            [True, True, False, None],
            LABELS,
        ),
        "digital_trainings": make_event_log(300, DASHED_TIMESTAMPS, LABELS, LABELS),
        "hr_programs": make_event_log(300, [*LABELS[:3], "", None], LABELS, HELD_ON),
        "overtime_months": make_time_series(
            months, [0.0, 10.0, 12.5, 15.0, 17.5, 45.25, -2.5, -7.5, NAN, None]
        ),
        "position_history": make_time_series(
            [20, 21, 22, 23, 24], ["常勤", "時短", None], [*LABELS[4:9], "", None]
        ),
        "career_survey": [
            *(
                (employee, *(choice(ANSWERS) for _ in QUESTIONS))
                for employee in employees[:20]
            ),
            ("e20", *[None] * len(QUESTIONS)),
        ],
        "run_scores": [
            (
                run,
                *row,
                choice([0.0, 0.125, 0.25, 0.5, 1.0, rng.randrange(4096) / 4096]),
            )
            for run in ("trees_logloss", "trees_auc", "trees_by_category")
            for row in fold_rows
            if rng.random() < (0.6 if run == "trees_auc" else 0.9)
        ],
        "text_logits": [
            (*row, choice(logits), choice(logits))
            for row in fold_rows
            if rng.random() < 0.9
        ],
    }


def make_learnable_tables(n_employees: int = 400) -> dict[str, list[tuple]]:
    """Build tables with a learnable signal.

    Motivated employees (q01) are likely to have a positive label for the category whose courses they take.
    """
    rng = random.Random(11)
    categories = ["データ分析", "営業"]
    tables = {name: [] for name in SOURCE_COLUMNS}
    for index in range(n_employees):
        employee = f"e{index}"
        preferred_category = rng.choice(categories)
        is_motivated = rng.random() < 0.5
        for category in categories:
            if index % 5 == 0:
                tables["test_pairs"].append(
                    (5000 - 3 * len(tables["test_pairs"]), employee, category)
                )
            else:
                is_positive = rng.random() < (
                    0.9 if is_motivated and category == preferred_category else 0.04
                )
                tables["train_pairs"].append((employee, category, int(is_positive)))
        if index % 11:
            answers = [
                "5 はい" if is_motivated else "1 いいえ",
                *(rng.choice(ANSWERS) for _ in QUESTIONS[2:]),
                "3 半々",
            ]
            tables["career_survey"].append((employee, *answers))
        for year in (2023, 2024):
            timestamp = f"{year}/6/{rng.randint(1, 28)} 9:00"
            course = (
                rng.randrange(9),
                f"{preferred_category}入門",
                "Lecture",
                1,
                "第1回",
            )
            tables["lesson_activity"].append(
                (
                    employee,
                    *course,
                    timestamp,
                    timestamp,
                    100.0,
                    None,
                    True,
                    preferred_category,
                )
            )
            tables["overtime_months"].append(
                (employee, date(year, 6, 1), rng.choice([5.0, 20.0, NAN]))
            )
            tables["position_history"].append(
                (employee, year - 2000, "常勤", rng.choice(["担当", "班長", None]))
            )
        tables["digital_trainings"].append(
            (employee, "2023-05-01 09:00:00", "DX_基礎", rng.choice(["SQL", "法務"]))
        )
        tables["hr_programs"].append(
            (employee, "相談", rng.choice(["面談", None]), rng.choice(HELD_ON))
        )
    tables["test_pairs"].append((1, "no history", "never labelled"))
    return tables
