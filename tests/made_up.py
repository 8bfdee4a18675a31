"""Small synthetic input tables that cover the edge cases the schemas allow.

The data is skewed: one card, category, timestamp, transaction, message and scored row each account
for about a third of their table. Timestamps fall on night, month and daylight-saving boundaries,
and the CSV lines and feed strings are deliberately malformed.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.columns import NUMERIC_FEATURES, TIME
from tillwatch.sources.tables import SCHEMAS

CATEGORIES = [
    "fuel",
    "Fuel",
    "FUEL",
    "fuel ",
    " fuel",
    "café",
    "café",
    "a.b",
    "a`b",
    'say "hi", ok',
    "back\\slash",
    "avg",
    "",
    "\U0001f6d2",
    "～",
    "null",
    "all_zero",
    "no_amounts",
    None,
]
EDGE_TIMES = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 3, 0),
    datetime(2024, 4, 9, 2, 30),
    datetime(2024, 4, 9, 2, 30, 0, 1),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 2, 29, 23, 59, 59, 999999),
    datetime(2024, 1, 5, 22, 59, 59),
    datetime(2024, 1, 7, 4, 0),
    datetime(1969, 12, 31, 23, 0),
    datetime(1500, 6, 1, 1, 0),
    None,
]
BAD_TIMES = [
    "",
    "unknown",
    "2025-02-30 06:17:05",
    "2025-01-01T11:53:23",
    " 2025-01-01 01:00:00",
    "2025-01-01 01:00:00 ",
    "2025-01-01 24:00:00",
    "2025-01-01 23:59:60",
    "2025-1-1 01:00:00",
    "0000-01-01 01:00:00",
    "2025-01-01 01:00",
    "2025-01-01 01:00:00.5",
    "٢025-01-01 01:00:00",
]
BAD_DATES = [
    "",
    "1990-02-29",
    "90-01-01",
    "1990/01/01",
    " 1990-01-01",
    "1990-01-01 00:00:00",
]


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each input table to a Parquet file. Columns missing from a row are null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            arrow_table(name, rows), data_dir / f"{name}.parquet", row_group_size=500
        )
    return str(data_dir)


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    train = transactions(rng, 1500, [*CATEGORIES, "gone", "two\r\nlines"])
    test = transactions(rng, 400, [*CATEGORIES, "new"])
    for test_row, train_row in zip(test[:20], train):
        test_row.update(
            train_row, row_id=test_row["row_id"], is_fraud=rng.choice([0, 1, None])
        )
    return {
        "fraud_train": train,
        "fraud_test": test,
        "csv_lines": csv_lines(rng),
        "txn_feed": make_txn_feed(rng, test),
        "score_log": score_log(rng, test),
        **models(rng),
    }


def make_learnable_tables(seed: int = 11) -> dict[str, list[dict]]:
    """Generate edge-case train and test tables with enough signal to test model quality."""
    rng = random.Random(seed)
    return {
        "fraud_train": transactions(rng, 4000, CATEGORIES, noise=0.01),
        "fraud_test": transactions(rng, 2000, [*CATEGORIES, "new"], noise=0.01),
    }


def transactions(
    rng: random.Random, n: int, categories: list, noise: float = 0.03
) -> list[dict]:
    """Generate transactions. Most large ones are fraud; the rest have fraud rate ``noise``."""
    row_ids = [-(2**62), 2**62, *rng.sample(range(-n, 4 * n), n - 2)]
    rng.shuffle(row_ids)
    rows = []
    for row_id in row_ids:
        category = _pick_skewed_value(rng, "fuel", rng.choice(categories))
        random_time = datetime(2024, 1, 1) + timedelta(hours=rng.randrange(24 * 200))
        time = _pick_skewed_value(
            rng, EDGE_TIMES[0], rng.choice([rng.choice(EDGE_TIMES), *[random_time] * 6])
        )
        amt = rng.choice(
            [None, 0.0, -0.0, -12.5, 1e6, *[rng.randrange(1, 800) / 4] * 40]
        )
        amt = {"all_zero": 0.0, "no_amounts": None}.get(category, amt)
        is_fraud = int(rng.random() < (0.8 if (amt or 0) > 170 else noise))
        rows.append(
            {
                "row_id": row_id,
                "txn_id": _pick_skewed_value(rng, 7, rng.randrange(-500, 2500)),
                TIME: time,
                "card_id": _pick_skewed_value(
                    rng, 2**60 + 1, rng.choice([None, 2**60, *range(30)])
                ),
                "merchant": rng.choice(
                    [None, "", "Zed", "zed", "Å", "\U0001f600", *"ABCD"]
                ),
                "category": category,
                "amt": amt,
                "merch_city": rng.choice([None, "Ash", "ash", "Elm"]),
                "merch_state": rng.choice([None, "North", "South"]),
                "merch_lat": rng.choice([None, 89.9, *[rng.randrange(-8, 8) / 8] * 20]),
                "merch_long": rng.choice([None, -179.9, *[rng.uniform(-1, 1)] * 20]),
                "dob": _random_birth_date(rng),
                "memo": rng.choice(
                    [None, None, "", "ends in a space ", "\U0001f6d2\n" * 300]
                ),
                "is_fraud": rng.choice([None, 2, *[is_fraud] * 30]),
            }
        )
    return rows


def make_txn_feed(rng: random.Random, holdout: list[dict]) -> list[dict]:
    messages = []
    for msg_id in rng.sample(range(10_000), 600):
        paid_at = datetime(2024, 3, 9, 22) + timedelta(minutes=10 * rng.randrange(200))
        edge_case_time = rng.choice(
            [None, "0001-01-01 01:00:00", "2025-01-01 01:00:00\n", *BAD_TIMES]
        )
        dob = _random_birth_date(rng)
        messages.append(
            {
                "msg_id": msg_id,
                "received_at": paid_at
                + timedelta(minutes=rng.choice([-5, 0, 60, 61, 90_000])),
                "txn_id": rng.choice(
                    [rng.choice(holdout)["txn_id"], rng.randrange(3000, 3100)]
                ),
                "card_id": _pick_skewed_value(rng, 1, rng.choice([None, *range(12)])),
                TIME: rng.choice([edge_case_time, *[str(paid_at)] * 6]),
                "dob": rng.choice(
                    [rng.choice(BAD_DATES), *[dob and dob.isoformat()] * 9]
                ),
                "category": _pick_skewed_value(
                    rng, "fuel", rng.choice([*CATEGORIES, "new"])
                ),
                "amt": rng.choice([None, -3.0, 5e6, *[rng.randrange(1, 800) / 4] * 9]),
                "is_fraud": rng.choice([0, 0, 1, None]),
            }
        )
    with_duplicates = [*messages, *rng.choices(messages, k=60), *[messages[0]] * 300]
    rng.shuffle(with_duplicates)
    return with_duplicates


def score_log(rng: random.Random, holdout: list[dict]) -> list[dict]:
    scorers = {
        "fine": lambda label: min(1.0, rng.random() ** 6 + 0.3 * (label == 1)),
        "Fine": lambda label: rng.choice(
            [0.0, 0.1, 0.3, 0.5, 0.8999999999999999, 0.9, 1.0]
        ),
        "near zero": lambda label: rng.random() * 1e-12,
        "failing": lambda label: None,
        "saw no fraud": lambda label: 0.25 if label == 0 else None,
        "saw only fraud": lambda label: 0.75 if label == 1 else None,
    }
    hot_row = next(row for row in holdout if row["is_fraud"] == 0)
    entries = []
    for _ in range(3000):
        row = _pick_skewed_value(
            rng, hot_row, rng.choice([*holdout, {"row_id": 10**9, "is_fraud": 0}])
        )
        name = _pick_skewed_value(rng, "fine", rng.choice(list(scorers)))
        entries.append(
            {
                "row_id": row["row_id"],
                "model_name": name,
                "scored_at": datetime(2024, 2, 27)
                + timedelta(hours=12 * rng.randrange(9)),
                "score": scorers[name](row["is_fraud"]),
            }
        )
    return entries + entries[:50]


def csv_lines(rng: random.Random) -> list[dict]:
    base_columns = ["txn_id", TIME, "merchant", "category", "amt", "dob", "is_fraud"]
    headers = {
        ("train", "plain.csv"): ["", *base_columns],
        ("train", "_hidden 100%+[a].csv"): [
            *reversed(base_columns),
            "Amt",
            "note",
            "Note",
            "a.b, `c`",
        ],
        ("train", "no_dob.csv"): [name for name in base_columns if name != "dob"],
        ("test", "déjà/vu=1.csv"): [*base_columns[1:], "reason", "row_id", "TXN_ID"],
        ("test", "plain2.csv"): base_columns,
        ("train", f"{'выгрузка_транзакций_' * 12}.csv"): [
            "\ufeffamt",
            *base_columns[:4],
            *base_columns[5:],
        ],
    }
    column_values = {
        TIME: ["2024-03-10 02:30:00", "9999-12-31 23:59:59"] * 20 + BAD_TIMES,
        "dob": ["1990-01-31", "0001-01-01"] * 20 + BAD_DATES,
        "amt": ["12.50", "-3", "007"] * 15
        + ["", "1e3", "1.", ".5", "+1", "1,5", " 1", "9" * 19],
        "is_fraud": ["0", "1"] * 20 + ["", "2", "01", "1.0", "true"],
        "txn_id": ["17", "-4", ""],
    }
    texts = [text or "" for text in CATEGORIES] + [
        '"',
        '""',
        ",",
        "x" * 20_000 + '",' * 5_000,
    ]
    files = {
        ("test", "header_only.csv"): [",".join(base_columns)],
        ("train", "blank.csv"): ["", "", "1"],
    }
    for key, header in headers.items():
        lines = [_format_csv_line(header)]
        for _ in range(80):
            fields = [
                rng.choice(column_values.get(name.lstrip("\ufeff"), texts))
                for name in header
            ]
            malformed = rng.choice([[], [" "], fields[:-1], [*fields, ""], header])
            lines.append(_format_csv_line(rng.choice([malformed, *[fields] * 5])))
        files[key] = lines + lines[1:4]
    rows = [
        {"file_name": name, "dataset": dataset, "line_no": line_no, "line_text": text}
        for (dataset, name), lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    rng.shuffle(rows)
    return [{"line_id": line_id, **row} for line_id, row in enumerate(rows)]


def models(
    rng: random.Random, n_trees: int = 8, max_depth: int = 8
) -> dict[str, list[dict]]:
    one_hot_features = [
        f"category_{name}" for name in ("fuel", "Fuel", "avg", "", "old")
    ]
    features = [*NUMERIC_FEATURES, *one_hot_features]
    rng.shuffle(features)
    thresholds = {
        "amt": [0, 50.25, 170, 1e6],
        "age": [0, 30, 50],
        NUMERIC_FEATURES[-1]: [0.001, 0.7, 3],
    }
    saved_models, nodes = [], []
    for name, kind in [("forest_2022", "forest"), ("boosted_2022", "boosted")]:
        margin = 0.0 if kind == "forest" else -4.0
        saved_models.append(
            dict(model_name=name, kind=kind, feature_names=features, base_margin=margin)
        )
        for tree_no in range(n_trees):
            stack = [(0, 0 if tree_no == 3 else max_depth)]
            while stack:
                node_no, levels = stack.pop()
                node = {
                    "node_id": len(nodes),
                    "model_name": name,
                    "tree_no": 10 * tree_no,
                    "node_no": node_no,
                    "missing_left": rng.random() < 0.5,
                    "n_samples": 1,
                    "node_value": rng.randrange(17) / 16,
                }
                node.update(feature_no=-1, threshold=0.0, left_no=-1, right_no=-1)
                if levels and rng.random() < 0.93:
                    feature = rng.choice(features)
                    node.update(
                        feature_no=features.index(feature),
                        threshold=rng.choice(thresholds.get(feature, [0.5])),
                        left_no=2 * node_no + 2,
                        right_no=2 * node_no + 1,
                    )
                    stack += [
                        (node["left_no"], levels - 1),
                        (node["right_no"], levels - 1),
                    ]
                nodes.append(node)
    rng.shuffle(nodes)
    category_means = [
        {"model_name": model["model_name"], "category": category, "category_avg": mean}
        for model in saved_models
        for category, mean in [
            ("fuel", rng.uniform(20, 200)),
            ("", 30.0),
            ("all_zero", 0.0),
        ]
    ]
    # Cover a rollback, tied start times, and messages before any release or exactly at its start.
    schedule = [
        (5, "forest", 0),
        (1, "forest", 8),
        (2, "boosted", 8),
        (4, "forest", 16),
    ]
    releases = [
        {
            "release_id": release_id,
            "model_name": f"{kind}_2022",
            "in_service_from": EDGE_TIMES[0] + timedelta(hours=hours),
        }
        for release_id, kind, hours in [*schedule, (3, "boosted", 24)]
    ]
    return {
        "saved_models": saved_models,
        "model_nodes": nodes,
        "model_category_means": category_means,
        "model_releases": releases,
    }


def _pick_skewed_value(rng: random.Random, hot_value, other_value):
    return hot_value if rng.random() < 1 / 3 else other_value


def _random_birth_date(rng: random.Random) -> date | None:
    typical_date = date(
        rng.choice([1950, 1973, 1974, 1994, 1995]), rng.randint(1, 12), 10
    )
    edge_cases = [None, date(1900, 1, 1), date(2058, 4, 1), date(1972, 2, 29)]
    return rng.choice([*edge_cases, *[typical_date] * 9])


def _format_csv_line(fields: list[str]) -> str:
    def quote_field(field: str) -> str:
        return '"' + field.replace('"', '""') + '"' if set(field) & set(',"') else field

    return ",".join(map(quote_field, fields))
