"""Small test datasets and builders. All products, ids and malformed lines are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmatch.operators.text import tokenize
from shelfmatch.sources.tables import SCHEMAS

Texts = dict[str, str]

# Seven records whose scores can be computed by hand.
SHOP_LEFT = {
    "a1": "Photo editor pro",
    "a2": "The photo photo album",
    "a3": "Tax planner",
    "a4": "of the",
}
SHOP_RIGHT = {"b1": "photo editor PRO!", "b2": "Album maker", "b3": "Chess trainer"}
SHOP_GOLD = [("a1", "b1"), ("a2", "b2"), ("a3", "b3"), ("a9", "b9")]
SHOP_STOP_WORDS = ("the", "of")
SHOP_SCORES = {("a1", "b1"): 1.0, ("a2", "b1"): 0.341121146, ("a2", "b2"): 0.268328157}


def to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def make_corpus(
    spark: SparkSession, left: Texts, right: Texts, stopwords: tuple[str, ...] = ()
) -> DataFrame:
    rows = [
        (side, *item)
        for side, texts in (("left", left), ("right", right))
        for item in texts.items()
    ]
    return tokenize(
        create_df(spark, rows, "side string, id string, text string"), stopwords
    ).drop("text")


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all tables to ``data_dir`` as Parquet and return its path. Unspecified tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_skewed_catalogs(
    seed: int, n_left: int = 40, n_right: int = 60
) -> tuple[Texts, Texts]:
    """Generate two catalogs from a small vocabulary, so that many scores tie.

    Both use the same ids, and about a third of the records in each have identical text.
    """
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(30)]
    weights = [1 / (i + 1) for i in range(30)]

    def generate_text() -> str:
        if rng.random() < 1 / 3:
            return "w0 w3 w7"
        sku_tokens = [f"sku{rng.randrange(10**6)}"] if rng.random() < 0.2 else []
        return " ".join(rng.choices(words, weights, k=rng.randrange(7)) + sku_tokens)

    return {f"p{i}": generate_text() for i in range(n_left)}, {
        f"p{i}": generate_text() for i in range(n_right)
    }


def products(**titles: str) -> list[tuple]:
    return [
        (n, key, title, None, None, None)
        for n, (key, title) in enumerate(titles.items())
    ]


def at(hours: float) -> datetime:
    return datetime(2025, 3, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def update(
    update_id: int,
    listing_id: str | None,
    title: str | None,
    changed: float | None,
    received: float,
) -> tuple:
    """Build a ``listing_updates`` row. A null title marks the listing as deleted."""
    changed_at = None if changed is None else at(changed)
    return (
        update_id,
        listing_id,
        title is None,
        title,
        None,
        None,
        None,
        changed_at,
        at(received),
    )


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build all tables with nulls, duplicate rows, ties, groups of identical texts, and unusual ids and characters."""
    rng = random.Random(7)
    # The last two ids sort differently by code point than by UTF-16 code unit.
    edge_case_ids = [
        "",
        " p1",
        "P1",
        "left:p2",
        "\N{FULLWIDTH TILDE}",
        "\N{GRINNING FACE}",
    ]
    ids = [f"p{i}" for i in range(45)] + edge_case_ids + [None, None]
    manufacturers = [None, "", "  ", "Acme", " ACME ", "acme\t", "Größe", "Труба"]
    prices = [
        None,
        "",
        "0",
        "0.00",
        "call",
        "$5.00",
        " 19.9 ",
        "19.90",
        "7",
        "1,299.00",
        "5.123",
        "3\n",
        "1" * 10,
    ]
    sides = ["left", "right"] * 5 + [None]
    descriptions = [
        None,
        "",
        "the of",
        "café <b>w2</b>\nw2\N{NO-BREAK SPACE}w9",
        "x" * 1500,
        "w11 " * 300,
    ]

    def make_products(texts: Texts) -> list[tuple]:
        rows = [
            (key, text, None, None, rng.choice(prices)) for key, text in texts.items()
        ]
        rows += [
            (key, "w0 w3 w7", None, "", rng.choice(prices)) for key in edge_case_ids[:3]
        ]
        rows += [
            (key, "tie w12", "", None, rng.choice(prices)) for key in edge_case_ids[3:]
        ]
        for _ in range(25):
            title = rng.choice([None, " ", *texts.values()])
            rows.append(
                (
                    rng.choice(ids),
                    title,
                    rng.choice(descriptions),
                    rng.choice(manufacturers),
                    rng.choice(prices),
                )
            )
        return [(row_no, *row) for row_no, row in enumerate(rows + rows[:3], start=-7)]

    def make_csv_lines(texts: Texts) -> list[tuple]:
        valid_lines = [
            f'"{key}","{text}","a, ""b""","",{rng.randrange(9)}'
            for key, text in texts.items()
        ]
        edge_case_lines = [
            '"id","title","description","manufacturer","price"',
            '\N{ZERO WIDTH NO-BREAK SPACE}"id","title","description","manufacturer","price"',
            "id,title,description,manufacturer,price",
            '"p1","w5 w6","again","acme, inc.",5',
            '"p2","w5 w6","","",',
            '"","no id",\\,,',
            '"p3","line\N{LINE SEPARATOR}break","","",1',
            '"p3","ends with a separator","","",1\x85',
            '"p4","stray " quote","","",1',
            '"p5","cut',
            "",
            "  ",
        ]
        return [
            (rng.choice(["a b+c%.csv", "007", ""]), line)
            for line in valid_lines
            + edge_case_lines
            + valid_lines[:4]
            + edge_case_lines[-2:]
        ]

    def make_term_vector() -> list[dict] | None:
        tokens = ["a", "A", "b", "c", "d", "", None]
        weights = [1.0, 2.0, 0.5, -1.0, 0.0, None, float("nan"), float("-inf")]
        entries = [
            {"token": rng.choice(tokens), "weight": rng.choice(weights)}
            for _ in range(rng.randrange(8))
        ]
        return rng.choice([entries] * 6 + [[*entries, None], None])

    left, right = make_skewed_catalogs(seed=1)
    titles = [None, "", "unheard of", "W0 w3, w7!", *right.values()]
    gold_pairs = [
        (rng.choice([*ids, *["p0"] * 20]), rng.choice(ids)) for _ in range(70)
    ]
    gold_pairs += [
        (a, b)
        for a in left
        for b in right
        if left[a] == right[b] and rng.random() < 0.1
    ] + [("gone", "p1")]
    updates = [
        update(
            i,
            rng.choice([*ids, "new", *["p3"] * 20]),
            rng.choice(titles),
            rng.choice([None, 5, i]),
            i,
        )
        for i in range(60)
    ] + [
        update(60 + i, key, None, 30, 70)
        for i, key in enumerate(["p1", "p2", "p4", "never listed"])
    ]
    requests = [
        (i, *rng.choice([*gold_pairs, *zip(ids, ids)]), at(rng.uniform(-30, 60)))
        for i in range(150)
    ]
    gold_lines = [
        '"idLeft","idRight"',
        "p1,p2",
        "",
        '"",""',
        *(f'"{a}","{b}"' for a, b in gold_pairs),
    ]
    return {
        "left_products": make_products(left),
        "right_products": make_products(right),
        "watch_products": make_products({"p0": "w1 w2", "p1": ""}),
        "stop_words": [
            (word,)
            for word in [
                "the",
                "of",
                "of",
                "",
                "W1",
                "w2 ",
                "it's",
                "a\\",
                "${x}",
                "w4",
            ]
        ],
        "gold_pairs": gold_pairs + gold_pairs[:5],
        "listing_updates": updates + updates[::4],
        "pair_requests": requests + requests[::7],
        "text_pairs": [
            (i - 5, rng.choice(titles), rng.choice(titles + descriptions))
            for i in range(40)
        ],
        "term_vectors": [
            (i, rng.choice(sides), rng.choice(ids), make_term_vector())
            for i in range(200)
        ],
        "left_lines": make_csv_lines(left),
        "right_lines": make_csv_lines(right),
        "gold_lines": [("gold.csv", line) for line in gold_lines],
    }
