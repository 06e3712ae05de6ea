"""Small edge-case corpora. All texts, addresses and credentials here are synthetic test data."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from passerby.sources.tables import table_path
from tests.support import create_arrow_table, create_df

TEXTS_SCHEMA = "doc_id BIGINT, text STRING"
SCHEMAS = {
    "documents": f"{TEXTS_SCHEMA}, lang STRING, source STRING, n_chars BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "benchmark": "item_id BIGINT, text STRING",
}
# Column names that the operators use internally, plus one that needs quoting.
PASSTHROUGH_COLUMNS = [
    "row",
    "block",
    "weight",
    "rank",
    "salt",
    "count",
    "receiver",
    "other_0",
    "is_copy",
    "a.`b`",
]


def generate_prose(
    seed: int, n_words: int, syllables: str = "ka lo mi nu pe ra si tu vé wö"
) -> str:
    """Generate sentences of synthetic words, with about 20 words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 5)))
        for _ in range(n_words)
    ]
    return (
        "".join(
            word + rng.choices([" ", ". ", ".\n"], [17, 2, 1])[0] for word in words[:-1]
        )
        + words[-1]
        + "."
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.randrange(6)}"
    return " ".join(words)


def edge_case_benchmark() -> list[tuple]:
    return [
        (2, generate_prose(900, 25)),
        (10, generate_prose(900, 25) + " " + generate_prose(901, 12)),
        (10, "Three short WORDS"),
        (None, generate_prose(902, 14)),
        (4, None),
        (5, ""),
        (6, "?!"),
    ]


def edge_case_texts() -> list[tuple]:
    """Return edge-case rows matching ``TEXTS_SCHEMA``.

    They cover duplicates, shared lines and passages, benchmark contamination, nulls, repetition and a long text.
    """
    notice = "This Notice is on many pages."
    passage = generate_prose(500, 60)
    base_texts = [generate_prose(seed, 30 + 17 * seed) for seed in range(12)]
    texts = [
        *base_texts,
        *[replace_random_words(base_texts[9], seed, seed % 5) for seed in range(12)],
        *[
            f"{notice}\n{generate_prose(100 + seed, 70)}\n\t{notice.upper()} \r\nshort\n"
            for seed in range(4)
        ],
        *[
            f"{generate_prose(200 + seed, 40)} {passage} {generate_prose(300 + seed, 9)}"
            for seed in range(4)
        ],
        f"{generate_prose(400, 30)} {generate_prose(900, 25).replace(' ', ', ')} {generate_prose(401, 30)}",
        f"é😀 three-short-words {generate_prose(902, 14)} and three short words",
        *[
            None,
            None,
            "",
            "",
            " \t\n\v\f\r",
            "\n\n",
            "12345 !!!",
            "one",
            "ONE",
            "a b c d",
            "a  b\tc\nD",
        ],
        *[
            "ÉÉÉÉÉÉÉÉÉÉ",
            "éééééééééé",
            "ééééééééé",
            "ééééééééé",
            "no\u00a0break space\x00",
            "no break space\x00",
        ],
        *["again " * 80, "again " * 14, "x" * 5000, "x" * 4999 + "y", "语言模型 " * 20],
        generate_prose(600, 20_000),
    ]
    rows = [(3 * (7 * i % len(texts)) - 20, text) for i, text in enumerate(texts)]
    duplicate = generate_prose(700, 60)
    return [
        *rows,
        rows[3],
        (rows[4][0], base_texts[5]),
        (None, base_texts[6]),
        (None, duplicate),
        (None, duplicate),
        (None, None),
    ]


def edge_case_documents() -> list[tuple]:
    labels = [("xx", "first", 0), ("xx", "second", None), (None, None, 7)]
    return [(*row, *labels[len(row[1] or "") % 3]) for row in edge_case_texts()]


def edge_case_pages() -> list[tuple]:
    page = f"<nav><a href='//b.org'>B</a></nav><article><h1>Title</h1><p>{generate_prose(1, 40)}</p></article>"
    return [
        (1, "http://a.org/", page),
        (1, "http://a.org/", page),
        (None, None, None),
        (2, "", ""),
        (3, "x", "<"),
    ]


def create_texts_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_df(spark, TEXTS_SCHEMA, rows)


def with_clashing_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add ``PASSTHROUGH_COLUMNS`` and columns named after an operator's outputs, each filled with its own name."""
    return df.select(
        "*",
        *[lit(name).alias(name) for name in (*PASSTHROUGH_COLUMNS, *output_columns)],
    )


def assert_passthrough_columns_preserved(rows: list) -> None:
    assert rows and all(len(set(row.__fields__)) == len(row) for row in rows)
    assert all(row[name] == name for row in rows for name in PASSTHROUGH_COLUMNS)


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, ())),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def run_corpus_sql(data_dir: str, sql: str) -> list[tuple]:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return connection.sql(sql).fetchall()
