"""Small test corpora. All texts, names and numbers are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stratafit.local import ddl_to_arrow_schema, rows_to_arrow, create_local_dataframe

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
SYLLABLES = {
    "aa": "ka ki ku ma mi mu ta ti tu na ni ra".split(),
    "bb": "sch ber ung ein lich pf tz ö ach keit".split(),
    "cc": "жи да но ст ве ли ро пу ще ть".split(),
}
EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        "\n",
        "\n\n\t \r\n",
        "x",
        "12 345",
        "?!",
        "a b c d",
        "A  B\tC\x0bD\x0cE",
    ],
    *["É é e\u0301 İ ß ΟΔΟΣ \u212a", "a\u00a0 b\u2003\u2028 c\x85  d\x1c e"],
    *["\x00\ufeff", "\U0001f6eb\U0001f3fd " * 9],
    *["it's !'s 'S we'll\n\nGo.\r\nOn  ", "a <|endoftext|>b\n <|startoftext|> <|endof"],
    "漢字かな交じり文。" * 5,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row score prediction unwanted text_hash lines dropped kept n_dropped key size columns words "
    "digest ids label place item _salt _slices _right_doc_id"
).split()


def words(n_words: int, seed: object, lang: str = "aa") -> list[str]:
    rng = random.Random(f"{seed} {lang}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_text(n_words: int, seed: object, lang: str = "aa") -> str:
    return " ".join(words(n_words, seed, lang))


def apply_random_edits(text: str, n_edits: int, seed: object) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    rng = random.Random(str(seed))
    tokens = text.split()
    for i in range(n_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.randint(0, 1)] = [f"new{seed}x{i}"] * rng.randint(0, 1)
    return " ".join(tokens)


def table(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write the tables to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        arrow_table = rows_to_arrow(tables.get(name, []), ddl_to_arrow_schema(schema))
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


FOOTER = "Kaki mutana rami tiku nanima kuta miraka tutimi nara."
BENCHMARK_ITEM = generate_text(30, "item")
CLEAN_IDS = range(60)
ORIGINAL, COPY, NEAR_COPY, LEAK, VERY_LONG, UNLABELLED = range(100, 106)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with clean documents in three languages, one per removal reason, and edge cases."""
    langs = [list(SYLLABLES)[doc_id % 3] for doc_id in CLEAN_IDS]
    rows = [
        (
            doc_id,
            generate_text(60, doc_id, lang) + f"\n{FOOTER}" * (doc_id % 6 == 0),
            lang,
        )
        for doc_id, lang in zip(CLEAN_IDS, langs)
    ]
    original = generate_text(200, "original")
    rows += [
        (ORIGINAL, original, "aa"),
        (COPY, original, "aa"),
        (NEAR_COPY, f"{original.upper()} tu", "aa"),
        (
            LEAK,
            f"{generate_text(40, 'before')} {BENCHMARK_ITEM} {generate_text(40, 'after')}",
            "aa",
        ),
        (VERY_LONG, generate_text(25_000, "long"), "aa"),
        (UNLABELLED, generate_text(50, "unlabelled", "bb"), None),
        *((-i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS, 1)),
    ]
    rng = random.Random(0)
    nan = float("nan")
    inf = float("inf")
    vectors = [[rng.randint(-3, 3) / 7 for _ in range(4)] for _ in range(120)]
    vectors += [
        None,
        [],
        [0.5],
        [1.0, None, 0.0, 0.0],
        [nan] * 4,
        [-inf, 0, 0, 0],
        [0.0] * 4,
    ] * 4
    return {
        "documents": [
            (i, text, lang, None, text and len(text) or None) for i, text, lang in rows
        ],
        "labels": [
            (doc_id, [0, 1, 1, None][doc_id % 4], None) for doc_id in range(-9, 70)
        ],
        "benchmark": [(1, BENCHMARK_ITEM), (2, None), (3, ""), (4, "a b c d")],
        "embeddings": [(25 * i, vector, None) for i, vector in enumerate(vectors, -8)],
    }
