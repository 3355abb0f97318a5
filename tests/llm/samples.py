"""Synthetic texts and tables for the tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE ",
    "two words joined by\x1cspaces\x85that are not ASCII",
    "Ünïcödé İ ß 漢字 😀 \x00 é",
    "a line\r\na line\r\n \n \na line\n",
    "#*$%&|<> " * 12,
    "1234 5678 !!!",
    "x" * 200_000,
    "echo " * 3000,
]

_SYLLABLES = {
    "en": "th er on an re he in ed nd ing tion ly wh sh",
    "de": "sch ein ung ch keit ge ber lich tz ä ü ver pf",
    "fi": "aa kk uu ssa llä nen mi ja yy ko va tä hä",
}


def prose(rng: random.Random, num_words: int, lang: str = "en") -> list[str]:
    syllables = _SYLLABLES[lang].split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def edited(rng: random.Random, words: list[str], num_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    result = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(result))
        result[index : index + rng.randint(0, 1)] = prose(
            rng, rng.randint(0 if len(result) > 1 else 1, 1)
        )
    return result


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    records = [
        dict(
            zip(DOCUMENT_SCHEMA.names, row),
            n_chars=None if row[1] is None else len(row[1]),
        )
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def add_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's internal or output columns, plus a dotted name."""
    return df.selectExpr(
        "*", *(f"'mine' as `{name}`" for name in [*names.split(), "odd.name"])
    )
