"""Small synthetic text corpora for tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})

SYLLABLES = {
    "north": ["sk", "al", "fjor", "d", "en", "ø", "ste", "i", "vik", "u"],
    "south": ["la", "ci", "ón", "do", "ma", "que", "ro", "ta", "es", "p"],
    "east": ["ж", "ко", "ва", "ни", "ст", "ра", "ло", "е", "ть", "я"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "1234 ... !!!",
    "nul\x00inside and a\x1cseparator",
    "no\xa0break\u2003space\x85and\u3000 others \u2028\n",
    "emoji 😀👍🏽 and 中文没有空格",
    "İstanbul ΣΟΦΟΣ Straße e\u0301 \u0301",
    "it's we'LL 're'd ''s",
    "line one\r\n\r\n  line two  \n\n\nline one\n",
]


def words(count, seed, language="north"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(count, seed, language="north"):
    return " ".join(words(count, seed, language))


def table(rows, schema=DOCUMENTS_SCHEMA):
    """Build an Arrow table from tuples in schema order. Omitted trailing columns are null."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, r, strict=False)) for r in rows], schema
    )


def documents(spark, rows):
    return spark.createDataFrame(table(rows))


def numbered(spark, texts):
    return documents(spark, enumerate(texts))


def write_corpus(folder, rows, labels=()) -> str:
    pq.write_table(table(rows), folder / "documents.parquet")
    pq.write_table(table(labels, LABELS_SCHEMA), folder / "labels.parquet")
    return str(folder)


def with_conflicting_columns(df, *names):
    """Add string columns that collide with an operator's own, plus one with a dot in its name."""
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in (*names, "odd.name")])
