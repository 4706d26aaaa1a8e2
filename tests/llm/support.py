"""Helpers for generating synthetic text and small test tables."""

import random

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

SYLLABLES = {
    "en": "the ing er an wh ly st ou ea ght".split(),
    "de": "sch ein ung ü ber keit ach zu ß er".split(),
    "es": "ción ñ os que ra ll ado í ue an".split(),
}


def random_words(seed, count, language="en"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def random_text(seed, count, language="en"):
    return " ".join(random_words(seed, count, language))


def make_arrow_table(rows, schema=DOCUMENTS_SCHEMA):
    """Build an Arrow table from tuples, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    return spark.createDataFrame(make_arrow_table(rows, schema)).coalesce(3)


def collect_by_id(df, id_col="doc_id"):
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[id_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def ascii_lower(text):
    return (text or "").encode().lower().decode()
