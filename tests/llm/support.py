"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score predicted lang_pred label terms row key draw fingerprint component_id root rows size copies "
    "spans item_ids n_hit clean_text notices labels host path rule vector rank payload name guess copy_no"
).split()


def _to_arrow_table(table_name, rows):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark, table_name, rows):
    """Create a DataFrame from tuples using the table's schema. Omitted trailing columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), StructType.fromDDL(SCHEMAS[table_name])
    )


def make_documents(spark, texts):
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return table(spark, "documents", list(enumerate(texts)))


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))


def write_corpus(folder, **tables):
    """Write every corpus table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def generate_text(seed, n_words, syllables="ka lo mi ne su ta ri po"):
    """Generate reproducible synthetic text from random syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def reference_tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
