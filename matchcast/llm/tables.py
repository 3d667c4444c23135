"""Corpus table schemas. Columns are selected by name and extra columns are ignored."""

from pyspark.sql import DataFrame, SparkSession

from matchcast.sources.inputs import Inputs, Source
from matchcast.sources.schemas import TableSchema

DOCUMENTS = TableSchema(
    "documents",
    {
        "doc_id": "long",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "long",
    },
)
LABELS = TableSchema("labels", {"doc_id": "long", "toxic": "int"})
EMBEDDINGS = TableSchema("embeddings", {"vec_id": "long", "embedding": "array<double>"})
PAGES = TableSchema("pages", {"page_id": "long", "url": "string", "html": "string"})


def read(spark: SparkSession, source: Source, schema: TableSchema) -> DataFrame:
    """Read one table from a corpus directory."""
    return Inputs(spark, source).table(schema)
