"""Pipeline that turns raw documents into a tokenized training mix.

Every stage takes the session, the previous stage's output, and the corpus directory. All but the
last return input rows unmodified. The two filters are trained on the directory's labelled
documents, so their predictions for a text do not depend on upstream stages.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.llm import tables
from matchcast.llm.batches import text_or_empty
from matchcast.llm.bpe import BytePairCodec
from matchcast.llm.language_id import LanguageModel
from matchcast.llm.mixing import mix, cyclic_source_weights
from matchcast.llm.near_duplicates import drop_near_duplicates
from matchcast.llm.queries import BYTE_TOKENIZER, SOURCE_WEIGHTS, TOXIC_FROM
from matchcast.llm.tokenizer_files import read_tokenizer_definition
from matchcast.llm.toxicity import ToxicityModel
from matchcast.session import build_session
from matchcast.sources.outputs import Outputs
from matchcast.sources.scratch import new_scratch_path

MIN_LANGUAGE_SCORE = 0.1


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the trained languages."""
    model = LanguageModel.fit(tables.read(spark, sf_dir, tables.DOCUMENTS))
    return model.keep_identified(docs, MIN_LANGUAGE_SCORE)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are more likely toxic than not. Keep all if there are no toxic labels."""
    corpus = tables.read(spark, sf_dir, tables.DOCUMENTS)
    labels = tables.read(spark, sf_dir, tables.LABELS)
    return ToxicityModel.fit(corpus, labels).keep_clean(docs, TOXIC_FROM)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by 80% five-word shingle similarity, keeping one lowest-id row per cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so that word counts follow the source weights.

    Copies keep their `doc_id`. Null counts as a separate source, and texts with no words are
    dropped.
    """
    return mix(docs, cyclic_source_weights(docs, SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token `ids`, their count `n_tokens`, and a `lossless` round-trip flag.

    A null text has no ids. Existing columns with these names are replaced, and any `decoded`
    column is dropped.
    """
    encoded_df = BytePairCodec(read_tokenizer_definition(BYTE_TOKENIZER)).round_trip(
        docs
    )
    checks = {
        "n_tokens": F.size("ids").cast("long"),
        "lossless": F.col("decoded") == text_or_empty("text"),
    }
    return encoded_df.withColumns(checks).drop("decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet.

    Each table is written to `output_dir` under its stage name. Without `output_dir`, the tables go
    to a scratch directory that lasts only as long as the application.
    """
    outputs = Outputs(spark, output_dir or new_scratch_path(spark))
    docs = tables.read(spark, sf_dir, tables.DOCUMENTS)
    for name, stage in STAGES:
        docs = outputs.write(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "input", help="the folder that holds the tables documents and labels"
    )
    parser.add_argument("output", help="gets one table per stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.input, arguments.output)
