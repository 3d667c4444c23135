"""Queries that run each corpus operator on a full input table and return an auditable result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.llm import fingerprints, tables
from matchcast.llm.batches import text_or_empty
from matchcast.llm.bpe import BytePairCodec
from matchcast.llm.language_id import LanguageModel
from matchcast.llm.mixing import plan_mix, cyclic_source_weights
from matchcast.llm.near_duplicates import DuplicateSettings, find_near_duplicates
from matchcast.llm.neighbours import VectorIndex
from matchcast.llm.ranges import KeyOrder
from matchcast.llm.sharding import assign_shards
from matchcast.llm.token_files import read_token_files, write_token_files
from matchcast.llm.tokenizer_files import read_tokenizer_definition
from matchcast.llm.toxicity import ToxicityModel
from matchcast.llm.url_filter import ALLOW, BLOCK, classify_urls, build_rule_table
from matchcast.sources.inputs import Source
from matchcast.sources.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1

NEIGHBOURS = 20
QUERY_EVERY = 20
SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
TOXIC_FROM = 0.5

URL_RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)


def nearest_neighbours(spark: SparkSession, source: Source) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding with an id divisible by 20."""
    embeddings = tables.read(spark, source, tables.EMBEDDINGS)
    queries = embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return VectorIndex.build(embeddings).search(queries, NEIGHBOURS)


def edit_fingerprints(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each document's fingerprint with those of an edited copy and of the next document.

    The next document is taken in descending id order, wrapping around at the end. The edited copy
    replaces the last third of the text with the start of the next document.
    """
    docs = tables.read(spark, source, tables.DOCUMENTS)
    docs = docs.select("doc_id", text_or_empty("text").alias("text"))
    pairs = KeyOrder(docs, "doc_id", "text").with_previous("text", "next")
    pairs = pairs.withColumn("n_chars", F.length("text"))
    edit_length = F.expr("int(n_chars div 3)")
    edited_text = F.concat(
        F.left("text", F.col("n_chars") - edit_length), F.left("next", edit_length)
    )
    versions = pairs.withColumn("edited", edited_text).withColumn(
        "sketches", F.transform(F.array("text", "edited", "next"), fingerprints.sketch)
    )
    sketches = F.col("sketches")
    similarities = F.transform(
        F.slice(sketches, 2, 2),
        lambda other: fingerprints.diff_sketches(sketches[0], other)["likeness"],
    )
    return versions.withColumn("near", similarities).select(
        "doc_id",
        F.col("n_chars").cast("long"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.fingerprint(sketches[0]).alias("fingerprint"),
        fingerprints.fingerprint(sketches[1]).alias("edited_fingerprint"),
        F.col("near")[0].alias("near_edited"),
        F.col("near")[1].alias("near_next"),
    )


def toxicity_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score every document's toxicity with a model fitted on the 80% training split."""
    docs = tables.read(spark, source, tables.DOCUMENTS).select("doc_id", "text")
    train_labels = tables.read(spark, source, tables.LABELS).filter(~_is_held_out())
    predicted = (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    scored = ToxicityModel.fit(docs, train_labels).score(docs)
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def url_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Allow or block each page by `URL_RULES`, falling back to its host's propagated trust."""
    pages = tables.read(spark, source, tables.PAGES)
    classified = classify_urls(pages, build_rule_table(spark, URL_RULES), key="page_id")
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def near_duplicate_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    settings = DuplicateSettings(shingle_words=3, similarity=0.85)
    return find_near_duplicates(tables.read(spark, source, tables.DOCUMENTS), settings)


def source_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix weighted by `SOURCE_WEIGHTS`."""
    docs = tables.read(spark, source, tables.DOCUMENTS)
    mix_plan = plan_mix(docs, cyclic_source_weights(docs, SOURCE_WEIGHTS))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def token_offsets(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each one's offset and token id checksum.

    Without `output_dir`, the files go to a scratch directory that lasts until the application ends.
    """
    output_path = output_dir or new_scratch_path(spark)
    definition = read_tokenizer_definition(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        tables.read(spark, source, tables.DOCUMENTS), output_path, definition, END_ID
    )
    return read_token_files(spark, output_path, packed=True).select(
        F.col("key").alias("doc_id"),
        "start",
        "n_tokens",
        F.crc32("ids").alias("ids_crc32"),
    )


def shard_slots(spark: SparkSession, source: Source) -> DataFrame:
    """Shuffle documents into eight shards of equal row count; return shard, slot and checksum."""
    docs = tables.read(spark, source, tables.DOCUMENTS).select("doc_id", "text")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return assign_shards(docs, SHARDS).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def bpe_round_trip(
    spark: SparkSession, source: Source, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its ids and decoded text."""
    docs = tables.read(spark, source, tables.DOCUMENTS).select("doc_id", "text")
    codec = BytePairCodec(read_tokenizer_definition(BYTE_TOKENIZER, tokenizer_dir))
    return codec.round_trip(docs).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, source: Source) -> DataFrame:
    """Predict every document's language with a model fitted on the 80% training split."""
    docs = tables.read(spark, source, tables.DOCUMENTS)
    predictions = LanguageModel.fit(docs.filter(~_is_held_out())).identify(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def _is_held_out() -> Column:
    """Flag a deterministic 20% holdout split. Documents with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)
