"""Document fingerprints for paragraph-level diffs between two versions.

A paragraph is a non-blank line with surrounding whitespace trimmed. A fingerprint is a small
invertible Bloom lookup table of the digests of a text's distinct paragraphs. Everything here uses
built-in row-level Spark expressions, so there are no shuffles or Python UDFs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.errors import InputError
from matchcast.llm import bloom_table
from matchcast.llm.bloom_table import let

# Cells per subtable. At this width, fingerprints alone can decode about 15 differing paragraphs.
DEFAULT_WIDTH = 8

_WIDTH_GROWTH_FACTOR = 4
_MAX_RETRIES = 12


def paragraph_digests(text: Column) -> Column:
    """Return the 64-bit digests of the distinct paragraphs. Null or blank text has none."""
    digests = F.transform(_trimmed_lines(text), lambda line: F.xxhash64(line))
    return F.array_except(digests, F.array(F.xxhash64(F.lit(""))))


def paragraphs_for_digests(digests: Column, text: Column) -> Column:
    """Return the distinct paragraphs whose digest is in `digests`, in document order."""
    matched = F.filter(
        _trimmed_lines(text), lambda line: F.array_contains(digests, F.xxhash64(line))
    )
    return F.array_distinct(matched)


def sketch(text: Column) -> Column:
    """Return a struct of the text's Bloom `table` and the `digests` needed to build wider ones."""
    return let(
        paragraph_digests(text),
        lambda digests: F.struct(
            bloom_table.build_table(digests, F.lit(DEFAULT_WIDTH)).alias("table"),
            digests.alias("digests"),
        ),
    )


def fingerprint(text_sketch: Column) -> Column:
    """Serialize a sketch's table. Texts with the same paragraphs have the same fingerprint."""
    return bloom_table.serialize_table(text_sketch["table"])


def diff_sketches(old: Column, new: Column) -> Column:
    """Diff two sketch columns by subtracting their tables and peeling the result.

    Returns a struct with the sorted digests of the `removed` and `added` paragraphs, the number of
    `cells` used, and `likeness`, the Jaccard similarity of the paragraph sets (1 if both are
    empty). If peeling fails, both tables are rebuilt at four times the width and it is retried.
    """

    def try_decode(acc: Column, width: Column) -> Column:
        def get_table(text_sketch: Column) -> Column:
            resized = bloom_table.build_table(text_sketch["digests"], width)
            return F.when(width == DEFAULT_WIDTH, text_sketch["table"]).otherwise(
                resized
            )

        tables = F.transform(F.array(old, new), get_table)
        diff_table = let(tables, lambda pair: bloom_table.subtract(pair[0], pair[1]))
        peeled = F.struct(
            bloom_table.peel(diff_table, width).alias("listed"), width.alias("width")
        )
        return F.when(acc["listed"].isNull(), peeled).otherwise(acc)

    def summarize(acc: Column) -> Column:
        return _summary(acc["listed"], F.size(old["digests"]), acc["width"])

    widths = F.lit(
        [
            DEFAULT_WIDTH * _WIDTH_GROWTH_FACTOR**attempt
            for attempt in range(_MAX_RETRIES + 1)
        ]
    )
    initial = F.lit(None).cast(f"struct<listed:{bloom_table.TABLE_TYPE},width:int>")
    return F.aggregate(widths, initial, try_decode, summarize)


def compare_versions(df: DataFrame, old: str, new: str) -> DataFrame:
    """Add `old_fingerprint`, `new_fingerprint` and the `diff_sketches` fields for two text columns.

    Rows are compared independently and null is treated as empty text. Existing columns with these
    names are overwritten.
    """

    def compare_sketches(sketches: Column) -> Column:
        diff = diff_sketches(sketches[0], sketches[1])
        diff = diff.withField("old_fingerprint", fingerprint(sketches[0]))
        return diff.withField("new_fingerprint", fingerprint(sketches[1]))

    diff_array = F.transform(
        F.array(F.transform(F.array(old, new), sketch)), compare_sketches
    )
    return _with_struct_fields(df, diff_array)


def add_fingerprints(
    docs: DataFrame, text: str = "text", width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Add or overwrite a serialized `fingerprint` column. Null is treated as empty text.

    Two fingerprints can decode up to about `2 * width` differing paragraphs, regardless of text
    length.
    """
    if width < 1:
        raise InputError(f"a fingerprint's width must be at least 1, not {width}")
    table = bloom_table.build_table(paragraph_digests(F.col(text)), F.lit(width))
    return docs.withColumn("fingerprint", bloom_table.serialize_table(table))


def compare_fingerprints(df: DataFrame, old: str, new: str) -> DataFrame:
    """Add the `diff_sketches` fields from two stored fingerprint columns, without the texts.

    The fields are null if either fingerprint is null, the widths differ, or the diff is too large
    to decode at that width. Such rows need wider fingerprints. Existing columns with these names
    are overwritten.
    """

    def compare_tables(tables: Column) -> Column:
        old_table, new_table = tables[0], tables[1]
        width = (F.size(old_table) / bloom_table.NUM_SUBTABLES).cast("int")

        def summarize(entries: Column) -> Column:
            summary = _summary(entries, bloom_table.key_count(old_table), width)
            return F.when(entries.isNotNull(), summary)

        peeled = bloom_table.peel(bloom_table.subtract(old_table, new_table), width)
        return F.when(
            F.array_size(old_table) == F.array_size(new_table), let(peeled, summarize)
        )

    tables = F.transform(F.array(old, new), bloom_table.from_text)
    return _with_struct_fields(df, F.transform(F.array(tables), compare_tables))


def _trimmed_lines(text: Column) -> Column:
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    return F.transform(lines, lambda line: F.btrim(line, F.lit(" \t\r")))


def _summary(entries: Column, old_paragraph_count: Column, width: Column) -> Column:
    def select_digests(count: int) -> Column:
        return F.sort_array(
            F.filter(entries, lambda entry: entry["count"] == count)["keys"]
        )

    removed = select_digests(1)
    added = select_digests(-1)
    intersection_size = old_paragraph_count - F.size(removed)
    union_size = old_paragraph_count + F.size(added)
    return F.struct(
        F.when(union_size == 0, 1.0)
        .otherwise(intersection_size / union_size)
        .alias("likeness"),
        removed.alias("removed"),
        added.alias("added"),
        (bloom_table.NUM_SUBTABLES * width).alias("cells"),
    )


def _with_struct_fields(df: DataFrame, struct_array: Column) -> DataFrame:
    """Expand a one-element struct array into columns, overwriting any with the same names.

    The struct is evaluated only once per row.
    """
    expanded_df = df.select("*", F.inline(struct_array))
    fields = expanded_df.columns[len(df.columns) :]
    return expanded_df.drop(
        *[df[name] for name in df.columns if name.lower() in fields]
    )
