"""Tests for CSV field splitting, using Python's `csv` reader as the reference."""

import csv
from itertools import product

from pyspark.sql import functions as F

from matchcast.functions.csv_text import split_fields, unquote


def parse_fields(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    return dict(
        df.select("line", F.transform(split_fields(F.col("line")), unquote)).collect()
    )


def parse_line_strictly(line):
    """Return the line's fields if they round-trip under standard CSV quoting, otherwise None."""
    fields = next(csv.reader([line]))
    quoting_variants = [
        ['"' + field.replace('"', '""') + '"']
        + ([] if set(field) & set('",') else [field])
        for field in fields
    ]
    return fields if line in map(",".join, product(*quoting_variants)) else None


def test_all_short_lines_are_parsed_or_rejected_correctly(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a,"', repeat=length)
    ]
    assert parse_fields(spark, lines) == {
        line: parse_line_strictly(line) for line in lines
    }


def test_large_fields_and_lines_are_not_truncated(spark):
    wide_line = ",".join(['"x"'] * 20_000)
    long_line = '"' + 'ab""' * 50_000 + '",z'
    assert parse_fields(spark, [wide_line, long_line]) == {
        wide_line: ["x"] * 20_000,
        long_line: ['ab"' * 50_000, "z"],
    }
