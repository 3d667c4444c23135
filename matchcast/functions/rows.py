"""Helpers for exploding one row into multiple rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def struct_array(variants: Iterable[Mapping[str, Column]]) -> Column:
    """Build an array with one struct per variant. All variants must have the same field names."""
    structs = [
        F.struct(*[value.alias(name) for name, value in variant.items()])
        for variant in variants
    ]
    return F.array(*structs)


def explode_variants(variants: Iterable[Mapping[str, Column]]) -> Column:
    """Generate one row per variant. Unlike a union of selects, this scans the input only once."""
    return F.inline(struct_array(variants))
