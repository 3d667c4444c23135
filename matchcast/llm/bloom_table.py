"""Invertible Bloom lookup tables as column expressions (Goodrich and Mitzenmacher, 2011).

A table is an array of cells in three equal subtables, and a 64-bit key hashes to one cell in each.
A cell stores a signed key `count`, the XOR of its `keys`, and the XOR of their checksums, `checks`.
Subtracting two tables cancels their common keys. A key can be recovered from a singleton cell, and
removing it from its other cells exposes more singletons (peeling).
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_SUBTABLES = 3
MAX_PEELING_ROUNDS = 16

_CELL_TYPE = "struct<count:int,keys:bigint,checks:int>"
TABLE_TYPE = f"array<{_CELL_TYPE}>"
_LOW_BITS_MASK = 2**32 - 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` so it is evaluated once, however often `body` and its lambdas reference it."""
    return F.transform(F.array(value), body)[0]


def build_table(keys: Column, width: Column) -> Column:
    """Build a table from distinct keys, with `width` cells per subtable."""
    empty = F.array_repeat(
        _make_cell(F.lit(0), F.lit(0), F.lit(0)).cast(_CELL_TYPE), NUM_SUBTABLES * width
    )
    return let(
        _singleton_cells(keys, 1),
        lambda singletons: _combined(empty, singletons, width, 1),
    )


def subtract(table: Column, other: Column) -> Column:
    """Return the table of the symmetric difference. Keys only in `other` have a count of -1."""
    return F.zip_with(table, other, lambda left, right: _add_cells(left, right, -1))


def peel(table: Column, width: Column) -> Column:
    """Recover a table's keys as cells with a count of 1 or -1, or null if it is overloaded."""

    def find_singletons(cells: Column, count: int) -> Column:
        def is_singleton(cell: Column) -> Column:
            return (cell["count"] == count) & (cell["checks"] == F.hash(cell["keys"]))

        # Spark deduplicates numbers by hashing, but structs by pairwise comparison.
        return _singleton_cells(
            F.array_distinct(F.filter(cells, is_singleton)["keys"]), count
        )

    def make_state(cells: Column, recovered: Column) -> Column:
        return let(
            cells,
            lambda remaining: F.struct(
                remaining.alias("cells"),
                F.concat(
                    find_singletons(remaining, 1), find_singletons(remaining, -1)
                ).alias("singles"),
                recovered.alias("found"),
            ),
        )

    def remove_singletons(state: Column, _: Column) -> Column:
        remaining = _combined(state["cells"], state["singles"], width, -1)
        next_state = make_state(remaining, F.concat(state["found"], state["singles"]))
        return F.when(F.size(state["singles"]) > 0, next_state).otherwise(state)

    def finalize(state: Column) -> Column:
        empty_cell = _make_cell(F.lit(0), F.lit(0), F.lit(0)).cast(_CELL_TYPE)
        return F.when(
            F.forall(state["cells"], lambda cell: cell == empty_cell), state["found"]
        )

    rounds = F.sequence(F.lit(1), F.lit(MAX_PEELING_ROUNDS))
    initial_state = make_state(table.cast(TABLE_TYPE), F.array().cast(TABLE_TYPE))
    return F.aggregate(rounds, initial_state, remove_singletons, finalize)


def serialize_table(table: Column) -> Column:
    """Serialize cells as colon-separated hexadecimal `count.keys.checks`. Empty cells are blank."""

    def serialize_cell(cell: Column) -> Column:
        fields = [F.hex(cell[name].cast("long")) for name in ("count", "keys")]
        checksum = F.hex(cell["checks"].cast("long").bitwiseAND(_LOW_BITS_MASK))
        return F.when(
            cell["count"] != 0, F.concat_ws(".", *fields, checksum)
        ).otherwise("")

    return F.array_join(F.transform(table, serialize_cell), ":")


def from_text(text: Column) -> Column:
    """Deserialize a table written by `serialize_table`."""

    def parse_cell(cell_text: Column) -> Column:
        fields = F.split(F.when(cell_text == "", "0.0.0").otherwise(cell_text), r"\.")
        count, keys, checksum = (
            F.conv(fields[i], 16, -10).cast("long") for i in range(3)
        )
        return _make_cell(
            count, keys, F.shiftright(F.shiftleft(checksum, 32), 32)
        ).cast(_CELL_TYPE)

    return F.transform(F.split(text, ":"), parse_cell)


def key_count(table: Column) -> Column:
    """Return the number of keys in a table."""
    return (
        F.aggregate(table["count"], F.lit(0), lambda acc, x: acc + x) / NUM_SUBTABLES
    ).cast("int")


def _make_cell(count: Column, keys: Column, checksum: Column) -> Column:
    return F.struct(count.alias("count"), keys.alias("keys"), checksum.alias("checks"))


def _singleton_cells(keys: Column, count: int) -> Column:
    return F.transform(keys, lambda key: _make_cell(F.lit(count), key, F.hash(key)))


def _add_cells(cell: Column, other: Column, sign: int) -> Column:
    return _make_cell(
        cell["count"] + sign * other["count"],
        cell["keys"].bitwiseXOR(other["keys"]),
        cell["checks"].bitwiseXOR(other["checks"]),
    )


def _combined(table: Column, singletons: Column, width: Column, sign: int) -> Column:
    """Insert singleton keys into their cells (`sign` = 1) or delete them (`sign` = -1).

    Each (cell, key) entry is packed into a long, with the cell index in the high 32 bits and the
    key's 1-based position in `singletons` in the low 32. A single sort, with sentinels before and
    after every cell, groups the entries by cell and avoids a scan per cell.
    """

    def pack_entries(singleton: Column, position: Column) -> Column:
        cell_indices = [
            subtable * width
            + F.pmod(F.xxhash64(singleton["keys"], F.lit(subtable)), width)
            for subtable in range(NUM_SUBTABLES)
        ]
        return F.array(
            *[F.shiftleft(index, 32) + position + 1 for index in cell_indices]
        )

    def apply_entries(entries: Column, offsets: Column) -> Column:
        def apply_entry(cell: Column, position: Column) -> Column:
            return _add_cells(
                cell, singletons[entries[position].bitwiseAND(_LOW_BITS_MASK) - 1], sign
            )

        def update_cell(cell: Column, index: Column) -> Column:
            # A slice would copy the entire `entries` array for every cell.
            positions = F.sequence(offsets[index] + 1, offsets[index + 1] - 1)
            is_unchanged = offsets[index + 1] == offsets[index] + 1
            return F.when(is_unchanged, cell).otherwise(
                F.aggregate(positions, cell, apply_entry)
            )

        return F.transform(table, update_cell)

    def find_sentinels(entries: Column) -> Column:
        positions = F.sequence(F.lit(0), F.size(entries) - 1)
        return F.filter(positions, lambda i: entries[i].bitwiseAND(_LOW_BITS_MASK) == 0)

    sentinels = F.sequence(
        F.lit(0).cast("long"), NUM_SUBTABLES * width * 2**32, F.lit(2**32)
    )
    sorted_entries = F.sort_array(
        F.concat(sentinels, F.flatten(F.transform(singletons, pack_entries)))
    )
    return let(
        sorted_entries,
        lambda entries: let(
            find_sentinels(entries), lambda offsets: apply_entries(entries, offsets)
        ),
    )
