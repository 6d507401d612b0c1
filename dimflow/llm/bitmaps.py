"""Membership tests of hashed values inside array expressions, without a join.

A set of 64-bit hashes is kept as a bitmap in one row of longs. Its size is
fixed by the caller, whatever the size of the set; a fuller bitmap only lets
more values pass that aren't in the set.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Lower-cased words of a text: runs without white space and ASCII punctuation."""
    return F.array_remove(F.split(F.lower(text), r"[\s\p{Punct}]+"), "")


def _probe(value: Column, part: int, bits: int) -> Column:
    return F.shiftrightunsigned(value, 32 * part).bitwiseAND(F.lit((1 << bits) - 1))


def bitmap(hashes: DataFrame, column: str, bits: int) -> Column:
    """The set in ``column`` as a bitmap of ``2 ** bits`` bits, for ``may_hold``. NULLs are left out."""
    spark = hashes.sparkSession
    place = F.explode(F.array(_probe(F.col(column), 0, bits), _probe(F.col(column), 1, bits)))
    cells = (hashes.where(F.col(column).isNotNull()).select(place.alias("place"))
             .groupBy(F.shiftright("place", 6).alias("cell"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 AS int))")).alias("held")))
    return (spark.range(1 << (bits - 6)).join(cells, F.col("id") == F.col("cell"), "left")
            .agg(F.transform(F.array_sort(F.collect_list(F.struct("id", F.coalesce("held", F.lit(0)).alias("held")))),
                             lambda c: c["held"]).alias("cells")).scalar())


def may_hold(cells: Column, value: Column, bits: int) -> Column:
    """Whether the bitmap may hold ``value``; never false for a member."""
    def bit(part: int) -> Column:
        place = _probe(value, part, bits)
        return F.getbit(F.get(cells, F.shiftright(place, 6)), place.bitwiseAND(F.lit(63)).cast("int")) == 1

    return bit(0) & bit(1)
