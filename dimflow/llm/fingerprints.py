"""I-Match document fingerprints over randomised subsets of a lexicon.

The lexicon holds the terms whose inverse document frequency lies in a chosen
band: neither words that say nothing about a text nor names that one text
alone uses. A fingerprint hashes a text's sorted distinct lexicon terms, then
those in each of several random subsets of the lexicon. A small edit changes
the whole hash, but leaves subsets that hold none of the changed terms alone.

Subsets come in four densities, so that short and long texts each have subsets
that hold about one of their terms.

A term has to occur in a thousandth of all documents to be in the lexicon, so
the lexicon has at most a thousand times as many terms as an average document,
however large the corpus. It is kept as a bitmap of fixed size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.llm.bitmaps import bitmap, let, may_hold, words_of

RARE, COMMON = 1 / 1000, 1 / 10  # shares of documents that bound the band
BITS = 23
SUBSETS = 16  # of each density
DENSITIES = 4  # a quarter of the lexicon, a sixteenth, and so on
WIDTH = 4  # hexadecimal digits of a subset's hash
NONE = "-" * WIDTH
LEAST_FILLED = 8  # subsets that a density needs for a full say in a likeness


def _terms(text: Column) -> Column:
    return F.array_distinct(F.transform(words_of(text), lambda w: F.xxhash64(w)))


def band_lexicon(docs: DataFrame, text_column: str = "text", rare: float = RARE, common: float = COMMON) -> Column:
    """The terms that occur in a share of all documents between ``rare`` and ``common``.

    Add it to a table as a column before ``fingerprint`` uses it.
    """
    total = docs.agg(F.count("*")).scalar()
    counts = docs.select(F.explode(_terms(F.col(text_column))).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    return bitmap(counts.where((F.col("n") >= rare * total) & (F.col("n") <= common * total)), "term", BITS)


def _short(terms: Column) -> Column:
    return F.when(F.size(terms) == 0, NONE).otherwise(
        F.lpad(F.lower(F.hex(F.xxhash64(terms).bitwiseAND(F.lit(16 ** WIDTH - 1)))), WIDTH, "0"))


def _subset(terms: Column, number: Column) -> Column:
    """Hashes of the terms in subset ``number`` at every density, from dense to sparse."""
    def inside(part: Column, density: int) -> Column:
        return F.filter(part, lambda t: F.xxhash64(t, number).bitwiseAND(F.lit(4 ** density - 1)) == 0)

    def deeper(part: Column, density: int) -> Column:
        if density > DENSITIES:
            return F.lit("")
        return let(inside(part, density), lambda own: F.concat(_short(own), deeper(own, density + 1)))

    return deeper(terms, 1)


def fingerprint(text: Column, lexicon: Column) -> Column:
    """The fingerprint of a text: 16 digits for all its lexicon terms, then its subsets' hashes.

    Equal texts have equal fingerprints. A text without lexicon terms is
    fingerprinted by all its words. NULL, empty and wordless texts share one.
    """
    def chosen(terms: Column) -> Column:
        return let(F.filter(terms["all"], lambda t: may_hold(terms["lexicon"], t, BITS)),
                   lambda band: F.array_sort(F.when(F.size(band) > 0, band).otherwise(terms["all"])))

    own = let(F.struct(_terms(F.coalesce(text, F.lit(""))).alias("all"), lexicon.alias("lexicon")), chosen)
    return let(own, lambda terms: F.concat(
        F.lpad(F.lower(F.hex(F.xxhash64(terms))), 16, "0"),
        F.array_join(F.transform(F.sequence(F.lit(1), F.lit(SUBSETS)), lambda k: _subset(terms, k)), "")))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; 1 only if their lexicon terms are the same.

    At each density, the share of equal hashes among the subsets that either
    text has terms in; the highest density's share counts.
    """
    def at(density: int) -> Column:
        places = F.sequence(F.lit(17 + density * WIDTH), F.lit(17 + (SUBSETS - 1) * DENSITIES * WIDTH + density * WIDTH),
                            F.lit(DENSITIES * WIDTH))
        pairs = F.transform(places, lambda p: F.struct(F.substr(a, p, F.lit(WIDTH)).alias("a"),
                                                       F.substr(b, p, F.lit(WIDTH)).alias("b")))
        filled = F.filter(pairs, lambda p: (p["a"] != NONE) | (p["b"] != NONE))
        return let(filled, lambda f: F.size(F.filter(f, lambda p: p["a"] == p["b"]))
                   / F.greatest(F.size(f), F.lit(LEAST_FILLED)))

    return F.when(a == b, 1.0).otherwise(F.greatest(*[at(d) for d in range(DENSITIES)]))
