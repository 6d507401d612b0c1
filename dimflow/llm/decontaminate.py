"""Find benchmark items inside documents, word for word or slightly changed.

Documents are read in windows as long as the items. Only windows that share at
least one shingle of five words with an item can be similar to one, so only
those are fingerprinted, each aligned with the place of the shared shingle.

A window's SimHash is looked up in an index of the items' SimHashes, cut into
one block more than the allowed distance: two fingerprints within that distance
agree in at least one block, so none is missed. Candidates are confirmed by the
exact similarity of their shingles, plain or weighted, whichever is higher. By
weight, a shingle that items of different wording share, such as the stem of a
question, counts less.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.llm.bitmaps import bitmap, let, may_hold, words_of
from dimflow.sources.files import checkpoint_dir

WIDTH = 5
SHORTEST = 3  # words of an item that is found inside a text; shorter ones say too little
SIMILARITY = 0.8
RADIUS = 20  # sets of this similarity differ in 10 of 64 bits on average, and in more than 20 once in 3,000 cases
FILTER_BITS = 22
BROADCAST_SHINGLES = 1_000_000  # of the benchmark, about 40 bytes each


def _shingles(words: Column, width: int = WIDTH) -> Column:
    """Hashes of ``width`` words each, in order; of all words if there are fewer."""
    return let(words, lambda w: F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - width, F.lit(0))),
                    lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)]))))


def _simhash(shingles: Column) -> Column:
    """64 bits, each what most shingles have there."""
    def votes(bit: Column) -> Column:
        return F.aggregate(shingles, F.lit(0), lambda total, s: total + F.getbit(s, bit).cast("int"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("bigint"), lambda bits, b: F.shiftleft(bits, 1)
                       .bitwiseOR((2 * votes(b) > F.size(shingles)).cast("bigint")))


def _blocks(simhash: Column) -> Column:
    """The ``RADIUS + 1`` blocks of a fingerprint, each with its number."""
    edges = [64 * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    return F.array(*[F.struct(F.lit(k).alias("block"),
                              F.shiftrightunsigned(simhash, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("bits"))
                     for k, (a, b) in enumerate(zip(edges, edges[1:]))])


def _similarity(window: Column, item: Column) -> Column:
    """Shared part of all shingles, by number or by weight; those that the item lacks weigh as much as its own on average."""
    def weight(part: Column) -> Column:
        return F.aggregate(part, F.lit(0.0), lambda total, s: total + s["weight"])

    def higher(held: Column) -> Column:
        total = F.size(item) + F.size(window) - F.size(held)
        return F.greatest(F.size(held) / total, weight(held) / weight(item) * F.size(item) / total)

    return let(F.filter(item, lambda s: F.array_contains(window, s["shingle"])), higher)


def benchmark_leaks(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    item_column: str = "item_id", item_text: str = "text",
                    similarity: float = SIMILARITY) -> DataFrame:
    """(id, item, similarity, start, words): the best window for every item that a document holds.

    ``start`` is the window's first word, from 0, and ``words`` its length.
    Case, punctuation and white space make no difference.

    An item of three or four words is found where a text holds exactly these
    words in a row, and a shorter one only where it is a whole text.
    Texts without words hold no item, and items without words are in no text.
    A row with a NULL id is reported with a NULL id. Rows that repeat an id are
    reported once for each item. Other columns are ignored. An empty table on
    either side gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    known = (items.select(F.col(item_column).alias("item"), words_of(F.col(item_text)).alias("w")).where(F.size("w") > 0)
             .select("item", F.xxhash64("w").alias("wording"), F.size("w").alias("words"), _shingles(F.col("w")).alias("s")))
    wordings = known.drop("item").dropDuplicates(["wording"]).checkpoint()
    places = wordings.select("wording", "words", F.posexplode("s").alias("offset", "shingle")).checkpoint()
    weights = places.groupBy("shingle").agg((1 / F.count_distinct("wording")).alias("weight"))
    weighed = (places.select("wording", "shingle").distinct().join(weights, "shingle").groupBy("wording")
               .agg(F.collect_list(F.struct("shingle", "weight")).alias("held")))
    index = (wordings.select("wording", "words", _simhash(F.col("s")).alias("print"))
             .join(weighed, "wording").checkpoint())

    cells = bitmap(places, "shingle", FILTER_BITS)
    near = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), cells.alias("cells"))
            .where(let(F.struct(_shingles(words_of(F.col("text"))).alias("s"), F.col("cells")),
                       lambda x: F.exists(x["s"], lambda s: may_hold(x["cells"], s, FILTER_BITS))))
            .select("id", F.xxhash64("id", "text").alias("row"), words_of(F.col("text")).alias("w"))
            .dropDuplicates(["row"]).checkpoint())
    # A window is compared only with the items whose shingle opened it: all others have none in common.
    seeds = places.select("shingle", "offset", "words", "wording").distinct()
    if seeds.count() <= BROADCAST_SHINGLES:
        seeds = F.broadcast(seeds)
    opened = (near.select("row", F.posexplode(_shingles(F.col("w"))).alias("place", "shingle")).join(seeds, "shingle")
              .select("row", F.greatest(F.col("place") - F.col("offset"), F.lit(0)).alias("start"), "words", "wording")
              .distinct().checkpoint())
    starts = opened.select("row", "start", "words").distinct()
    windows = (near.join(starts, "row")
               .select("row", "id", "start", "words", _shingles(F.slice("w", F.col("start") + 1, F.col("words"))).alias("s"))
               .select("row", "id", "start", "words", F.array_distinct("s").alias("s"), _simhash(F.col("s")).alias("print"))
               .checkpoint())

    blocks = index.select("wording", F.col("print").alias("other"), F.explode(_blocks(F.col("print"))).alias("b"))
    close = (windows.select("row", "start", "words", "print").join(opened, ["row", "start", "words"])
             .withColumn("b", F.explode(_blocks(F.col("print")))).join(blocks, ["wording", "b"])
             .where(F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= RADIUS)
             .select("row", "start", "words", "wording").distinct())
    found = (close.join(windows, ["row", "start", "words"]).join(index.select("wording", "held"), "wording")
             .withColumn("similarity", _similarity(F.col("s"), F.col("held"))).where(F.col("similarity") >= similarity)
             .select("id", "wording", "similarity", "start", "words"))
    for width in range(SHORTEST, WIDTH):
        short = known.where(F.col("words") == width).select("wording", "words", F.col("s")[0].alias("shingle")).distinct()
        if not short.isEmpty():
            found = found.unionByName(_exact_places(docs, id_column, text_column, short, width))
    return (found.join(known.select("item", "wording").distinct(), "wording")
            .groupBy("id", "item").agg(F.max(F.struct("similarity", -F.col("start"), "words")).alias("best"))
            .select(F.col("id").alias(id_column), F.col("item").alias(item_column), F.col("best.similarity").alias("similarity"),
                    (-F.col("best.col2")).alias("start"), F.col("best.words").alias("words")))


def _exact_places(docs: DataFrame, id_column: str, text_column: str, short: DataFrame, width: int) -> DataFrame:
    """Where texts hold all ``width`` words of a short item in a row."""
    cells = bitmap(short, "shingle", FILTER_BITS)

    def place(words: Column, i: Column) -> Column:
        # An item's only shingle is filled up with NULLs, as those of all texts of fewer than ``WIDTH`` words.
        return F.struct(i.alias("start"), F.xxhash64(*[F.get(words, i + k) for k in range(width)]).alias("shingle"))

    held = let(F.struct(words_of(F.col("text")).alias("w"), F.col("cells")), lambda x: F.filter(
        F.transform(F.sequence(F.lit(0), F.greatest(F.size(x["w"]) - width, F.lit(0))), lambda i: place(x["w"], i)),
        lambda p: may_hold(x["cells"], p["shingle"], FILTER_BITS)))
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), cells.alias("cells"))
            .select("id", F.explode(held).alias("p")).select("id", "p.start", "p.shingle").join(short, "shingle")
            .select("id", "wording", F.lit(1.0).alias("similarity"), "start", "words"))
