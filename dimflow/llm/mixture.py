"""Mix sources to target weights, counted in words.

Documents are counted by source and exact size. For each source a subset of
sizes is planned whose words add up to its target: a proportional share of
every size first, then a bounded knapsack over the words that are still
missing. Which documents of a size are taken is decided by a seeded hash.

Only sizes and hashes are shuffled, never texts. Documents of one size in one
source may be any share of the table: they are put in order by ranges.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.operators.keys import assign_keys
from dimflow.sources.files import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5
REPEATS = 2
BROADCAST_ROWS = 500_000  # of the plan, a row of 5 numbers for each source and size
KNAPSACK_WORDS = 20_000  # what is left to the knapsack when smaller sizes allow


def fill_budget(sizes: list[int], counts: list[int], budget: int) -> list[int]:
    """How many documents of each size to take so that their words come closest to ``budget``.

    Never more than ``counts``. The words left after a proportional share are
    met exactly whenever some subset of the remaining documents allows it.
    """
    whole = sum(s * c for s, c in zip(sizes, counts))
    budget = max(0, min(budget, whole))
    if not budget:
        return [0] * len(sizes)
    taken = [c * budget // whole for c in counts]
    rest = budget - sum(s * t for s, t in zip(sizes, taken))
    order = sorted((i for i in range(len(sizes)) if sizes[i] > 0), key=lambda i: -sizes[i])
    for i in order:
        more = min(counts[i] - taken[i], max(0, rest - KNAPSACK_WORDS) // sizes[i])
        taken[i] += more
        rest -= more * sizes[i]
    free = [i for i in order if taken[i] < counts[i]]
    if not rest or not free:
        return taken
    limit = rest + min(sizes[i] for i in free)
    mask, reached, steps = (1 << (limit + 1)) - 1, 1, []
    for i in reversed(free):  # small sizes first: they close most gaps
        left, chunk = min(counts[i] - taken[i], limit // sizes[i]), 1
        while left and not reached >> rest & 1:
            n = min(chunk, left)
            steps.append((i, n, reached))
            reached |= reached << n * sizes[i] & mask
            left, chunk = left - n, 2 * chunk
        if reached >> rest & 1:
            break
    below = (reached & ((1 << (rest + 1)) - 1)).bit_length() - 1
    above = reached >> (rest + 1)
    over = rest + (above & -above).bit_length() if above else None
    total = over if over is not None and over - rest < rest - below else below
    for i, n, before in reversed(steps):
        if not before >> total & 1:
            taken[i] += n
            total -= n * sizes[i]
    return taken


def _plan_source(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("size")
    target, whole = float(rows["target"].iloc[0]), int(rows["source_size"].iloc[0])
    copies = int(target // whole) if whole else 0
    rows["copies"] = copies
    rows["chosen"] = fill_budget(rows["size"].tolist(), rows["n"].tolist(), round(target - copies * whole))
    return rows[["place", "size", "copies", "chosen"]]


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", weights: tuple[int, ...] = WEIGHTS,
                share: float = SHARE, repeats: int = REPEATS, seed: int = 0) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes a document.

    Sources in code point order, NULL last, weigh ``weights`` in turn and
    share ``share`` times all words. A target stops at ``repeats`` times its
    source's words; the excess goes to the others by weight. A document is
    taken at most ``repeats`` times.

    A NULL or blank text has size 0. Rows that repeat an id and a text are
    taken together. Columns of ``docs`` with the names above are replaced. An
    empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    added = ["size", "source_size", "target", "copies"]
    own = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in added or c in (id_column, text_column, source_column)],
                      F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("__size"),
                      F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column)).alias("__draw"))
    sized = own.select(F.col(source_column).alias("source"), F.col("__size").alias("size"),
                       F.col("__draw").alias("draw")).checkpoint()
    # One row for each source: small enough for one task whatever the documents' number.
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weigh = F.array(*[F.lit(float(w)) for w in weights])
    ranked = totals.withColumn("place", turn).withColumn("weight", weigh[F.col("place") % len(weights)])
    room = repeats * F.col("source_size")
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), "place")
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full_before = F.coalesce(F.sum(room).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    # With the k roomiest sources open, each unit of weight gets this much; the fair level is the highest.
    level = (F.lit(float(share)) * F.sum("source_size").over(everything) - full_before) / open_weight
    targets = (ranked.withColumn("level", level).withColumn("level", F.max("level").over(everything))
               .select("source", "place", "source_size",
                       F.least(room.cast("double"), F.col("level") * F.col("weight")).alias("target"))
               .checkpoint())

    placed = sized.join(F.broadcast(targets.select(F.col("source").alias("s"), "place")),
                        F.col("source").eqNullSafe(F.col("s"))).select("place", "size", "draw")
    counts = placed.groupBy("place", "size").agg(F.count("*").alias("n"))
    plan = (counts.join(targets, "place").select("place", "size", "n", "source_size", "target")
            .groupBy("place").applyInPandas(_plan_source, "place int, size long, copies int, chosen long")
            .checkpoint())
    numbered = assign_keys(placed, ["place", "size", "draw"], "number")
    starts = numbered.groupBy("place", "size").agg(F.min("number").alias("start"))
    last = (plan.where("chosen > 0").join(starts, ["place", "size"])
            .select("place", "size", (F.col("start") + F.col("chosen") - 1).alias("number")))
    cut = numbered.join(last, ["place", "size", "number"]).select("place", "size", F.col("draw").alias("cut"))
    table = (plan.join(cut, ["place", "size"], "left").join(targets, "place")
             .select(F.col("source").alias("__source"), F.col("size").alias("__planned"), "source_size",
                     "target", F.col("copies").alias("__copies"), F.col("cut").alias("__cut")).checkpoint())
    if table.count() <= BROADCAST_ROWS:
        table = F.broadcast(table)
    return (own.join(table, F.col(source_column).eqNullSafe(F.col("__source"))
                     & (F.col("__size") == F.col("__planned")))
            .withColumn("size", F.col("__size"))
            .withColumn("copies", F.col("__copies") + F.coalesce(F.col("__draw") <= F.col("__cut"), F.lit(False)).cast("int"))
            .drop("__size", "__draw", "__source", "__planned", "__copies", "__cut"))
