"""Movement between groups over time, from one sweep over a history dimension.

Instead of a snapshot per month, each version is cut to the month starts that it
covers. A key's changes from one month start to the next become events, which
are counted and summed up over the months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.spec import DimensionSpec

_MOVES = ("joined", "moved_in", "departed", "moved_out")


def month_number(ts: Column) -> Column:
    """UTC calendar months since the year 0."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def _month_start(number: Column) -> Column:
    return F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))


def _first_start_from(ts: Column) -> Column:
    """The first month that starts at or after ``ts``."""
    number = month_number(ts)
    micros = F.unix_date(_month_start(number)).cast("long") * 86_400_000_000
    return number + F.when(F.unix_micros(ts) > micros, 1).otherwise(0)


def _untangled(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Spans that don't overlap; where a key's did, the greatest ``sk`` holds each month start."""
    before = Window.partitionBy(*keys).orderBy("s", "sk").rowsBetween(Window.unboundedPreceding, -1)
    tangled = (spans.select(*keys, "s", F.max("e").over(before).alias("reached"))
               .where("reached > s").select(*keys).distinct())
    several = spans.join(tangled, keys, "left_semi")
    points = several.select(*keys, F.explode(F.array("s", "e")).alias("p")).distinct()
    parts = (points.withColumn("q", F.lead("p").over(Window.partitionBy(*keys).orderBy("p"))).where("q IS NOT NULL")
             .join(several, keys).where("s <= p AND q <= e")
             .groupBy(*keys, F.col("p").alias("s"), F.col("q").alias("e")).agg(F.max_by("g", "sk").alias("g")))
    return spans.join(tangled, keys, "left_anti").select(*keys, "g", "s", "e").unionByName(parts.select(*keys, "g", "s", "e"))


def monthly_flows(dim: DataFrame, spec: DimensionSpec, group: str = "region") -> DataFrame:
    """Per month and group: keys at its start and end, and those that joined, moved or departed.

    A key's group at an instant is that of its version valid then, of several
    the one with the greatest surrogate key; NULL is a group of its own. Months
    run from that of the earliest start of a version to that of the latest.
    Changes undone between two month starts don't count.
    """
    keys = list(spec.key)
    first, last = dim.agg(F.min(month_number(F.col(spec.valid_from))), F.max(month_number(F.col(spec.valid_from)))).first()
    if first is None:
        first, last = 0, -1
    spans = (dim.select(*keys, F.col(group).alias("g"), F.col(spec.surrogate_key).alias("sk"),
                        _first_start_from(F.col(spec.valid_from)).alias("s"),
                        F.least(_first_start_from(F.col(spec.valid_to)), F.lit(last + 2)).alias("e")).where("s < e"))
    in_order = Window.partitionBy(*keys).orderBy("s")
    steps = _untangled(spans, keys).select(
        "g", "s", "e", F.lag("g").over(in_order).alias("from"), F.lag("e").over(in_order).alias("left"),
        F.lead("s").over(in_order).alias("next"))
    stays = F.coalesce(F.col("left") == F.col("s"), F.lit(False))
    moves = stays & ~F.col("from").eqNullSafe(F.col("g"))

    def event(when: Column, name: str, where: str, month: str) -> Column:
        return F.when(when, F.struct((F.col(month) - 1).alias("m"), F.col(where).alias("g"), F.lit(name).alias("move")))

    gone = (F.col("next").isNull() | (F.col("next") > F.col("e"))) & (F.col("e") < last + 2)
    events = steps.select(F.inline(F.array_compact(F.array(
        event(~stays, "joined", "g", "s"), event(moves, "moved_in", "g", "s"), event(moves, "moved_out", "from", "s"),
        event(gone, "departed", "g", "e")))))
    counts = events.groupBy("g", "m").agg(*[F.count(F.when(F.col("move") == name, 1)).alias(name) for name in _MOVES])
    by_month = Window.partitionBy("g").orderBy("m")
    net = F.col("joined") + F.col("moved_in") - F.col("departed") - F.col("moved_out")
    # A total holds until the group's next event.
    held = (counts.withColumn("at_end", F.sum(net).over(by_month)).withColumn("at_start", F.col("at_end") - net)
            .withColumn("until", F.coalesce(F.lead("m").over(by_month) - 1, F.lit(last)))
            .withColumn("month", F.explode(F.sequence("m", F.greatest("m", "until")))))
    own = F.col("month") == F.col("m")
    return (held.select("month", "g", F.when(own, F.col("at_start")).otherwise(F.col("at_end")).alias("at_start"),
                        *[F.when(own, F.col(c)).otherwise(F.lit(0)).cast("long").alias(c) for c in _MOVES], "at_end")
            .where(F.col("month").between(first, last)
                   & (F.greatest("at_start", "at_end", *_MOVES) > 0))
            .select(_month_start(F.col("month")).alias("month"), F.col("g").alias(group), "at_start", "joined", "moved_in",
                    "departed", "moved_out", "at_end"))
