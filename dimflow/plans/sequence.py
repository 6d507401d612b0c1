"""Loading a list of source batches in order, without writing tables.

The first batch is an initial load when there is no dimension; each later
batch is merged into the result of the previous one. The dimension is
checkpointed after every step so the plan of step n does not carry the
plans of all earlier steps.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from dimflow.operators.scd2 import initial_load, scd2_merge
from dimflow.operators.tracking import last_key_value
from dimflow.sources.files import checkpoint_dir, stored
from dimflow.spec import DimensionSpec


def load_in_sequence(batches: Sequence[DataFrame], run_times: Sequence[datetime],
                     spec: DimensionSpec, dim: DataFrame | None = None,
                     stats: list | None = None) -> DataFrame:
    """The dimension after loading ``batches`` in order at ``run_times``.

    When ``stats`` is a list, one dict of new / changed / unchanged counts per
    batch is appended to it.
    """
    if not batches:
        raise ValueError("no batches to load")
    spark = batches[0].sparkSession
    checkpoint_dir(spark)
    for batch, run_ts in zip(batches, run_times, strict=True):
        if dim is None:
            dim = initial_load(batch, spec, run_ts).checkpoint(eager=True)
            if stats is not None:
                n = dim.count()
                stats.append({"new_rows": n, "changed_rows": 0, "unchanged_rows": 0})
            continue
        last_key = last_key_value(None, dim, spec, spark)
        merge = scd2_merge(dim, stored(batch), spec, run_ts, last_key)
        if stats is not None:
            stats.append({k: int(v) for k, v in merge.stats().collect()[0].asDict().items()})
        dim = merge.dimension.checkpoint(eager=True)
    return dim
