"""dimflow: type 2 history dimensions on Spark.

Raw, repeatedly delivered records are landed, cleaned, deduplicated and
enriched, compared with the current versions of a dimension by digest, and
merged as type 2 history with gap-free surrogate keys, a quality gate and a
record of every load. Operators take their column names from a
``DimensionSpec`` and work on any keyed table.
"""

from dimflow.spec import CUSTOMER_SPEC, OPEN_END, DimensionSpec

__all__ = ["CUSTOMER_SPEC", "OPEN_END", "DimensionSpec"]
