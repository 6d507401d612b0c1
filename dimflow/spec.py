"""Column roles of a type 2 dimension, and the customer configuration.

Every operator in the package takes its column names from a frozen
``DimensionSpec`` so that the same code maintains any keyed table: the
customer dimension is just one instance (``CUSTOMER_SPEC``).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timezone

UTC = timezone.utc

# The open end of a current version's validity interval.
OPEN_END = datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC)


@dataclass(frozen=True)
class DimensionSpec:
    """Names the columns that play each role in a history dimension.

    ``key`` is the business key (one or more columns), ``surrogate_key`` the
    per-version number, ``tracked`` the attributes whose change opens a new
    version (in digest order), and ``carried`` the columns copied from the
    source without ever opening a version (such as a source change time).
    ``open_end`` is the ``valid_to`` of open versions; ``None`` leaves it NULL.
    ``hash_column`` stores each version's digest when set. ``added`` names
    tracked columns that joined a dimension in use: a merge fills them in where
    they are unknown instead of opening a version.
    """

    key: tuple[str, ...]
    surrogate_key: str
    tracked: tuple[str, ...]
    carried: tuple[str, ...] = ()
    flag: str = "current_flag"
    valid_from: str = "valid_from"
    valid_to: str = "valid_to"
    load_date: str = "load_date"
    current_value: str = "Y"
    closed_value: str = "N"
    open_end: datetime | None = OPEN_END
    hash_column: str | None = None
    table_name: str = "dimension"
    source_time: str | None = None
    added: tuple[str, ...] = ()

    @property
    def attributes(self) -> tuple[str, ...]:
        """Source columns copied into a version: key, tracked, carried."""
        return (*self.key, *self.tracked, *self.carried)

    @property
    def columns(self) -> list[str]:
        """Column order of the stored dimension."""
        cols = [self.surrogate_key, *self.key, *self.tracked, self.flag,
                self.valid_from, self.valid_to, self.load_date, *self.carried]
        if self.hash_column:
            cols.append(self.hash_column)
        return cols

    def with_(self, **changes) -> "DimensionSpec":
        return replace(self, **changes)


# The ten tracked customer attributes, in digest order.
CUSTOMER_TRACKED = (
    "first_name", "last_name", "email", "phone", "address",
    "city", "state", "postal_code", "country_name", "region",
)

CUSTOMER_SPEC = DimensionSpec(
    key=("cust_id",),
    surrogate_key="customer_sk",
    tracked=CUSTOMER_TRACKED,
    carried=("updated_at",),
    table_name="dim_customer",
    source_time="updated_at",
)

# Header line a customer extract must carry, exactly.
CUSTOMER_HEADER = (
    "cust_id,first_name,last_name,email,phone,address,city,state,"
    "country_code,postal_code,updated_at"
)

# The eleven feed columns, in header order.
FEED_COLUMNS = tuple(CUSTOMER_HEADER.split(","))

# Feed attributes that are trimmed of outer spaces in silver.
TRIMMED_ATTRIBUTES = (
    "first_name", "last_name", "email", "phone", "address",
    "city", "state", "postal_code",
)

# Order used to break ties between records of one key with the same time.
SILVER_TIE_BREAK = (
    "first_name", "last_name", "email", "phone", "address",
    "city", "state", "postal_code", "country_code",
)

# Silver customer columns, in order.
SILVER_COLUMNS = ("cust_id", *CUSTOMER_TRACKED, "updated_at", "load_date")

LOOKUP_COLUMNS = ("country_code", "country_name", "region")

TRACKER_COLUMNS = (
    "table_name", "processed_rows", "last_surrogate_id",
    "last_source_updated_at", "load_date",
)
