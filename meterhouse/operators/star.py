"""The star schema: a fact table that references four dimensions in six roles."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.wallclock import epoch_minute
from meterhouse.operators.joins import broadcast_if_small
from meterhouse.schemas import (
    FACTS,
    MINUTES,
    PAYMENT_TYPES,
    RATE_CODES,
    ZONES,
    TableSpec,
)

CARD_PAYMENT = "Credit card"
AIRPORT_SERVICE = "Airport"

# Trips exceeding these limits are treated as meter faults.
MAX_PLAUSIBLE_MILES = 100
MAX_PLAUSIBLE_MINUTES = 180


class TableSource(Protocol):
    """A source of readable tables, such as a warehouse or a snapshot."""

    def read(self, spec: TableSpec) -> DataFrame: ...


@dataclass(frozen=True, eq=False)
class DimensionRole:
    """A foreign key of the fact table. ``labels`` maps output column names to dimension columns."""

    column: str
    dimension: TableSpec
    labels: Mapping[str, str]

    @property
    def found(self) -> Column:
        """Whether the foreign key exists in the dimension. Only valid on the output of :meth:`Star.probe`."""
        return F.col(f"found_{self.column}").isNotNull()


PICKUP_MINUTE = DimensionRole(
    "pickup_datetime_id",
    MINUTES,
    {
        "pickup_datetime": "full_datetime",
        "pickup_minute": "epoch_minute",
        "cal_date": "cal_date",
        "cal_hour": "cal_hour",
        "year": "cal_year",
        "quarter": "cal_quarter",
        "month": "cal_month",
        "day_of_week": "day_of_week",
        "is_weekend": "is_weekend",
    },
)
DROPOFF_MINUTE = DimensionRole(
    "dropoff_datetime_id",
    MINUTES,
    {
        "dropoff_datetime": "full_datetime",
        "dropoff_minute": "epoch_minute",
        "dropoff_date": "cal_date",
        "dropoff_hour": "cal_hour",
    },
)
PICKUP_ZONE = DimensionRole(
    "pickup_location_id",
    ZONES,
    {
        "pickup_borough": "borough",
        "pickup_zone": "zone_name",
        "pickup_service": "service_zone",
    },
)
DROPOFF_ZONE = DimensionRole(
    "dropoff_location_id",
    ZONES,
    {
        "dropoff_borough": "borough",
        "dropoff_zone": "zone_name",
        "dropoff_service": "service_zone",
    },
)
PAYMENT = DimensionRole(
    "payment_type_id", PAYMENT_TYPES, {"payment_type": "payment_type_name"}
)
RATE = DimensionRole("rate_code_id", RATE_CODES, {"rate_code_name": "rate_code_name"})

CODE_ROLES = (PICKUP_ZONE, DROPOFF_ZONE, PAYMENT, RATE)
ALL_ROLES = (PICKUP_MINUTE, DROPOFF_MINUTE, *CODE_ROLES)
ROUTE_COLUMNS = [PICKUP_ZONE.column, DROPOFF_ZONE.column]


def duration_minutes() -> Column:
    """Return the wall-clock minutes from pickup to dropoff. Requires trips joined to both minute roles."""
    return F.col("dropoff_minute") - F.col("pickup_minute")


def is_plausible_duration() -> Column:
    return duration_minutes().between(1, MAX_PLAUSIBLE_MINUTES)


def is_plausible_distance() -> Column:
    return (F.col("trip_distance") > 0) & (
        F.col("trip_distance") <= MAX_PLAUSIBLE_MILES
    )


class Star:
    """Joins facts to the dimensions of a source. Each table is read once, on first use.

    Dimensions within the broadcast limit are broadcast to avoid shuffling the facts.
    For dimensions whose ids are all given in ``id_lists``, foreign keys are checked with ``IN`` instead of a join.
    """

    def __init__(
        self,
        source: TableSource,
        id_lists: Mapping[TableSpec, Sequence[int]] | None = None,
    ):
        self.read = cache(source.read)
        self._id_lists = {
            spec: ", ".join(f"{n}L" for n in ids)
            for spec, ids in (id_lists or {}).items()
        }

    @property
    def facts(self) -> DataFrame:
        return self.read(FACTS)

    def trips(
        self, *required: DimensionRole, optional: Sequence[DimensionRole] = ()
    ) -> DataFrame:
        """Return the stored facts enriched with dimension attributes; see :meth:`label`."""
        return self.label(self.facts, *required, optional=optional)

    def label(
        self,
        facts: DataFrame,
        *required: DimensionRole,
        optional: Sequence[DimensionRole] = (),
    ) -> DataFrame:
        """Join each role's dimension attributes, dropping facts with a null or unmatched ``required`` foreign key."""
        for role in (*required, *optional):
            attributes = [
                f"{source} AS {alias}" for alias, source in role.labels.items()
            ]
            facts = facts.join(
                self._side(role, *attributes),
                role.column,
                "inner" if role in required else "left",
            )
        return facts

    def known(self, facts: DataFrame, *roles: DimensionRole) -> DataFrame:
        """Return the facts whose foreign keys exist in the dimensions for all the given roles."""
        for role in roles:
            if ids := self._id_lists.get(role.dimension):
                facts = facts.filter(f"{role.column} IN ({ids})")
            else:
                facts = facts.join(self._side(role), role.column, "left_semi")
        return facts

    def probe(self, facts: DataFrame, *roles: DimensionRole) -> DataFrame:
        """Look up each role's foreign key and add the column read by :attr:`DimensionRole.found`, keeping all facts."""
        for role in roles:
            if ids := self._id_lists.get(role.dimension):
                facts = facts.selectExpr(
                    "*",
                    f"if({role.column} IN ({ids}), {role.column}, NULL) found_{role.column}",
                )
            else:
                dimension_keys = self._side(role).withColumnRenamed(
                    role.column, f"found_{role.column}"
                )
                facts = facts.join(
                    dimension_keys,
                    F.expr(f"{role.column} = found_{role.column}"),
                    "left",
                )
        return facts

    def _side(self, role: DimensionRole, *attributes: str) -> DataFrame:
        dimension = self.read(role.dimension)
        if attributes and role.dimension is MINUTES:
            dimension = dimension.withColumn(
                "epoch_minute", epoch_minute(F.col("full_datetime"))
            )
        return broadcast_if_small(
            dimension.selectExpr(f"{role.dimension.key} AS {role.column}", *attributes)
        )
