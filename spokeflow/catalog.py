"""Station feature definitions: aggregations and window lengths."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeflow.functions.times import MINUTE, parse_duration

PICKUP = "pickup"
DROPOFF = "dropoff"


@dataclass(frozen=True)
class Feature:
    """A windowed aggregation over a station's events.

    ``window_len`` is a label such as ``30m`` or ``5h``; it is part of the stored key, so ``60m``
    and ``1h`` are different features. ``kinds`` lists the event kinds to include. ``measure`` is
    ``count``, ``per_minute``, ``mean_delta`` or ``net_change``.
    """

    name: str
    window_len: str
    kinds: tuple[str, ...] = ()
    measure: str = "count"

    @property
    def length(self) -> timedelta:
        return parse_duration(self.window_len)

    @property
    def column(self) -> str:
        """The feature's column name in a wide-format table."""
        return f"{self.name}_{self.window_len}"

    def labels(self) -> list[Column]:
        """Return the two literal columns that identify this feature in a long-format table."""
        return [
            F.lit(self.name).alias("feature_name"),
            F.lit(self.window_len).alias("window_len"),
        ]

    def matches_row(self) -> Column:
        """Return a predicate matching this feature's rows in a long-format table."""
        return (F.col("feature_name") == self.name) & (
            F.col("window_len") == self.window_len
        )

    def matches_event(self) -> Column:
        """Return a predicate for events whose kind exactly matches one of ``kinds``."""
        return F.col("kind").isin(*self.kinds)

    def aggregate(self, condition: Column) -> Column:
        """Build the feature's aggregate expression over events that satisfy ``condition``."""
        match self.measure:
            case "count":
                return F.count_if(condition)
            case "per_minute":
                return F.count_if(condition) / (self.length / MINUTE)
            case "mean_delta":
                return F.avg(F.when(condition, F.col("delta")))
            case "net_change":
                return F.sum(F.when(condition, signed_delta()).otherwise(0))
        raise ValueError(f"unknown measure {self.measure!r}")


def delta_for_kind(kind: str) -> Column:
    """Return ``delta`` for events of the given kind, or 0 for other kinds and null deltas.

    The result is cast to decimal so that no ``delta`` accepted at ingestion can overflow a sum.
    """
    return F.zeroifnull(F.when(F.col("kind") == kind, F.col("delta"))).cast(
        "decimal(25, 0)"
    )


def signed_delta() -> Column:
    """Return an event's change to the station's bike count: dropoffs add, pickups subtract."""
    return delta_for_kind(DROPOFF) - delta_for_kind(PICKUP)


def pickup_count(window_len: str) -> Feature:
    """Define a feature that counts pickup events per window, ignoring ``delta``."""
    return Feature("pickup_count", window_len, (PICKUP,))


def dropoff_count(window_len: str) -> Feature:
    """Define a feature that counts dropoff events per window, ignoring ``delta``."""
    return Feature("dropoff_count", window_len, (DROPOFF,))


def pickup_and_dropoff_counts(window_len: str) -> tuple[Feature, Feature]:
    """Return the pickup and dropoff count features for the same window length."""
    return pickup_count(window_len), dropoff_count(window_len)


INFLOW_VELOCITY = Feature("inflow_velocity", "15m", (DROPOFF,), "per_minute")
AVG_DELTA_PICKUP = Feature("avg_delta_pickup", "24h", (PICKUP,), "mean_delta")
HOURLY_NET_CHANGE = Feature("net_change", "60m", (PICKUP, DROPOFF), "net_change")
LIVE_NET_CHANGE = Feature("net_change", "5m", (PICKUP, DROPOFF), "net_change")
IS_PEAK_STATION = Feature("is_peak_station", "all_time")

WINDOW_COUNTS = (pickup_count("30m"), dropoff_count("60m"))
TRAILING_FEATURES = (
    *pickup_and_dropoff_counts("2h"),
    *pickup_and_dropoff_counts("5h"),
    INFLOW_VELOCITY,
    AVG_DELTA_PICKUP,
)
STORED_FEATURES = (*WINDOW_COUNTS, *TRAILING_FEATURES, IS_PEAK_STATION)
