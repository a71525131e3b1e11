"""Strictly-before-date state lookups (as-of joins) over daily summaries.

Every point-in-time feature follows one pattern:

1. reduce history to one row per (key, day): per-day increments to sum, and
   values whose latest earlier one is wanted;
2. for each probe (key, day), sum the increments and take the latest value
   over history rows strictly before the probe's day.

Step 1 is an aggregation with a map-side combine, so a key that holds a large
share of all rows costs one row per day after the combine. Step 2 is a single
window per key over (history days + distinct probe days), bounded by the
calendar rather than by the number of matches or requests. Several key
families share the one window by carrying a family column in the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PROBE = "__probe"


def prior_state(
    history: DataFrame,
    probes: DataFrame,
    keys: list[str],
    sums: list[str],
    latest: list[str],
    day: str = "day",
) -> DataFrame:
    """For each distinct probe (keys, day): sums and latest values over strictly earlier history.

    ``history`` has ``keys``, ``day``, the ``sums`` columns (increments of
    that day) and the ``latest`` columns (NULL where a row has no value).
    A probe with no earlier history gets NULL sums and values. Probe rows
    sort before same-day history, so a frame ending just before the probe
    holds only earlier days.
    """
    hist = history.select(*keys, day, *sums, *latest, F.lit(False).alias(_PROBE))
    types = dict(hist.dtypes)
    wanted = probes.select(*keys, day).distinct().select(
        *keys, day, *[F.lit(None).cast(types[c]).alias(c) for c in sums + latest], F.lit(True).alias(_PROBE)
    )
    before = (
        Window.partitionBy(*keys)
        .orderBy(F.col(day), F.col(_PROBE).desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return hist.unionByName(wanted).select(
        *keys, day, _PROBE,
        *[F.sum(c).over(before).alias(c) for c in sums],
        *[F.last(c, ignorenulls=True).over(before).alias(c) for c in latest],
    ).filter(F.col(_PROBE)).drop(_PROBE)
