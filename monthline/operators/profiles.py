"""Seasonal profiles of many series, and groups of series with a similar year.

A profile is each calendar month's share of its year, averaged over whole years. Groups are
made by k-means: the first centres are profiles as far apart as possible, so groups that
stand well apart are found as they are; then series move to the nearest centre and centres to
the mean of their series until nothing moves. Series and their distances stay in Spark; the
driver holds only the centres, a dozen numbers each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthline.operators.lookup import stored

MONTHS = 12
STILL = 1e-9


def seasonal_profiles(panel: DataFrame, key: str) -> DataFrame:
    """(key, profile) of each series; the profile is null without a whole year above zero."""
    years = panel.groupBy(key, F.year("period").alias("year")).agg(
        F.sum("value").alias("total"), F.sort_array(F.collect_list(F.struct("period", "value")))["value"].alias("months"))
    usable = years.where((F.size("months") == MONTHS) & (F.col("total") > 0))
    shares = usable.groupBy(key).agg(F.array(*[F.avg(F.col("months")[m] / F.col("total")) for m in range(MONTHS)]).alias("profile"))
    return panel.select(key).distinct().join(shares, key, "left")


def _distances(centres: list[list[float]]) -> Column:
    """(distance, number) of each centre from `profile`."""
    def away(centre: list[float]) -> Column:
        apart = F.zip_with("profile", F.array(*[F.lit(x) for x in centre]), lambda a, b: (a - b) * (a - b))
        return F.sqrt(F.aggregate(apart, F.lit(0.0), lambda total, x: total + x))

    return F.array(*[F.struct(away(c).alias("distance"), F.lit(n).alias("number")) for n, c in enumerate(centres, 1)])


def _farthest(rows: DataFrame, centres: list[list[float]]) -> tuple[float, list[float]]:
    """The profile farthest from its nearest centre, with that distance."""
    found = rows.agg(F.max(F.struct(F.array_min(_distances(centres))["distance"].alias("distance"), "profile")).alias("far")).first()["far"]
    return found["distance"], found["profile"]


def profile_groups(profiles: DataFrame, k: int = 4) -> DataFrame:
    """`profiles` with peak_month, profile_group (1 to k) and the distance to the group's centre.

    There are fewer groups where fewer profiles differ. The peak is the earliest month with the
    largest share. Rows without a profile have nulls.
    """
    profiles = stored(profiles, "profiles")
    rows = profiles.where("profile IS NOT NULL")
    first = rows.agg(F.min("profile").alias("profile")).first()["profile"]
    centres = [first] if first else []
    while first and len(centres) < k:
        distance, profile = _farthest(rows, centres)
        if distance == 0:
            break
        centres.append(profile)
    moved = bool(centres)
    while moved:
        means = (rows.groupBy(F.array_min(_distances(centres))["number"].alias("number"))
                 .agg(F.array(*[F.avg(F.col("profile")[m]) for m in range(MONTHS)]).alias("centre")).collect())
        found = {r["number"]: r["centre"] for r in means}
        # A group that lost all its series starts again at the profile that fits worst.
        new = [found.get(n) or _farthest(rows, list(found.values()))[1] for n in range(1, len(centres) + 1)]
        moved = max(abs(a - b) for old, now in zip(centres, new) for a, b in zip(old, now)) > STILL
        centres = new
    peak = F.array_position("profile", F.array_max("profile")).cast("int").alias("peak_month")
    nearest = F.array_min(_distances(centres)) if centres else F.lit(None).cast("struct<distance:double,number:int>")
    own = F.when(F.col("profile").isNotNull(), nearest)
    return profiles.select("*", peak, own["number"].alias("profile_group"), own["distance"].alias("distance"))
