"""Readings without their users: shared under codes, or erased on request."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions import codec
from rivulet.operators.warehouse import dedupe_warehouse_rows
from rivulet.session import materialize

PLACE = ("country", "StateProvince", "city")


def user_code(user: Column | str, secret: bytes) -> Column:
    """HMAC-SHA256 of a name in hex: equal for equal names, and not to be computed without ``secret``."""
    if len(secret) > 64:
        raise ValueError("the secret may have at most 64 bytes")
    inner, outer = (F.lit(bytes(b ^ pad for b in secret.ljust(64, b"\0"))) for pad in (0x36, 0x5C))
    name = (F.col(user) if isinstance(user, str) else user).cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, name), 256))), 256)


def _same_place(left: DataFrame, right: DataFrame) -> Column:
    same = F.lit(True)
    for c in PLACE:
        same &= left[c].eqNullSafe(right[f"_{c}"])
    return same


def share_anonymous(flat: DataFrame, secret: bytes, k: int = 5) -> DataFrame:
    """The distinct rows of the warehouse table with coded users and places that at least ``k`` users share.

    Places with fewer users lose the city, then the state, then the country, each
    step counting anew.  Rows left without any place are dropped if they have fewer
    than ``k`` users.  A null user has no code and counts as no user.
    """
    rows = materialize(dedupe_warehouse_rows(flat))
    # More than k users of one place can't change any step, so no place is larger than that.
    few = Window.partitionBy(*PLACE).orderBy(F.col("User").asc_nulls_last())
    users = rows.select(*PLACE, "User").distinct().withColumn("n", F.row_number().over(few)).where(F.col("n") <= k)
    users = materialize(users.select("User", F.struct(*PLACE).alias("place"), *PLACE))
    for lost in (*reversed(PLACE), None):
        known = users.groupBy(*(F.col(c).alias(f"_{c}") for c in PLACE)).agg((F.count_distinct("User") >= k).alias("enough"))
        users = users.join(known, _same_place(users, known))
        coarser = F.when(F.col("enough"), F.col(lost)).alias(lost) if lost else None
        users = materialize(users.select("User", "place", *(coarser if c == lost else c for c in PLACE), *(() if lost else ("enough",))))
    coarse = users.where("enough").select(
        *(F.col("place")[c].alias(f"_{c}") for c in PLACE), F.struct(*PLACE).alias("shared")
    ).distinct()
    return rows.join(coarse, _same_place(rows, coarse)).select(
        user_code("User", secret).alias("user_code"), codec.utc_date("Creation_Time").alias("day"),
        "Model", "gt", "x", "y", "z", *(F.col("shared")[c].alias(c) for c in PLACE),
    )


def mentions(text: Column, name: str) -> Column:
    """Whether ``text`` holds ``name`` with no letter, digit or underscore next to it; never null."""
    if not name:
        raise ValueError("an empty name is in every text")
    part = r"[\p{L}\p{Nd}_]"
    return F.coalesce(text.rlike(f"(?<!{part}){re.escape(name)}(?!{part})"), F.lit(False))


def is_user(user: Column, name: str) -> Column:
    return user.eqNullSafe(F.lit(name))
