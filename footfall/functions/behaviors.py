"""Behaviour codes for e-commerce events. Matching is exact: ``PV`` and ``pv `` are not views."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VIEW = "pv"
CART = "cart"
FAVOURITE = "fav"
BUY = "buy"
BEHAVIORS = (VIEW, CART, FAVOURITE, BUY)

COUNTER_NAMES = {VIEW: "views", CART: "carts", FAVOURITE: "favs", BUY: "buys"}


def is_behavior(*codes: str) -> Column:
    """Return whether the row's ``behavior`` is one of ``codes``."""
    return F.col("behavior").isin(*codes)


def behavior_counts(*codes: str) -> list[Column]:
    """Return one count aggregate per code, aliased as ``views``, ``carts``, ``favs`` or ``buys``."""
    return [F.count_if(is_behavior(code)).alias(COUNTER_NAMES[code]) for code in codes]
