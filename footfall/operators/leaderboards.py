"""Incremental top-N rankings: every revision of a ranking as scores increase one update at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.ordered import order_within_keys
from footfall.storage.scratch import materialize


def incremental_top_n(
    initial_top_n: DataFrame,
    updates: DataFrame,
    group: str,
    key: str,
    score: str,
    n: int,
) -> DataFrame:
    """Return a snapshot of the group's top ``n`` after each update whose key ends up in the top ``n``.

    ``initial_top_n`` holds each group's starting ranking. Each update gives a key's new, higher score and is applied
    in ``seq`` order. The result has the group, that ``seq``, a 1-based ``revision``, ``rank``, key and score. Ties are
    broken by ascending key.

    This is an insertion sort implemented as ``n`` ordered scans. Each rank keeps the best entry it has seen so far and
    passes the loser of each comparison to the next rank, so a group of any size can be range-partitioned.
    """
    entry = F.struct(
        (-F.col(score)).alias("minus_score"), F.col(key).alias("key")
    ).alias("_arriving_0")
    entries = updates.select(group, "seq", key, entry).union(
        initial_top_n.select(group, F.lit(None), key, entry)
    )
    scan = order_within_keys(materialize(entries), [group], ["seq", "_arriving_0"])
    top_entries = []
    for position in range(n):
        incoming = F.col(f"_arriving_{position}")
        current = F.col(f"_held_{position}")
        # A key that replaces its own earlier score does not demote another entry.
        demoted = F.when(
            incoming.isNotNull() & (current["key"] != F.col(key)),
            F.greatest(incoming, current),
        )
        scan = scan.with_min_before(f"_held_{position}", incoming).with_column(
            f"_arriving_{position + 1}", demoted
        )
        top_entries.append(F.least(incoming, current))
    ranking = F.array_compact(F.array(*top_entries))
    changes = scan.where(
        F.col("seq").isNotNull() & F.array_contains(ranking["key"], F.col(key))
    )
    ranked = changes.with_running_sum("revision", F.lit(1)).rows.select(
        group, "seq", "revision", F.posexplode(ranking)
    )
    rank_cols = (
        (F.col("pos") + 1).alias("rank"),
        F.col("col.key").alias(key),
        (-F.col("col.minus_score")).alias(score),
    )
    return ranked.select(group, "seq", "revision", *rank_cols)
