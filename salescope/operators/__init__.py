"""Reusable DataFrame operators the analyses are composed of."""

from salescope.operators.caching import cached, prepare_fact
from salescope.operators.carry import carry_forward
from salescope.operators.dedup import latest_per_key
from salescope.operators.joins import broadcast_if_small, lookup_join, skew_split_join
from salescope.operators.lineage import cut_lineage
from salescope.operators.measures import (
    avg_amount,
    distinct_count_with_null,
    revenue,
    summarize,
    transactions,
    units_sold,
)
from salescope.operators.ranking import global_positions, rank_rows, running_total, top_k, top_k_per_group
from salescope.operators.shares import share_of_total

__all__ = [
    "cached",
    "prepare_fact",
    "carry_forward",
    "latest_per_key",
    "broadcast_if_small",
    "lookup_join",
    "skew_split_join",
    "cut_lineage",
    "avg_amount",
    "distinct_count_with_null",
    "revenue",
    "summarize",
    "transactions",
    "units_sold",
    "global_positions",
    "rank_rows",
    "running_total",
    "top_k",
    "top_k_per_group",
    "share_of_total",
]
