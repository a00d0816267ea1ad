"""Reusable DataFrame transforms that the reports are built from."""

from ledgerline.operators.components import connected_components, links_within_groups
from ledgerline.operators.distinct_rows import distinct_lines, distinct_orders, tasks_for
from ledgerline.operators.latest import latest_per_key
from ledgerline.operators.lookup import small_lookup
from ledgerline.operators.monthly import month_range, monthly_rollup
from ledgerline.operators.ranking import score_bounds
from ledgerline.operators.rolling import rolling_active_pairs

__all__ = [
    "connected_components",
    "distinct_lines",
    "distinct_orders",
    "latest_per_key",
    "links_within_groups",
    "month_range",
    "monthly_rollup",
    "rolling_active_pairs",
    "score_bounds",
    "small_lookup",
    "tasks_for",
]
