"""Reusable DataFrame -> DataFrame operators with logic of their own."""

from logflow.operators.filters import filter_optional_lists
from logflow.operators.joins import broadcast_if_small, cogroup_lists
from logflow.operators.lists import sorted_value_lists
from logflow.operators.ranking import (
    add_global_position,
    sorted_with_position,
    top_n_per_group,
    with_group_total,
)
from logflow.operators.sampling import hash_sample, hash_top_n

__all__ = [
    "add_global_position",
    "broadcast_if_small",
    "cogroup_lists",
    "sorted_value_lists",
    "sorted_with_position",
    "filter_optional_lists",
    "hash_sample",
    "hash_top_n",
    "top_n_per_group",
    "with_group_total",
]
