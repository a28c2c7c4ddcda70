"""Generic table operators: ordered dedup, gap-free numbering, sized lookups."""

from crease.operators.dedup import distinct_content, keep_first
from crease.operators.keys import rank_distinct, sequential_ids
from crease.operators.lookup import lookup_key, sized

__all__ = [
    "distinct_content",
    "keep_first",
    "rank_distinct",
    "sequential_ids",
    "lookup_key",
    "sized",
]
