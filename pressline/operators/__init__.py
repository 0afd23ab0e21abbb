"""Table operators the reports are composed of, independent of any one report."""

from pressline.operators.joins import edition_city_pairs, join_dimension, join_periods
from pressline.operators.versions import latest_version
from pressline.operators.aggregates import composite_score, pivot_periods
from pressline.operators.windows import rank_by_ranges, rank_overall, rank_within
from pressline.operators.topk import top_k
from pressline.operators.sequences import previous_in_sequence
from pressline.operators.quantiles import group_quantiles
from pressline.operators.graph import components, connected_components

__all__ = [
    "components",
    "composite_score",
    "connected_components",
    "edition_city_pairs",
    "group_quantiles",
    "join_dimension",
    "join_periods",
    "latest_version",
    "pivot_periods",
    "previous_in_sequence",
    "rank_by_ranges",
    "rank_overall",
    "rank_within",
    "top_k",
]
