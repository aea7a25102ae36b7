"""Column expressions shared by the jobs: strict parsing, time, vectors and lists."""

from pickwise.functions.recs import empty_recs, explode_recs, nest_ranked, rank_within
from pickwise.functions.text import (
    between_markers,
    field,
    has_space,
    split_fields,
    strict_decimal,
    strict_integer,
    trim_control,
)

__all__ = [
    "between_markers", "empty_recs", "explode_recs", "field", "has_space",
    "nest_ranked", "rank_within", "split_fields", "strict_decimal",
    "strict_integer", "trim_control",
]
