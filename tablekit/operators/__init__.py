"""Relational operators over DataFrames, each a thin layer that pins one semantic choice."""

from tablekit.operators.earlier import last_earlier
from tablekit.operators.filtering import at_least_day, at_most
from tablekit.operators.joins import left_join
from tablekit.operators.ordering import sort_by, top_k
from tablekit.operators.pairs import items_bought_together
from tablekit.operators.profile import profile_columns
from tablekit.operators.projection import alias_column, derive_columns, select_columns
from tablekit.operators.ranks import values_at_shares
from tablekit.operators.sampling import bernoulli_sample
from tablekit.operators.settlement import settle_in_order
from tablekit.operators.summary import finish_value_partials, summarise_values, value_partials

__all__ = [
    "alias_column",
    "at_least_day",
    "at_most",
    "bernoulli_sample",
    "derive_columns",
    "finish_value_partials",
    "items_bought_together",
    "last_earlier",
    "left_join",
    "profile_columns",
    "select_columns",
    "settle_in_order",
    "sort_by",
    "summarise_values",
    "top_k",
    "value_partials",
    "values_at_shares",
]
