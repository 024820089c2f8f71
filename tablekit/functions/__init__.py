"""Column expressions, built from Spark built-ins where Spark has them, so they stay inside whole-stage codegen."""

from tablekit.functions.arithmetic import (
    absolute,
    checked_add,
    checked_multiply,
    checked_subtract,
    checked_sum,
    is_even,
    nonnegative_mod,
)
from tablekit.functions.clock import half_hour, query_start_time, uniform_random
from tablekit.functions.normal import folded
from tablekit.functions.text import prefixed, to_text

__all__ = [
    "absolute",
    "checked_add",
    "checked_multiply",
    "checked_subtract",
    "checked_sum",
    "folded",
    "half_hour",
    "is_even",
    "nonnegative_mod",
    "prefixed",
    "query_start_time",
    "to_text",
    "uniform_random",
]
