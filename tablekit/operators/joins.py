"""Left outer equi-join on keys with different names.

A left join keeps every left row: each left row is paired with every right row of equal key,
or appears once with NULLs on the right when there is none. The left key is kept and the
right key dropped; NULL keys never match; other clashing names get ``_x`` and ``_y``.

``split_unmatched=True`` computes the same rows as an inner join plus the left rows whose
key has no right row. That shape matters when the right side is a large fact table with a
hot key: adaptive execution can split a skewed partition of an inner join on either side,
but for a left outer join only the left side, so one task would otherwise receive every
right row of the hot key. The unmatched part joins the left side with the right side's
distinct keys, which partial aggregation shrinks before any shuffle. Spark still picks
broadcast or sort-merge for each join from its checked size estimates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _clash_renames(left: DataFrame, right: DataFrame, left_key: str, right_key: str):
    clashes = (set(left.columns) & set(right.columns)) - {left_key} - {right_key}
    l_names = [(c, f"{c}_x" if c in clashes else c) for c in left.columns]
    r_names = [(c, f"{c}_y" if c in clashes else c) for c in right.columns if c != right_key]
    return l_names, r_names


def left_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    split_unmatched: bool = False,
) -> DataFrame:
    """Left outer join ``left.left_key == right.right_key``; see the module notes."""
    l_names, r_names = _clash_renames(left, right, left_key, right_key)
    lhs = left.select(*[F.col(c) if c == n else F.col(c).alias(n) for c, n in l_names])
    rkey = "__right_key"
    rhs = right.select(F.col(right_key).alias(rkey), *[F.col(c).alias(n) for c, n in r_names])
    lkey = dict(l_names)[left_key]
    out_cols = [n for _, n in l_names] + [n for _, n in r_names]
    condition = F.col(lkey) == F.col(rkey)

    if not split_unmatched:
        return lhs.join(rhs, condition, "left").select(*out_cols)

    # Rows with a NULL key never match. Setting them aside makes the keyed left side the same
    # plan in both joins, so Spark shuffles it once and reuses the exchange.
    keyed = lhs.where(F.col(lkey).isNotNull())
    matched = keyed.join(rhs, condition, "inner").select(*out_cols)
    keys = rhs.select(rkey).where(F.col(rkey).isNotNull()).distinct()
    right_types = {f.name: f.dataType for f in rhs.schema.fields}
    no_right = [F.lit(None).cast(right_types[n]).alias(n) for _, n in r_names]
    left_cols = [F.col(n) for _, n in l_names]
    unmatched = keyed.join(keys, condition, "left_anti").select(*left_cols, *no_right)
    null_keys = lhs.where(F.col(lkey).isNull()).select(*left_cols, *no_right)
    return matched.unionByName(unmatched).unionByName(null_keys)
