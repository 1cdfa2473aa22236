"""Joins against dimension tables.

The planner picks the join from the sizes it sees, before or while a job runs.
Nothing is counted or cached beforehand, so every run reads what is stored now.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def null_safe_left_join(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool = True) -> DataFrame:
    """Left join on equal ``keys``, keeping the left key columns and the left column order first.

    With ``null_safe`` a null key matches a null key (``<=>``); otherwise a null
    in any key matches nothing. Repeated right keys multiply left rows.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond: Column | None = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"__r_{k}"]) if null_safe else left[k] == renamed[f"__r_{k}"]
        cond = term if cond is None else cond & term
    out = left.join(renamed, cond, "left")
    return out.drop(*[f"__r_{k}" for k in keys])


def role_lookup(
    facts: DataFrame,
    dim: DataFrame,
    *,
    shared_keys: Sequence[str],
    dim_key: str,
    value: str,
    roles: dict[str, str],
) -> DataFrame:
    """Look one dimension up once per role column.

    ``roles`` maps a fact column (for example ``home_team``) to the output name
    of the looked-up ``value`` (for example ``home_team_avg_squad_value``). The
    dimension row matches when ``shared_keys`` are equal and ``dim_key`` equals
    the role column; missing rows give null and repeated dimension keys
    multiply fact rows, as in a plain left join. Fact columns keep their order
    and the looked-up values follow in the order of ``roles``.
    """
    out = facts
    for fact_col, out_name in roles.items():
        d = dim.select(
            *[F.col(k).alias(f"__d_{k}") for k in shared_keys],
            F.col(dim_key).alias("__d_key"),
            F.col(value).alias(out_name),
        )
        cond = out[fact_col] == d["__d_key"]
        for k in shared_keys:
            cond = cond & (out[k] == d[f"__d_{k}"])
        out = out.join(d, cond, "left").drop("__d_key", *[f"__d_{k}" for k in shared_keys])
    return out
