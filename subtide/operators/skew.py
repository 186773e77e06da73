"""Salted lookup joins for data with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from subtide.functions.columns import alias_exprs, with_columns

# Any key outside the top MAX_HOT_KEYS accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
MIN_ROWS_PER_SALT = 1_000


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    spread_by: str,
    frequencies_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, salting hot keys to distribute their rows across tasks.

    Use this when ``df`` cannot be pre-aggregated. Adaptive query execution does not split a skewed
    join directly above an aggregate, so the salting is explicit: each hot key gets several salts
    and its lookup row is replicated once per salt. Rows are assigned a salt by hashing
    ``spread_by``, which keeps task retries deterministic. Other keys are joined normally.

    ``how`` must be inner, left, left_semi or left_anti. If ``df`` is expensive to compute twice,
    pass a cheaper DataFrame with a similar key distribution as ``frequencies_from``; it never
    affects the result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the repeated lookup rows.")
    hot_keys_df = broadcast(
        find_hot_keys(df if frequencies_from is None else frequencies_from, join_keys)
    )
    # Null keys never match, so their rows can go to any partition.
    has_null_key = " OR ".join(f"{name} IS NULL" for name in join_keys)
    hash_expr = f"hash({spread_by})"
    salted_df = with_columns(
        df.join(hot_keys_df, list(join_keys), "left"),
        _salt=f"IF({has_null_key}, {hash_expr}, pmod({hash_expr}, coalesce(_salts, 1)))",
    ).drop("_salts")
    salted_lookup_df = with_columns(
        lookup_df.join(hot_keys_df, list(join_keys), "left"),
        _salt="explode(sequence(0, coalesce(_salts, 1) - 1))",
    ).drop("_salts")
    return salted_df.join(salted_lookup_df, [*join_keys, "_salt"], how).drop("_salt")


def find_hot_keys(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return up to MAX_HOT_KEYS of the most frequent keys, with their salt counts in ``_salts``.

    One key is selected per shuffle partition, so any omitted key has fewer rows than an average
    partition. Ties are broken by key, so both sides of a join see the same keys.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_keys = min(num_partitions, MAX_HOT_KEYS)
    # Allow more salts than partitions, because some salts hash to the same partition.
    num_salts = f"least(ceil(_rows / {MIN_ROWS_PER_SALT}), {4 * max_keys})"
    return (
        df.groupBy(*join_keys)
        .agg(*alias_exprs(_rows="count(*)"))
        .filter(f"_rows > {MIN_ROWS_PER_SALT}")
        .orderBy(desc("_rows"), *join_keys)
        .limit(max_keys)
        .selectExpr(*join_keys, f"CAST({num_salts} AS INT) AS _salts")
    )
