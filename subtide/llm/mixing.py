"""Mix data sources according to target weights.

Each source gets a word budget and is repeated for as many full epochs as fit. The remainder is
filled by Efraimidis-Spirakis sampling: every document draws an exponential key scaled by its
quality weight, and documents are selected in key order until their running total meets the budget.

Running totals are range-partitioned, so a source of any size is distributed across all tasks and no
per-source data is collected on a single node. Planning does not shuffle document text.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    get,
    isnull,
    lit,
    when,
    xxhash64,
)

from subtide.functions.columns import alias_exprs, unique_column_name, with_columns
from subtide.llm.corpus import WORD_COUNT
from subtide.operators.lookups import materialize_lookup
from subtide.operators.ordering import running_totals
from subtide.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    qualities: DataFrame | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row of ``docs`` (doc_id, source, text) the mix includes.

    ``weights`` is either a mapping from source to weight (0 if absent) or a sequence cycled over
    the sources in code-point order. The total budget is ``budget_share`` times the corpus word
    count. Each source is capped at ``max_epochs`` times its size, and the excess is redistributed
    to the others by weight. ``qualities`` (doc_id, quality) provides sampling weights for the
    final, partial epoch.

    Returns doc_id, source, row_hash, size (in words), source_size, target (per source), copies and
    taken (size times copies). Each source is within half a document of its target. The plan is
    deterministic for the same rows and ``seed``, regardless of partitioning; ties are broken by id
    and row hash.

    Null is treated as a separate source and sorts last. Null and empty texts have size 0 and are
    never selected; long texts are never truncated. A missing quality defaults to 1, and documents
    with a quality of 0 or less are sampled last. Duplicate rows each count towards the budget and
    get the same number of copies; ids may be null or duplicated. Empty input yields empty output.
    Other columns are ignored.
    """
    keyed_docs = materialize(_with_sampling_keys(docs, qualities, seed), "mix-keys")
    targets = _source_targets(keyed_docs, weights, budget_share, max_epochs)
    sampling_order = [asc_nulls_last("source"), "key", "doc_id", "row_hash"]
    with_totals = running_totals(keyed_docs, sampling_order, ["words"]).join(
        materialize_lookup(
            targets.withColumnRenamed("source", "target_source"), "mix-targets"
        ),
        expr("source <=> target_source"),
    )
    full_epochs_expr = "floor(target / source_size)"
    midpoint_expr = "words_so_far - words_before_source - words / 2"
    in_last_epoch = f"{midpoint_expr} < target - {full_epochs_expr} * source_size"
    copies_expr = (
        f"CAST(IF(size = 0, 0, {full_epochs_expr} + IF({in_last_epoch}, 1, 0)) AS INT)"
    )
    plan = with_columns(
        with_totals, copies=copies_expr, repeat="explode(sequence(1, repeats))"
    )
    return plan.selectExpr(
        *("doc_id", "source", "row_hash", "size", "source_size", "target", "copies"),
        "size * copies AS taken",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` as planned by ``plan_mix``, adding a one-based ``epoch``.

    Other columns are preserved; an existing ``epoch`` column is overwritten.
    """
    id_col, hash_col, copies_col = (
        unique_column_name(docs, name) for name in ("key", "row_hash", "copies")
    )
    selected = (
        plan.filter("copies > 0").select("doc_id", "row_hash", "copies").distinct()
    )
    join_condition = col("doc_id").eqNullSafe(col(id_col)) & (
        _row_hash() == col(hash_col)
    )
    return (
        docs.join(
            materialize_lookup(selected.toDF(id_col, hash_col, copies_col), "mix-plan"),
            join_condition,
        )
        .withColumn("epoch", expr(f"explode(sequence(1, {copies_col}))"))
        .drop(id_col, hash_col, copies_col)
    )


def _row_hash() -> Column:
    return xxhash64("source", isnull("source"), "text")


def _with_sampling_keys(
    docs: DataFrame, qualities: DataFrame | None, seed: int
) -> DataFrame:
    """Return each distinct row with its size, ``repeats`` count, total ``words`` and sampling key."""
    distinct_docs = (
        docs.select(
            "doc_id",
            "source",
            _row_hash().alias("row_hash"),
            *alias_exprs(size=WORD_COUNT),
        )
        .groupBy("doc_id", "source", "row_hash", "size")
        .agg(*alias_exprs(repeats="count(*)"))
    )
    if qualities is None:
        distinct_docs = with_columns(distinct_docs, quality="1D")
    else:
        max_quality = alias_exprs(quality="max(nanvl(CAST(quality AS DOUBLE), NULL))")
        quality_lookup = materialize_lookup(
            qualities.groupBy("doc_id").agg(*max_quality), "mix-qualities"
        )
        distinct_docs = distinct_docs.join(quality_lookup, "doc_id", "left")
    uniform_expr = f"(shiftrightunsigned(xxhash64({seed:d}, doc_id, row_hash), 12) + 0.5D) / pow(2, 52)"
    sampling_key_expr = (
        f"IF(quality <= 0, double('inf'), -ln({uniform_expr}) / coalesce(quality, 1))"
    )
    return with_columns(
        distinct_docs, words="size * repeats", key=sampling_key_expr
    ).drop("quality")


def _source_targets(
    keyed_docs: DataFrame, weights: Weights, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size and target, and the cumulative word count of preceding sources."""
    source_sizes = keyed_docs.groupBy("source").agg(
        *alias_exprs(words="sum(words)", sources="1L")
    )
    ranked = running_totals(
        source_sizes, [asc_nulls_last("source")], ["sources", "words"]
    )
    weighted = ranked.withColumn("weight", _source_weight(weights)).selectExpr(
        "source",
        "weight",
        "words AS source_size",
        "words_so_far - words AS words_before_source",
        f"words_in_all * {float(budget_share)}D AS budget",
        f"words * {max_epochs:d} AS cap",
    )
    # Water-filling: sources reach their caps in this order as words per unit of weight increase.
    # Assuming only the preceding sources are capped gives a lower bound on that rate. The bound is
    # exact for one source, so take the maximum.
    saturation_order = [expr("try_divide(cap, weight)").asc_nulls_last(), "source"]
    with_totals = running_totals(weighted, saturation_order, ["cap", "weight"])
    (words_per_weight,) = (
        with_totals.filter("weight > 0")
        .selectExpr(
            "max((budget - (cap_so_far - cap)) / (weight_in_all - weight_so_far + weight))"
        )
        .first()
    )
    target_expr = (
        f"least(CAST(cap AS DOUBLE), weight * {words_per_weight or 0.0}D) AS target"
    )
    return weighted.selectExpr(
        "source", "source_size", "words_before_source", target_expr
    )


def _source_weight(weights: Weights) -> Column:
    values = [
        float(w)
        for w in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or not all(0 <= value < float("inf") for value in values):
        raise ValueError("Give at least one weight, and only finite ones of 0 or more.")
    if not isinstance(weights, Mapping):
        return get(
            lit(values), expr(f"CAST((sources_so_far - 1) % {len(values)} AS INT)")
        )
    weight_cases = (
        when(col("source").eqNullSafe(name), w) for name, w in zip(weights, values)
    )
    return coalesce(*weight_cases, lit(0.0))
