"""Weighted source mixing, with an epoch cap to limit oversampling of small sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from brewline.llm.corpus import (
    NON_WHITESPACE_PATTERN,
    text_or_empty,
    unique_column_name,
)
from brewline.operators.joins import lookup_join
from brewline.operators.ordering import number_rows, running_totals
from brewline.sources.scratch import snapshot, working_space


def _source_key() -> Column:
    # Wrap the source in a struct to make the join key null-safe.
    return struct(col("source").cast("string").alias("source"))


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    sources = number_rows(docs.select("source").distinct(), [asc_nulls_last("source")])
    weights = lit([float(weight) for weight in cycle])
    return sources.select(
        "source", weights[(col("position") - 1) % len(cycle)].alias("weight")
    )


def allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target``: its share of ``budget`` by ``weight``, capped at ``max_epochs * source_size``.

    Sources over their cap are clamped, and the remaining budget is redistributed among the others by
    weight until none exceeds its cap. If every source is capped, part of the budget stays unused.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    budget_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * budget_per_weight >= cap
        n_capped, capped_total, uncapped_weight = sources.agg(
            count_if(is_capped),
            zeroifnull(F.sum(when(is_capped, cap))),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * budget_per_weight))
        budget_per_weight = max(
            budget_per_weight, (budget - capped_total) / uncapped_weight
        )
        prev_n_capped = n_capped


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Compute the ``copies`` of each row needed for a mix of ``budget_share`` times the corpus word count.

    ``weights`` has ``source`` and ``weight`` columns. Also adds ``size`` (whitespace-delimited word
    count), ``source_size``, the source's ``target`` and ``taken`` (``size * copies``).

    For example, a source with 2.4 epochs contributes two copies of every row. Rows then get a third
    copy in seeded random order until their word count is closest to the remaining 0.4 epochs, so each
    source is within half a document of its target. Sampling uses one hash threshold per source, and
    document text is never sorted.

    Null is treated as a regular source. Sources with a missing, null or negative weight get no copies;
    multiple weights for a source are summed. Null or empty text has size 0. Duplicate rows each count
    towards their source and get the same number of copies. Otherwise, the conventions in ``corpus`` apply.
    """
    n_words = regexp_count(text_or_empty(), lit(NON_WHITESPACE_PATTERN)).cast("bigint")
    sample_hash = xxhash64(lit(seed), "doc_id", "text")
    key_col = unique_column_name(docs, "_source")
    plan_col = unique_column_name(docs, "_plan")

    with working_space(docs.sparkSession) as store:
        sizes_by_hash = store(
            docs.groupBy(_source_key().alias(key_col), sample_hash.alias("draw")).agg(
                F.sum(n_words).alias("size")
            )
        )
        source_weights = weights.groupBy(_source_key().alias(key_col)).agg(
            F.sum("weight").alias("weight")
        )
        source_sizes = sizes_by_hash.groupBy(key_col).agg(
            F.sum("size").alias("source_size")
        )
        sources = store(
            source_sizes.join(source_weights, key_col, "left").withColumn(
                "weight", greatest("weight", lit(0.0))
            )
        )
        corpus_size = sources.agg(zeroifnull(F.sum("source_size"))).first()[0]
        targets = allocate_budget(sources, budget_share * corpus_size, max_epochs)
        targets = targets.withColumn(
            "epochs", zeroifnull(floor(try_divide("target", "source_size")))
        )

        cumulative_sizes = lookup_join(
            running_totals(sizes_by_hash, [key_col], ["draw"], {"so_far": col("size")}),
            targets,
            key_col,
        )
        remainder = col("target") - col("epochs") * col("source_size")
        partial_epoch = cumulative_sizes.filter(
            col("so_far") - col("size") / 2 < remainder
        )
        plans = targets.join(
            partial_epoch.groupBy(key_col).agg(F.max("draw").alias("last_draw")),
            key_col,
            "left",
        )
        plans = snapshot(
            plans.select(
                key_col,
                struct("source_size", "target", "epochs", "last_draw").alias(plan_col),
            )
        )

    plan = col(plan_col)
    copies = plan["epochs"] + when(sample_hash <= plan["last_draw"], 1).otherwise(0)
    return (
        lookup_join(docs.withColumn(key_col, _source_key()), plans, key_col)
        .withColumns(
            {
                "size": n_words,
                "source_size": plan["source_size"],
                "target": plan["target"],
                "copies": copies,
            }
        )
        .withColumn("taken", col("size") * col("copies"))
        .drop(key_col, plan_col)
    )


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """Explode each row from ``mix_sources`` into ``copies`` rows, numbered by a one-based ``epoch``."""
    return mixed.withColumn(
        "epoch", explode(when(col("copies") > 0, sequence(lit(1), "copies")))
    )
