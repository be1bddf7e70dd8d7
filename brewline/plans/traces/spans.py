"""Reconstruct and analyze traces from their spans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    greatest,
    least,
    lit,
    size,
    sort_array,
    spark_partition_id,
    stack,
    struct,
    transform,
    when,
    zeroifnull,
)

from brewline.operators.graphs import resolve_hierarchy
from brewline.operators.joins import lookup_join
from brewline.operators.ordering import running_totals

ERROR = "ERROR"
ROOT_COLUMNS = ("end_ms", "state", "input", "output")


def _first_root(*columns: str) -> Column:
    """Build an aggregate that selects the earliest span without a parent, breaking ties by lowest span ID."""
    return F.min(
        when(col("parent_span_id").isNull(), struct("start_ms", "span_id", *columns))
    ).alias("root")


def trace_roots(spans: DataFrame, *columns: str) -> DataFrame:
    """Return the start time, ID and ``columns`` of each trace's root span, which holds its request and response."""
    candidates = spans.filter(col("parent_span_id").isNull())
    return (
        candidates.groupBy("trace_id")
        .agg(_first_root(*columns))
        .select("trace_id", "root.*")
    )


def collect_call_chunks(spans: DataFrame) -> DataFrame:
    """Collect each trace's sorted, distinct ``calls`` and first ``root`` into chunks numbered by ``stretch``.

    Spans are range-partitioned by trace ID, start time and span ID. This can split an oversized trace
    anywhere, even within one millisecond, while keeping duplicates of a span in the same partition.
    """
    is_root = col("parent_span_id").isNull()
    pruned = spans.withColumns(
        {name: when(is_root, col(name)) for name in ROOT_COLUMNS}
    )
    partitioned = pruned.repartitionByRange(
        "trace_id", "start_ms", "span_id"
    ).withColumn("stretch", spark_partition_id())
    calls = sort_array(collect_set(struct("start_ms", "span_id", "tool")))
    return partitioned.groupBy("trace_id", "stretch").agg(
        calls.alias("calls"), _first_root(*ROOT_COLUMNS)
    )


def trace_summary(spans: DataFrame, state: str | None = None) -> DataFrame:
    """Return each trace's request, response, state, duration and ordered tool calls, optionally filtered by ``state``.

    To limit skew, spans are sorted and concatenated per chunk. An oversized trace is spread across many
    tasks, and only its partial results are merged in a single task.
    """
    chunks = collect_call_chunks(spans)

    def concat_tool_names(calls: Column) -> Column:
        return when(size(calls) > 0, array_join(calls["tool"], ","))

    # The trace's root is not known yet, so build each chunk's tool list with and without its candidate root.
    root_id = col("root.span_id")
    non_root_calls = F.filter("calls", lambda call: call["span_id"] != root_id)
    chunk_summary = struct(
        "stretch",
        root_id,
        concat_tool_names(col("calls")).alias("all"),
        concat_tool_names(non_root_calls).alias("others"),
    )
    traces = chunks.withColumn("piece", chunk_summary).groupBy("trace_id")
    traces = traces.agg(
        F.min("root").alias("root"),
        F.sum(size("calls")).alias("span_count"),
        sort_array(collect_list("piece")).alias("pieces"),
    )
    tool_lists = array_compact(
        transform(
            "pieces",
            lambda chunk: when(chunk["span_id"] == root_id, chunk["others"]).otherwise(
                chunk["all"]
            ),
        )
    )
    summary = traces.select(
        "trace_id",
        col("root.input").alias("request"),
        col("root.output").alias("response"),
        "root.state",
        (col("root.end_ms") - col("root.start_ms")).alias("duration_ms"),
        "span_count",
        when(size(tool_lists) > 0, array_join(tool_lists, ",")).alias("tools"),
    )
    return summary if state is None else summary.filter(col("state") == state)


def find_root_causes(spans: DataFrame) -> DataFrame:
    """Return the earliest failed span with no failed children for each failed trace."""
    errors = spans.filter(col("state") == ERROR)
    error_parents = errors.select(
        "trace_id", col("parent_span_id").alias("span_id"), lit(True).alias("passed_on")
    )
    distinct_errors = errors.select(
        "trace_id", "span_id", "start_ms", "tool", "output"
    ).distinct()
    candidate_cause = when(
        col("passed_on").isNull(), struct("start_ms", "span_id", "tool", "output")
    )
    causes = (
        lookup_join(distinct_errors, error_parents.distinct(), ["trace_id", "span_id"])
        .groupBy("trace_id")
        .agg(count("*").alias("error_spans"), F.min(candidate_cause).alias("cause"))
    )
    failed_traces = (
        trace_roots(spans, "state", "input")
        .filter(col("state") == ERROR)
        .withColumnRenamed("input", "request")
    )
    cause_columns = [
        col("cause")[name].alias(f"cause_{name}")
        for name in ("span_id", "tool", "output")
    ]
    return failed_traces.join(causes, "trace_id").select(
        "trace_id", "request", "error_spans", *cause_columns
    )


def build_span_waterfall(spans: DataFrame) -> DataFrame:
    """Return each span's depth, sub-agent, start offset from the root span and duration."""
    distinct_spans = spans.select(
        "trace_id", "span_id", "parent_span_id", "tool", "start_ms", "end_ms"
    ).distinct()
    hierarchy = resolve_hierarchy(
        distinct_spans,
        "trace_id",
        "span_id",
        "parent_span_id",
        of_root="start_ms",
        of_branch="tool",
    )
    return hierarchy.select(
        "span_id",
        "trace_id",
        "tool",
        "depth",
        "branch_tool",
        (col("start_ms") - col("root_start_ms")).alias("offset_ms"),
        (col("end_ms") - col("start_ms")).alias("duration_ms"),
    )


def _time_in_child_spans(spans: DataFrame) -> DataFrame:
    """Compute ``below_ms``, the time within each span during which at least one child was running.

    Uses a sweep line with +1 at each child's start and -1 at its end. An interval opens when the running
    total rises above zero and closes when it returns to zero, which scales to any number of children.
    """
    span_keys = ["trace_id", "span_id"]
    children = spans.select(
        "trace_id", col("parent_span_id").alias("span_id"), "start_ms", "end_ms"
    ).dropna()
    parents = spans.select(*span_keys, col("start_ms").alias("origin"), "ms").dropna()
    start_offset = greatest(col("start_ms") - col("origin"), lit(0))
    end_offset = least(col("end_ms") - col("origin"), col("ms"))
    intervals = lookup_join(children, parents, span_keys, "inner").filter(
        start_offset < end_offset
    )
    deltas = intervals.select(
        *span_keys,
        stack(lit(2), start_offset, lit(1), end_offset, lit(-1)).alias("at", "change"),
    )
    deltas = deltas.groupBy(*span_keys, "at").agg(F.sum("change").alias("change"))

    active_counts = running_totals(
        deltas, span_keys, ["at"], {"running": col("change")}
    )
    was_active = col("running") > col("change")
    is_active = col("running") > 0
    sign = was_active.cast("int") - is_active.cast("int")
    return active_counts.groupBy(*span_keys).agg(
        F.sum(col("at") * sign).alias("below_ms")
    )


def profile_tools(spans: DataFrame) -> DataFrame:
    """Return each tool's call and error counts, total and maximum duration, and self time (excluding child spans).

    Spans whose end time is null or earlier than their start time contribute no duration.
    """
    duration = when(col("end_ms") >= col("start_ms"), col("end_ms") - col("start_ms"))
    distinct_spans = spans.drop("input", "output").distinct().withColumn("ms", duration)
    child_times = _time_in_child_spans(distinct_spans)
    self_time = col("ms") - zeroifnull("below_ms")
    return (
        distinct_spans.join(child_times, ["trace_id", "span_id"], "left")
        .groupBy("tool")
        .agg(
            count("*").alias("calls"),
            count_if(col("state") == ERROR).alias("errors"),
            F.sum("ms").alias("total_ms"),
            F.sum(self_time).alias("own_ms"),
            F.max("ms").alias("slowest_ms"),
        )
    )
