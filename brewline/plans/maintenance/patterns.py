"""Fault log analysis: recurring faults, machines with similar fault codes, and incident grouping."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_intersect,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lag,
    lit,
    pmod,
    size,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.window import WindowSpec

from brewline.functions.calendar import to_micros
from brewline.functions.columns import stable_argmax, sorted_comma_list
from brewline.operators.graphs import component_labels
from brewline.operators.joins import lookup_join
from brewline.operators.ordering import rolling_counts
from brewline.operators.similarity import jaccard, find_similar_peers
from brewline.plans.maintenance.fleet import deduplicate_events

# A fault is recurring if a machine logs the same code at least REPEAT_COUNT times within REPEAT_WINDOW.
SERIES_KEY = ["machine_id", "fault_code"]
REPEAT_COUNT = 3
REPEAT_WINDOW = timedelta(days=18)
LOCATION_WINDOW = timedelta(hours=24)


def select_valid_faults(events: DataFrame) -> DataFrame:
    """Select the event id, machine id, fault code and timestamp, dropping rows where any is null."""
    return events.select("event_id", *SERIES_KEY, "event_ts").dropna()


def recurring_faults(
    events: DataFrame, window: timedelta = REPEAT_WINDOW, min_count: int = REPEAT_COUNT
) -> DataFrame:
    """Find machine and code pairs with at least ``min_count`` faults within ``window``, and when each first peaked."""
    counts = rolling_counts(
        select_valid_faults(events).distinct(), SERIES_KEY, "event_ts", window
    )
    first_peak = stable_argmax(col("window_count"), "event_ts")
    peaks = counts.groupBy(*SERIES_KEY).agg(
        F.max("window_count").alias("peak_count"),
        first_peak.alias("peak_ts"),
        F.sum("events").alias("total_events"),
    )
    return peaks.filter(col("peak_count") >= min_count)


def collect_fault_code_sets(events: DataFrame) -> DataFrame:
    """Collect each machine's distinct fault ``codes``. The array size is bounded by the fault code cardinality."""
    return (
        events.dropna(subset=SERIES_KEY)
        .groupBy("machine_id")
        .agg(collect_set("fault_code").alias("codes"))
    )


def similar_faults(events: DataFrame, machine_id: str) -> DataFrame:
    """Find other machines that share fault codes with ``machine_id``, with the Jaccard similarity of the code sets."""
    is_target = col("machine_id") == machine_id
    target_codes = events.filter(is_target).agg(collect_set("fault_code")).scalar()
    shared_codes = array_intersect("codes", "target")
    candidates = collect_fault_code_sets(events.filter(~is_target)).withColumn(
        "target", target_codes
    )
    return candidates.filter(size(shared_codes) > 0).select(
        "machine_id",
        size(shared_codes).alias("shared_count"),
        sorted_comma_list(shared_codes).alias("shared_codes"),
        jaccard(col("codes"), col("target")).alias("jaccard"),
    )


def similar_machines(
    events: DataFrame, threshold: Fraction = Fraction(4, 5), exact: bool = True
) -> DataFrame:
    """Find a peer with similar fault codes for each machine that has one. May miss a few unless ``exact`` is set."""
    peers = find_similar_peers(
        collect_fault_code_sets(events), "machine_id", "codes", threshold, exact
    )
    return peers.withColumnRenamed("peer", "peer_machine_id")


def group_incidents(
    events: DataFrame,
    machines: DataFrame,
    repeat_window: timedelta = REPEAT_WINDOW,
    location_window: timedelta = LOCATION_WINDOW,
) -> DataFrame:
    """Return each fault's incident id (the incident's lowest ``event_id``) and incident size.

    Two faults are linked if they share a machine and code within ``repeat_window``, or share a
    location within ``location_window``. An incident is a connected component of the resulting graph.

    Edges never cross a *site*: a location, or a machine and code pair if the machine has no location.
    Faults are pre-aggregated into time slots short enough that all of a site's faults in one slot are
    linked. Each site's graph then has at most one node per slot, regardless of fault volume, so it fits
    in a single row and no distributed iteration is needed.
    """
    location = col("location_name")
    event_micros = unix_micros("event_ts")
    site = when(location.isNotNull(), array(location)).when(
        col("fault_code").isNotNull(), array(*SERIES_KEY)
    )
    slot = event_micros - pmod(
        event_micros, lit(to_micros(min(repeat_window, location_window)))
    )

    def with_site(df: DataFrame) -> DataFrame:
        return df.join(
            machines.select("machine_id", location), "machine_id", "left"
        ).withColumn("site", site)

    valid_events = events.filter(
        col("machine_id").isNotNull() & col("event_ts").isNotNull()
    )
    faults = deduplicate_events(valid_events, *SERIES_KEY, "event_ts").withColumn(
        "slot", slot
    )
    series_slots = faults.groupBy(*SERIES_KEY, "slot").agg(
        F.min(event_micros).alias("first"),
        F.max(event_micros).alias("last"),
        F.min("event_id").alias("lowest_id"),
        count("*").alias("faults"),
    )
    slots = _link_slots(
        with_site(series_slots).dropna(subset="site"), repeat_window, location_window
    )
    # A fault with no location and no code has a null site, so it becomes a single-fault incident.
    return lookup_join(with_site(faults), _label_slots(slots), ["site", "slot"]).select(
        "event_id",
        coalesce("incident_id", "event_id").alias("incident_id"),
        coalesce("incident_size", lit(1)).alias("incident_size"),
    )


def _link_slots(
    series_slots: DataFrame, repeat_window: timedelta, location_window: timedelta
) -> DataFrame:
    """Aggregate to one row per site and slot, with its edges to earlier slots in ``links``."""
    repeat_link = when(
        col("fault_code").isNotNull(),
        _previous_slot_within(repeat_window, Window.partitionBy(*SERIES_KEY)),
    )
    slots = (
        series_slots.withColumn("repeats", repeat_link)
        .groupBy("site", "location_name", "slot")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.min("lowest_id").alias("lowest_id"),
            F.sum("faults").alias("faults"),
            collect_set("repeats").alias("repeats"),
        )
    )
    has_location = col("location_name").isNotNull()
    location_link = when(
        has_location, _previous_slot_within(location_window, Window.partitionBy("site"))
    )
    return slots.withColumn(
        "links", array_compact(array_append("repeats", location_link))
    )


def _previous_slot_within(max_gap: timedelta, partition: WindowSpec) -> Column:
    """Return the partition's previous slot if its last fault is within ``max_gap`` of this slot's first, else null."""
    window = partition.orderBy("slot")
    return when(
        col("first") - lag("last").over(window) <= to_micros(max_gap),
        lag("slot").over(window),
    )


def _label_slots(slots: DataFrame) -> DataFrame:
    """Assign each slot an incident id and size from the connected components of its site's ``links``."""
    graphs = slots.groupBy("site").agg(
        collect_list(struct("slot", "links", "lowest_id", "faults")).alias("node")
    )
    labelled = graphs.withColumn(
        "component", component_labels(col("node.slot"), col("node.links"))
    )
    incident_window = Window.partitionBy("site", "component")
    return labelled.select("site", inline(arrays_zip("node", "component"))).select(
        "site",
        "node.slot",
        F.min("node.lowest_id").over(incident_window).alias("incident_id"),
        F.sum("node.faults").over(incident_window).alias("incident_size"),
    )
