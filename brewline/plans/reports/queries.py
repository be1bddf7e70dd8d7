"""Fault report queries and jobs over a data directory.

Queries given a ``location`` read the report tables stored there, building them first if they are
missing. Without one, they parse the files in the data directory on the fly.
"""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from brewline.operators.frames import union_with_label
from brewline.operators.search import bm25_search
from brewline.plans.reports import analysis, parsing, prose
from brewline.plans.reports.access import read_files, read_reports, read_texts
from brewline.plans.reports.custom_fields import extract_custom_fields
from brewline.sources.schemas import (
    FAULT_EVENTS,
    FAULT_LETTERS,
    MACHINES,
    SERVICE_ORDERS,
)
from brewline.sources.warehouse import Warehouse

TRAINING_CUTOFF = datetime(2026, 1, 1, tzinfo=UTC)
DEFAULT_QUESTIONS = (
    "What did the report for ESM-0000003 say about pressure?",
    "Steam wand drips at Larkfen Quay",
    "Why do the burrs lock up?",
)
HISTORY_FIELDS = MappingProxyType(
    {
        "technician_name": (
            "The last repair was done by [Dorkal Mirvek].",
            "Your technician [K. Novtav] knows the way.",
        ),
        "last_service_date": ("The last service was on [March 3, 2025].",),
        "earlier_fault_code": (
            "This is not the old [PR-21] problem.",
            "Last year's [GR-14] was fixed and has not come back.",
        ),
    }
)


def report_document_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every PDF, JSON, text and HTML report into text elements; a bad file produces an error row."""
    return parsing.parse_documents(read_files(spark, data_dir))


def report_layout_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the layout trees of scanned reports into plain text."""
    return parsing.flatten_layouts(read_files(spark, data_dir))


def _read_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_letters = spark.read.schema(FAULT_LETTERS).parquet(
        f"{data_dir}/fault_letters.parquet"
    )
    return (
        raw_letters.select("letter_id", "body", "received_ts")
        .toDF("letter", "body", "received")
        .dropDuplicates(["letter"])
    )


def _get_prose_model(
    spark: SparkSession, data_dir: str, location: str | None
) -> prose.ProseModel:
    """Load the model stored at ``location``, or train one on the data directory's letters and report files."""

    def train() -> prose.ProseModel:
        labelled_reports, prose_reports = prose.split_by_style(
            parsing.decode_documents(read_files(spark, data_dir))
        )
        sources = {"file": prose_reports, "mail": _read_letters(spark, data_dir)}
        normalized_sources = {
            name: df.withColumn("letter", col("letter").cast("string"))
            for name, df in sources.items()
        }
        letters = union_with_label(normalized_sources, "source").withColumn(
            "letter", concat_ws("/", "source", "letter")
        )
        events = spark.read.schema(FAULT_EVENTS).parquet(
            f"{data_dir}/fault_events.parquet"
        )
        machines = spark.read.schema(MACHINES).parquet(f"{data_dir}/machines.parquet")
        return prose.train_prose_model(letters, labelled_reports, events, machines)

    return (
        train()
        if location is None
        else prose.load_or_train_prose_model(Warehouse(spark, location), train)
    )


def report_prose_extract(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Extract the seven fields from free-text report files, using a model that needs no manual labels."""
    _, letters = prose.split_by_style(
        parsing.decode_documents(read_files(spark, data_dir))
    )
    extracted = prose.extract_from_prose(
        letters, _get_prose_model(spark, data_dir, location)
    )
    return extracted.withColumnRenamed("letter", "source_file")


def fault_letter_extract(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Extract the seven report fields from mailed letters, rejecting false matches by context learned from the fault log."""
    extracted = prose.extract_from_prose(
        _read_letters(spark, data_dir), _get_prose_model(spark, data_dir, location)
    )
    return extracted.withColumnRenamed("letter", "letter_id")


def prose_custom_field_extract(
    spark: SparkSession,
    data_dir: str,
    fields: Mapping[str, Sequence[str]] = HISTORY_FIELDS,
) -> DataFrame:
    """Extract custom fields, defined by example sentences, from mailed letters. Defaults to repair history fields."""
    return extract_custom_fields(
        _read_letters(spark, data_dir), fields
    ).withColumnRenamed("letter", "letter_id")


def reports_by_date(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return all PDF reports, newest first."""
    return analysis.reports_by_date(read_reports(spark, data_dir, location))


def latest_report_per_machine(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the latest report for each machine."""
    return analysis.latest_report(read_reports(spark, data_dir, location))


def report_event_match(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Validate each report against the machine registry and match it to the fault event it describes."""
    reports = read_reports(spark, data_dir, location)
    machines = spark.read.schema(MACHINES).parquet(f"{data_dir}/machines.parquet")
    events = spark.read.schema(FAULT_EVENTS).parquet(f"{data_dir}/fault_events.parquet")
    return analysis.match_events(reports, machines, events)
