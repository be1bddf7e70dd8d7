"""Read PDF reports for queries, either from warehouse tables or by parsing the files in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from brewline.operators.sizing import repartition_if_small
from brewline.plans.reports import extraction
from brewline.sources.schemas import FAULT_REPORT_FILES
from brewline.sources.warehouse import Warehouse
from brewline.streaming.reports import stored_reports


def read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    files = spark.read.schema(FAULT_REPORT_FILES).parquet(
        f"{data_dir}/fault_report_files.parquet"
    )
    return repartition_if_small(files)


def read_texts(spark: SparkSession, data_dir: str, location: str | None) -> DataFrame:
    """Return each report's ``source_file`` and ``raw_text``."""
    if location is None:
        return extraction.report_texts(read_files(spark, data_dir))
    return stored_reports(Warehouse(spark, location), data_dir).fault_reports_raw


def read_reports(spark: SparkSession, data_dir: str, location: str | None) -> DataFrame:
    """Return each report's ``source_file``, seven extracted fields and ``report_day``."""
    if location is None:
        return extraction.structured_reports(read_files(spark, data_dir))
    return extraction.with_report_day(
        stored_reports(Warehouse(spark, location), data_dir).fault_reports_structured
    )
