"""Track which input files have been ingested into a landing directory.

Each delivery adds a receipt, a numbered text file listing its input files. This log grows without bound,
so it is queried with a Spark join and never loaded into a single process.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from brewline.sources.folders import Folder

# Hidden from readers of the landed data and overwritten together with it.
RECEIPTS_DIR = "_deliveries/receipts"
RECEIPT_PREFIX = "receipt-"
# Legacy landing directories store receipts at the root, under a prefix that Spark ignores.
HIDDEN_RECEIPT_PREFIX = "_RECEIPT-"


@dataclass(frozen=True)
class Receipts:
    """The log of ingested files for the landing directory or single delivery at ``path``."""

    spark: SparkSession
    path: str

    def write(self, number: int, files: Iterable[str]) -> None:
        self._folder().write_text(f"{RECEIPT_PREFIX}{number}", "\n".join(files))

    def next_number(self) -> int:
        return max(self._folder().numbers(RECEIPT_PREFIX), default=-1) + 1

    def lacking(self, files_df: DataFrame) -> DataFrame:
        """Return the rows whose ``file`` is not listed in any receipt."""
        ingested_df = self.spark.read.text(self._folder().uri).toDF("file")
        return files_df.join(ingested_df, "file", "left_anti")

    def _folder(self) -> Folder:
        folder = Folder(self.spark, f"{self.path}/{RECEIPTS_DIR}")
        folder.create()
        for number in Folder(self.spark, self.path).numbers(HIDDEN_RECEIPT_PREFIX):
            legacy_receipt = Folder(
                self.spark, f"{self.path}/{HIDDEN_RECEIPT_PREFIX}{number}"
            )
            legacy_receipt.move_into(
                Folder(self.spark, f"{folder.uri}/{RECEIPT_PREFIX}{number}")
            )
        return folder
