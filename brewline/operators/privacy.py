"""Mask or reject rows that contain PII. Both operators also support streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_replace, when

from brewline.functions.pii import PII_KINDS, PiiKind, detect_pii_kinds


def mask_pii(
    df: DataFrame, text_col: str, kinds: Sequence[PiiKind] = PII_KINDS
) -> DataFrame:
    """Replace PII in ``text_col`` with tags and add a count column per kind, such as ``emails``.

    Kinds are applied in order, each to the output of the previous one. Null text stays null, with counts of 0.
    """
    for kind in kinds:
        count_col = kind.plural
        masked = when(
            col(count_col) > 0, regexp_replace(text_col, kind.pattern, kind.tag)
        ).otherwise(col(text_col))
        df = df.withColumn(count_col, kind.count_in(col(text_col))).withColumn(
            text_col, masked
        )
    return df


def flag_pii(
    df: DataFrame, text_col: str, kinds: Sequence[PiiKind] = PII_KINDS
) -> DataFrame:
    """Add the detected PII ``kinds`` and an ``outcome``: rejected if any were found, otherwise accepted."""
    flagged = df.withColumn("kinds", detect_pii_kinds(text_col, kinds))
    return flagged.withColumn(
        "outcome", when(col("kinds").isNull(), "accepted").otherwise("rejected")
    )
