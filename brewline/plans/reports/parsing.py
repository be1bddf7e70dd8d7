"""Parse mixed-format report files into text. A bad file produces an error row instead of failing the job."""

import re
from collections.abc import Callable, Iterator, Mapping
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    lit,
    posexplode_outer,
    struct,
    when,
    zeroifnull,
)

from brewline.functions import documents
from brewline.functions.text import utf8_text
from brewline.operators.frames import evaluate_once

# A decoder converts a binary column to a string column, returning null for unreadable content.
Decoder = Callable[[Column], Column]

DECODERS: Mapping[str, Decoder] = {
    ".pdf": documents.pdf_text,
    ".json": documents.layout_text,
    ".txt": utf8_text,
    ".html": documents.html_text,
}


class FileDecoder:
    """Decoder that wraps a Python bytes-to-text function, such as one from a PDF or OCR library.

    Files are processed in Arrow batches. If the function raises, that file gets null text and the
    error is recorded as its ``failure``; the rest of the batch and the job continue.
    """

    def __init__(self, decode: Callable[[bytes], str | None]):
        def try_decode(content: bytes | None) -> dict[str, bytes | str | None]:
            try:
                text = None if content is None else decode(content)
                return {"text": None if text is None else text.encode()}
            except Exception as error:
                return {"failure": ascii(error)}

        @arrow_udf("text string, failure string")
        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            result_type = pa.struct({"text": pa.string(), "failure": pa.string()})
            for batch in batches:
                yield pa.array(
                    [try_decode(content.as_py()) for content in batch], result_type
                )

        self._outcomes = decode_batches

    def __call__(self, content: Column) -> Column:
        return self._outcomes(content)["text"]

    def failure(self, content: Column) -> Column:
        """Return the decode error, if any. Selecting it with the text of the same input adds no extra UDF call."""
        return self._outcomes(content)["failure"]


def filter_by_extension(files: DataFrame, extension: str) -> DataFrame:
    """Filter files by case-sensitive extension and rename ``file_name`` to ``source_file``."""
    return files.filter(col("file_name").endswith(extension)).withColumnRenamed(
        "file_name", "source_file"
    )


def decode_documents(
    files: DataFrame, decoders: Mapping[str, Decoder] = DECODERS
) -> DataFrame:
    """Decode each file into ``raw_text``, with ``problem`` holding the error to report if it has no text.

    Each decoder receives only the files that match its extension, ignoring case.
    """
    extension_matches = {
        extension: col("source_file").rlike(rf"(?i){re.escape(extension)}\z")
        for extension in decoders
    }
    text_cols, failure_cols = [], []
    for extension, decoder in decoders.items():
        if isinstance(decoder, FileDecoder):
            # Spark evaluates Python UDFs on every row, even inside a conditional, so null out other files' content.
            content = when(extension_matches[extension], col("content"))
            text_cols.append(decoder(content))
            failure_cols.append(decoder.failure(content))
        else:
            text_cols.append(
                when(extension_matches[extension], decoder(col("content")))
            )
    unreadable_error = concat_ws(": ", lit("unreadable"), *failure_cols)
    error_message = when(
        reduce(or_, extension_matches.values()), unreadable_error
    ).otherwise("unsupported")
    decode_result = struct(
        coalesce(*text_cols).alias("raw_text"), error_message.alias("problem")
    )
    decoded = evaluate_once(
        files.withColumnRenamed("file_name", "source_file"), "outcome", decode_result
    )
    return decoded.select("*", "outcome.*").drop("content", "outcome")


def parse_documents(
    files: DataFrame, decoders: Mapping[str, Decoder] = DECODERS
) -> DataFrame:
    """Return one numbered row per non-blank line of each file.

    A file with no lines produces element 0 with ``error`` set to "unsupported" or "unreadable". Any
    exception caught by a ``FileDecoder`` is appended to "unreadable" after a colon.
    """
    lines = posexplode_outer(documents.non_blank_lines("raw_text")).alias(
        "place", "content"
    )
    return (
        decode_documents(files, decoders)
        .select("source_file", "problem", lines)
        .select(
            "source_file",
            zeroifnull(col("place") + 1).alias("element_no"),
            "content",
            when(col("content").isNull(), col("problem")).alias("error"),
        )
    )


def flatten_layouts(files: DataFrame) -> DataFrame:
    """Return the element count and plain text of each JSON layout tree from the scanning service."""
    layouts = filter_by_extension(files, ".json").select(
        "source_file", documents.parse_layout_elements("content").alias("elements")
    )
    elements = col("elements")
    return layouts.select(
        "source_file",
        array_size(elements).alias("element_count"),
        documents.flatten_elements(elements).alias("raw_text"),
    )
