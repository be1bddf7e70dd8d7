"""Fill-in-the-middle (FIM) examples: move the middle of a text to the end so that a model learns infilling.

The formats follow Bavarian et al., "Efficient Training of Language Models to Fill in the Middle" (2022).
``chunk_memo`` finds the split points within each task, and Spark rearranges the text. No shuffle is needed.
"""

from collections.abc import Iterator
from itertools import permutations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    greatest,
    lit,
    substr,
    substring_index,
    when,
)

from brewline.llm.batches import slice_by_size
from brewline.llm.chunk_memo import UNIT_RULES, ChunkedTexts, ChunkCache
from brewline.llm.corpus import hash_doc_id, text_or_empty, unique_column_name

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"
BYTES_PER_BATCH = 2**19


class Sentinels(NamedTuple):
    """The sentinel tokens that start the three sections of an example."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def check(self) -> None:
        """Raise ``ValueError`` if the sentinels can overlap, which would make parsing an example ambiguous."""
        nested = any(left in right for left, right in permutations(self, 2))
        overlapping = any(
            left.endswith(right[:size])
            for left, right in product(self, self)
            for size in range(1, len(right))
        )
        if nested or overlapping:
            raise ValueError(
                "no sentinel may hold another or end with the beginning of one"
            )


DEFAULT_SENTINELS = Sentinels()


def _cuts(
    text: Column, split_hash_a: Column, split_hash_b: Column, unit: str
) -> Column:
    """Return a struct of the text's ``n_units`` and the code point offsets where its prefix and middle end."""

    @arrow_udf("n_units bigint, prefix_end bigint, middle_end bigint")
    def find_split_points(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        cache = ChunkCache(unit)
        for texts, *hash_arrays in batches:
            results = []
            hashes = np.stack([array.to_numpy() for array in hash_arrays])
            for row_slice in slice_by_size(
                pc.binary_length(texts).to_numpy(), BYTES_PER_BATCH
            ):
                chunked = ChunkedTexts(texts[row_slice], cache)
                split_points = np.sort(
                    hashes[:, row_slice] % (chunked.n_units + 1), axis=0
                )
                results.append(
                    [chunked.n_units, *map(chunked.code_points_in, split_points)]
                )
            yield pa.StructArray.from_arrays(
                list(np.hstack(results)), ["n_units", "prefix_end", "middle_end"]
            )

    return find_split_points(text.cast("binary"), split_hash_a, split_hash_b)


def fill_in_middle(
    docs: DataFrame,
    unit: str = "code_point",
    percent: int = 90,
    suffix_first_percent: int = 20,
    sentinels: Sentinels = DEFAULT_SENTINELS,
    seed: int = 1,
) -> DataFrame:
    """Split ``percent`` of the texts at two random unit boundaries and move the middle to the end.

    A ``unit`` is a "code_point", a "word" with its trailing whitespace, or a "line" with its line feed.
    Leading whitespace counts as a word. Four hashes of ``seed`` and the id determine the two split
    points, whether the text is rearranged, and whether its suffix comes first. Adds ``n_units``, ``form``,
    ``output``, and the section lengths in code points, ``prefix_chars`` and ``middle_chars``:

        psm     <P>prefix<S>suffix<M>middle
        spm     <S>suffix<P>prefix<M>middle
        plain   the unchanged text, with both lengths null

    Null and empty texts produce empty plain output. A text that contains a sentinel stays plain, so that
    ``restore_text`` can invert every example. Equal split points give an empty middle. Rows of any length
    are processed independently, so duplicate rows give the same example. Otherwise the conventions in
    ``corpus`` apply.
    """
    if unit not in UNIT_RULES:
        raise ValueError(f"unit must be one of {', '.join(UNIT_RULES)}")
    sentinels.check()
    split_hash_a, split_hash_b, sample_hash, order_hash = hash_doc_id(
        col("doc_id"), seed
    )[:4]
    text = text_or_empty()
    splits_col = unique_column_name(docs, "_cuts")
    contains_sentinel = greatest(*[text.contains(sentinel) for sentinel in sentinels])
    form = (
        when((text == "") | (sample_hash % 100 >= percent) | contains_sentinel, PLAIN)
        .when(order_hash % 100 < suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    with_splits = docs.withColumns(
        {splits_col: _cuts(text, split_hash_a, split_hash_b, unit), "form": form}
    )

    form = col("form")
    prefix_end = col(splits_col)["prefix_end"]
    middle_end = col(splits_col)["middle_end"]
    prefix = [lit(sentinels.prefix), F.left(text, prefix_end)]
    suffix = [lit(sentinels.suffix), substr(text, middle_end + 1)]
    middle = [
        lit(sentinels.middle),
        substr(text, prefix_end + 1, middle_end - prefix_end),
    ]
    output = when(form == PREFIX_FIRST, concat(*prefix, *suffix, *middle))
    output = output.when(
        form == SUFFIX_FIRST, concat(*suffix, *prefix, *middle)
    ).otherwise(text)
    output_cols = {
        "n_units": col(splits_col)["n_units"],
        "prefix_chars": when(form != PLAIN, prefix_end),
        "middle_chars": when(form != PLAIN, middle_end - prefix_end),
        "output": output,
    }
    return with_splits.withColumns(output_cols).drop(splits_col)


def restore_text(
    output: Column, form: Column, sentinels: Sentinels = DEFAULT_SENTINELS
) -> Column:
    """Reconstruct the original text from a ``fill_in_middle`` example."""

    def extract_section(start_sentinel: str) -> Column:
        section = substring_index(output, start_sentinel, -1)
        for end_sentinel in (
            sentinel for sentinel in sentinels if sentinel != start_sentinel
        ):
            section = substring_index(section, end_sentinel, 1)
        return section

    middle = substring_index(output, sentinels.middle, -1)
    restored = concat(
        extract_section(sentinels.prefix), middle, extract_section(sentinels.suffix)
    )
    return when(form == PLAIN, output).otherwise(restored)
