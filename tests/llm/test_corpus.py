from functools import partial

import pytest

from brewline.llm.licenses import scan_licenses
from brewline.llm.line_dedup import dedup_lines
from brewline.llm.secrets import scan_secrets
from brewline.llm.simhash import drop_near_duplicates, near_duplicate_groups
from brewline.llm.suffix_dedup import remove_repeats
from tests.support import make_df

OPERATORS = [
    dedup_lines,
    near_duplicate_groups,
    drop_near_duplicates,
    remove_repeats,
    scan_licenses,
    pytest.param(partial(scan_secrets, forest=None), id="scan_secrets"),
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_fails_fast_on_string_doc_ids(spark, operator):
    docs = make_df(
        spark,
        "doc_id string, text string, source string",
        [("urn:a", "some text", "web")],
    )
    with pytest.raises(TypeError, match="doc_id must be an integer, not string"):
        operator(docs)
