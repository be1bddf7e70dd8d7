"""Credential detection and redaction, with a random forest to filter false positives.

A high-recall regex extracts candidates: long unbroken tokens, passwords in URLs, the last line of a
key block, and values of assignments, tags or options with names such as ``password``. Most are long
words, numbers, checksums or placeholders. The forest is trained on labelled findings to classify them
by length, character transitions, dictionary coverage, path and surrounding words. It is compiled to
a single SQL expression, so scanning runs no Python and needs no model file.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    get,
    greatest,
    left,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    sort_array,
    struct,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from brewline.functions.columns import bind_once
from brewline.llm.corpus import (
    split_around_spans,
    document_key,
    array_or_empty,
    require_integer_ids,
    text_or_empty,
    unique_column_name,
)
from brewline.operators.joins import lookup_join

MASK = "[SECRET]"
CONTEXT_CHARACTERS = 40

_TOKEN_CHAR = r"[A-Za-z0-9_+/\-]"
_TOKEN_CHAR_OR_DOT = r"[A-Za-z0-9_+/.\-]"
_SECRET_KEYWORD = "(?i:password|passphrase|passwd|pass|pwd|secret|token|key)"
_ASSIGNMENT_OPERATOR = "(?:=>|:=|[:=])"
_LONG_TOKEN = rf"(?<!{_TOKEN_CHAR}){_TOKEN_CHAR}{_TOKEN_CHAR_OR_DOT}{{14,}}{_TOKEN_CHAR}(?:(?<!{_SECRET_KEYWORD})==?)?"
_PREFIXED_PATTERNS = [
    rf"""{_ASSIGNMENT_OPERATOR}(?<={_SECRET_KEYWORD}["']?[ \t]{{0,24}}{_ASSIGNMENT_OPERATOR})[ \t]*+["']?[^\s"']{{6,}}""",
    rf">(?<={_SECRET_KEYWORD}>)[^\s<]{{6,}}+(?=</)",
    rf"""--(?<![\w-]--)[\w-]*{_SECRET_KEYWORD} ++["']?[^\s"'-][^\s"']{{5,}}""",
    r"://[^\s/:@]*+:[^\s/@]++(?=@)",
    r"\n[A-Za-z0-9+/]++={0,2}(?=\r?\n-----END)",
]
CANDIDATE_PATTERN = rf"(?=[-:=>\n])(?:{'|'.join(_PREFIXED_PATTERNS)})|{_LONG_TOKEN}"
# Matches the prefix that precedes the value in a candidate match.
PREFIX_PATTERN = (
    rf"""\A(?:--[\w-]+ +["']?|://[^:]*:|{_ASSIGNMENT_OPERATOR}[ \t]*["']?|[>\n])"""
)

# Words that are common in identifiers, paths and placeholders but rare in random keys.
DICTIONARY = """
    access account admin and api app application auth base build cache change class client code com config connect
    content control create data default demo dev doc dummy enter env error event example fake file fix for from get
    handle here home host http image index info insert item key lib link list load local log mail main manage mode
    name net new none not null number object org page pass password path place private process provide public read
    redacted replace request resource response sample secret server service session set source src start string
    system table test text the this time tion todo token type update url user usr util value version view with
    write www xxxx your
""".split()
# Context keywords that suggest a candidate is either a credential or a harmless value.
CUES = {
    "credential": "secret|token|passw|pwd|key|auth|bearer|credential",
    "harmless": r"commit|revision|sha-?\d|md5|checksum|digest|hash|etag|uuid|(?:\b|_)id\b|version|integrity"
    r"|\bvin\b|vehicle|serial|tracking|parcel|invoice|reference",
}
# Equivalent keywords for file paths.
PATH_CUES = {
    "settings": r"\.env|config|setting|secret|credential|deploy|prod",
    "samples": "test|example|sample|fixture|docs?/|readme|lock|changelog",
}


@dataclass(frozen=True)
class SecretForest:
    """A SQL expression over the ``features`` columns that gives the fraction of trees predicting a credential."""

    score: str


def features() -> dict[str, Column]:
    """Build feature columns from a finding's ``value``, ``before`` and ``after`` context, and ``path``."""
    value, before, after, path = (
        coalesce(name, lit("")) for name in ("value", "before", "after", "path")
    )
    length = greatest(F.length(value), lit(1))

    def match_ratio(text: Column, pattern: str) -> Column:
        return 1 - F.length(regexp_replace(text, pattern, "")) / length

    in_key_block = before.rlike(r"(?:PRIVATE KEY-----|[A-Za-z0-9+/]{30})\r?\n\z")
    ends_key_block = after.rlike(r"\A\s*-----END [A-Z ]*PRIVATE")
    # Except for the key block checks above, limit context to the candidate's own line.
    before = lower(substring_index(right(before, lit(CONTEXT_CHARACTERS)), "\n", -1))
    after = lower(substring_index(left(after, lit(CONTEXT_CHARACTERS)), "\n", 1))
    feature_columns = {
        "length": length,
        "transitions": regexp_count(value, lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"))
        / length,
        "digit_transitions": regexp_count(value, lit("[0-9][a-zA-Z]")) / length,
        "digits": match_ratio(value, "[0-9]+"),
        "capitals": match_ratio(value, "[A-Z]+"),
        "separators": match_ratio(value, r"[_./\-]+"),
        "dictionary": match_ratio(
            lower(value), "|".join(sorted(DICTIONARY, key=len, reverse=True))
        ),
        "is_assigned": before.rlike(r"""(?:[:=>]|--\S+)\s*["']?$"""),
        "is_named": before.rlike(
            rf"""(?:{_SECRET_KEYWORD}|bearer|basic)["']?\s*[:=>]*\s*["']?$|://[^\s/:@]*:$"""
        ),
        "key_block": in_key_block.cast("int") + 2 * ends_key_block.cast("int"),
        **{f"{name}_before": before.rlike(pattern) for name, pattern in CUES.items()},
        **{f"{name}_after": after.rlike(pattern) for name, pattern in CUES.items()},
        **{
            f"{name}_path": lower(path).rlike(pattern)
            for name, pattern in PATH_CUES.items()
        },
    }
    return {name: feature.cast("double") for name, feature in feature_columns.items()}


def _tree_as_sql(lines: Iterator[str], feature_names: list[str]) -> str:
    """Convert the next subtree of a tree's debug string to SQL: a leaf, or "If" and "Else" lines with a subtree each."""
    line = next(lines)
    split = re.search(r"feature (\d+) <= (\S+)\)", line)
    if not split:
        return str(int(float(line.split()[-1])))
    left_sql = _tree_as_sql(lines, feature_names)
    next(lines)
    return f"if({feature_names[int(split[1])]} <= {split[2]}D, {left_sql}, {_tree_as_sql(lines, feature_names)})"


def forest_as_sql(
    forest: RandomForestClassificationModel, feature_names: list[str]
) -> SecretForest:
    """Compile a fitted forest to a SQL expression that averages tree votes over the ``feature_names`` columns."""
    votes = [
        _tree_as_sql(iter(tree.toDebugString.splitlines()[1:]), feature_names)
        for tree in forest.trees
    ]
    return SecretForest(f"({' + '.join(votes)}) / {len(votes)}")


def train_secret_forest(
    findings: DataFrame,
    max_findings: int = 20_000,
    n_trees: int = 25,
    max_depth: int = 8,
    seed: int = 42,
) -> SecretForest:
    """Train a forest on findings with ``value``, ``before``, ``after``, ``path`` and the label ``is_secret``.

    Samples at most ``max_findings`` rows by seeded hash. Unlabelled findings are skipped and null strings
    are treated as empty. With no training data nothing can be ruled out, so every candidate scores 1.
    """
    feature_columns = features()
    sample_hash = xxhash64(lit(seed), "value", "before", "after", "path", "is_secret")
    sample = (
        findings.filter(col("is_secret").isNotNull())
        .orderBy(sample_hash)
        .limit(max_findings)
    )
    training_data = sample.select(
        array_to_vector(array(*feature_columns.values())).alias("features"),
        col("is_secret").cast("double").alias("label"),
    ).persist()
    try:
        if not training_data.count():
            return SecretForest("1D")
        forest = RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_depth, minInstancesPerNode=2, seed=seed
        ).fit(training_data)
    finally:
        training_data.unpersist()
    return forest_as_sql(forest, list(feature_columns))


def find_candidates(texts: DataFrame) -> DataFrame:
    """Extract each candidate's ``value`` and surrounding context from rows of ``owner``, ``path`` and ``text``.

    ``number`` is the candidate's index within its text, and ``stride`` is the byte distance from the
    previous candidate's end to its own. Label these rows to use them with ``train_secret_forest``.
    """
    match_index = col("number")
    context_length = lit(CONTEXT_CHARACTERS)
    matches = regexp_extract_all(text_or_empty(), lit(CANDIDATE_PATTERN), 0)
    with_matches = texts.withColumn("matches", explode(array(matches))).filter(
        size("matches") > 0
    )
    with_gaps = with_matches.select(
        "owner", "path", "matches", F.split("text", CANDIDATE_PATTERN).alias("gaps")
    )
    exploded = with_gaps.select("*", posexplode("matches").alias("number", "match"))

    prefix = regexp_extract("match", PREFIX_PATTERN, 0)
    gap = get("gaps", match_index)
    return exploded.select(
        "owner",
        "path",
        "number",
        (octet_length(gap) + octet_length("match")).alias("stride"),
        regexp_replace("match", PREFIX_PATTERN, "").alias("value"),
        right(
            concat_ws(
                "", get("matches", match_index - 1), right(gap, context_length), prefix
            ),
            context_length,
        ).alias("before"),
        left(get("gaps", match_index + 1), context_length).alias("after"),
    )


def scan_secrets(
    docs: DataFrame, forest: SecretForest, path: str = "source", min_score: float = 0.5
) -> DataFrame:
    """Score the candidates in each document and redact those scoring at least ``min_score``.

    ``path`` names the column holding each document's origin. Adds ``n_candidates``, ``secrets`` (zero-based
    UTF-8 byte range ``[start, end)`` and ``score``) and the ``redacted`` text. Secret values are not copied.

    Null or empty text has no candidates and is redacted to an empty string; a null path is treated as
    empty. Duplicate rows get the same result. Otherwise, the conventions in ``corpus`` apply.
    """
    require_integer_ids(docs)
    join_key = struct(document_key().alias("document"), col(path).alias("path"))
    key_col = unique_column_name(docs, "_owner")
    candidates = find_candidates(
        docs.select(join_key.alias("owner"), col(path).alias("path"), "text")
    )
    location_columns = ["owner", "number", "stride", "size"]
    with_features = candidates.withColumn("size", octet_length("value")).select(
        *location_columns,
        *[feature.alias(name) for name, feature in features().items()],
    )
    scored = with_features.select(
        *location_columns, expr(forest.score).alias("score")
    ).distinct()

    end_offset = F.sum("stride").over(Window.partitionBy("owner").orderBy("number"))
    secret_span = struct((col("end") - col("size")).alias("start"), "end", "score")
    secrets_by_doc = scored.withColumn("end", end_offset).groupBy(
        col("owner").alias(key_col)
    )
    secrets_by_doc = secrets_by_doc.agg(
        count("*").alias("n_candidates"),
        sort_array(collect_list(when(col("score") >= min_score, secret_span))).alias(
            "secrets"
        ),
    )

    secrets = array_or_empty("secrets")
    redacted = array_join(
        bind_once(
            text_or_empty().cast("binary"),
            lambda text_bytes: split_around_spans(text_bytes, secrets),
        ),
        MASK,
    )
    joined = lookup_join(
        docs.withColumn(key_col, join_key).drop("n_candidates", "secrets"),
        secrets_by_doc,
        key_col,
    ).drop(key_col)
    return joined.withColumns(
        {
            "n_candidates": zeroifnull("n_candidates"),
            "secrets": secrets,
            "redacted": redacted,
        }
    )
