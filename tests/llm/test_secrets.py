"""All credentials in this file are synthetic test data made from random characters."""

import random
import string

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit

from brewline.llm.secrets import (
    features,
    find_candidates,
    forest_as_sql,
    scan_secrets,
    train_secret_forest,
)
from tests.llm.samples import (
    assert_preserves_columns,
    documents,
    edge_case_rows,
    random_text,
    spans,
)
from tests.support import make_df, rows

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
HEX = "0123456789abcdef"
MIXED = string.ascii_letters + string.digits


def make_findings(seed, n_per_category):
    """Yield labeled findings in categories that differ only in their characters, surrounding context or path."""
    rng = random.Random(seed)

    def random_string(alphabet, length):
        return "".join(rng.choices(alphabet, k=length))

    for _ in range(n_per_category):
        yield random_string(HEX, 40), 'token = "', '"', "notes", True
        yield random_string(HEX, 40), "commit ", "", "notes", False
        yield random_string(MIXED, 32), "use ", "", "deploy/.env", True
        yield random_string(MIXED, 32), "use ", "", "tests/fixtures", False
        yield random_string(MIXED, 12), "password=", "", "notes", True
        yield "_".join(
            rng.sample(["your", "api", "key", "here", "example"], 4)
        ), "password=", "", "notes", False
        yield random_string(
            string.ascii_lowercase, 20
        ), "a word like ", " in prose", None, False


@pytest.fixture(scope="module")
def forest(spark):
    edge_cases = [(None, None, None, None, False), ("not reviewed", "", "", "", None)]
    return train_secret_forest(
        make_df(spark, FINDINGS_SCHEMA, [*make_findings(1, 80), *edge_cases])
    )


def test_extracts_features_from_finding(spark):
    finding = make_df(
        spark,
        FINDINGS_SCHEMA,
        [("myTOKEN_12ab", "commit\nkey = ", " sha256\nkey", "docs/a", True)],
    )
    actual = (
        finding.select(*[feature.alias(name) for name, feature in features().items()])
        .first()
        .asDict()
    )
    counts = {
        "transitions": 5,
        "digit_transitions": 1,
        "digits": 2,
        "capitals": 5,
        "separators": 1,
        "dictionary": 5,
    }
    flags = dict.fromkeys(
        [
            "is_assigned",
            "is_named",
            "credential_before",
            "harmless_after",
            "samples_path",
        ],
        1,
    )
    expected = (
        {"length": 12} | {name: count / 12 for name, count in counts.items()} | flags
    )
    assert {name: value for name, value in actual.items() if value} == pytest.approx(
        expected
    )


def test_candidates_are_long_tokens_and_assigned_values(spark):
    text = "short_token_15c aws_secret_access_key = 'abcd!efgh' and é abcdefgh.ijklmnop==. time: 12345678"
    candidates = find_candidates(
        make_df(spark, "owner int, path string, text string", [(1, None, text)])
    )
    values = ["aws_secret_access_key", "abcd!efgh", "abcdefgh.ijklmnop=="]
    assert rows(candidates.select("number", "value")) == list(enumerate(values))
    assert (
        candidates.filter("number = 1")
        .first()
        .before.endswith("aws_secret_access_key = '")
    )


def test_extracts_candidates_from_urls_tags_options_and_key_blocks(spark):
    templates = [
        "postgres://admin:{}@host/db",
        "password   = {}",
        "'password' => '{}',",
        "<password>{}</password>",
    ]
    templates += [
        "run --db-password {} now",
        "DATABASE_ROOT_PASSWORD={}",
        "é\n{}\n-----END PRIVATE KEY-----",
    ]
    data = [
        (i, None, template.format("x7Qp2Lk")) for i, template in enumerate(templates)
    ]
    candidates = find_candidates(
        make_df(spark, "owner int, path string, text string", data)
    ).filter(F.length("value") < 16)
    assert rows(candidates.select("owner", "value", "before", "after")) == [
        (i, "x7Qp2Lk", *template.split("{}")) for i, template in enumerate(templates)
    ]


def test_sql_score_matches_fitted_tree_votes(spark):
    rng = random.Random(4)
    points = [
        (rng.random() * 1e-5, rng.gauss(0, 1e9), float(rng.random() < 0.5))
        for _ in range(60)
    ]
    train_df = make_df(spark, "a double, b double, label double", points)
    features_df = train_df.withColumn("features", array_to_vector(array("a", "b")))
    model = RandomForestClassifier(numTrees=5, maxDepth=6, seed=1).fit(features_df)
    trees = model.trees
    expected = [
        sum(tree.predict(Vectors.dense(point[:2])) for tree in trees) / 5
        for point in points
    ]
    actual = [
        row[0]
        for row in train_df.select(
            expr(forest_as_sql(model, ["a", "b"]).score)
        ).collect()
    ]
    assert actual == expected and len(set(actual)) > 3


def test_classifies_held_out_findings(spark, forest, many_tasks):
    holdout = list(make_findings(2, 40))
    data = [
        (n, f"é\n{before}{value}{after}", path)
        for n, (value, before, after, path, _) in enumerate(holdout)
    ]
    redacted = dict(
        rows(
            scan_secrets(documents(spark, data, "source string"), forest).select(
                "doc_id", "redacted"
            )
        )
    )
    expected = [
        f"é\n{before}{'[SECRET]' if is_secret else value}{after}"
        for value, before, after, _, is_secret in holdout
    ]
    assert sum(redacted[n] == text for n, text in enumerate(expected)) >= 0.98 * len(
        holdout
    )


def test_handles_edge_case_rows(spark, forest):
    value = next(make_findings(3, 1))[0]
    line = f'commit {value}\n😀 token = "{value}"'
    data = [
        (*row, None)
        for row in [
            *edge_case_rows(line),
            (1, f"{line}\n{random_text(1, 100_000)}\n{line}"),
        ]
    ]
    result = scan_secrets(
        documents(spark, data, "source string").withColumn("secrets", lit("replaced")),
        forest,
    )
    assert_preserves_columns(result)
    actual = result.collect()
    assert len(actual) == len(data)
    for row in actual:
        encoded = (row.text or "").encode().lower()
        assert row.n_candidates == encoded.count(value.encode())
        assert [encoded[start:end] for start, end in spans(row.secrets)] == [
            value.encode()
        ] * encoded.count(b"token")
        assert row.redacted.count('"[SECRET]"') == len(row.secrets)
    assert scan_secrets(documents(spark, [], "source string"), forest).collect() == []


def test_redacts_all_candidates_when_training_set_is_empty(spark):
    docs = documents(spark, [(1, "an extraordinarilylongword", "a")], "source string")
    assert (
        scan_secrets(docs, train_secret_forest(make_df(spark, FINDINGS_SCHEMA, [])))
        .first()
        .redacted
        == "an [SECRET]"
    )
