from collections import Counter

import pytest
from pyspark.sql.functions import lit

from brewline.llm.mixing import (
    cyclic_weights,
    mix_sources,
    repeat_rows,
    allocate_budget,
)
from brewline.llm.queries import source_mix
from tests.llm.samples import (
    assert_preserves_columns,
    documents,
    edge_case_rows,
    random_text,
)
from tests.support import make_df, rows


def compute_targets(spark, sources, budget):
    allocation = allocate_budget(
        make_df(spark, "source string, source_size bigint, weight double", sources),
        budget,
        3,
    )
    return [target for _, target in rows(allocation.select("source", "target"))]


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # By weight, a would get 500. Redistributing its excess raises b from 200 to 388, over its cap; c and d split the rest.
    sources = [
        ("a", 10, 5.0),
        ("b", 100, 2.0),
        ("c", 400, 1.0),
        ("d", 490, 2.0),
        ("empty", 0, 9.0),
    ]
    assert compute_targets(spark, sources, 1000) == pytest.approx(
        [30, 300, 670 / 3, 1340 / 3, 0]
    )


def test_query_matches_reference_water_filling(spark, tmp_path):
    data = [
        (
            n,
            random_text(n, n % 30),
            [None, *"abcdefg"][min(n % 97, n % 89, n % 83) // 11],
        )
        for n in range(400)
    ]
    make_df(spark, "doc_id bigint, text string, source string", data).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    sizes = Counter(source for _, text, source in data for _ in text.split())
    weights = dict(zip([*"abcdefg", None], [5, 2, 1] * 3))
    capped = {}
    for _ in weights:
        level = (sizes.total() - sum(capped.values())) / sum(
            weights[name] for name in weights.keys() - capped
        )
        capped = {
            name: 3 * size
            for name, size in sizes.items()
            if weights[name] * level > 3 * size
        }
    actual = source_mix(spark, str(tmp_path)).collect()
    assert capped and all(
        row.source_size == sizes[row.source] and row.taken <= 3 * row.size
        for row in actual
    )
    for name, weight in weights.items():
        source_rows, target = [row for row in actual if row.source == name], capped.get(
            name, weight * level
        )
        assert (
            source_rows[0].target == pytest.approx(target)
            and abs(sum(row.taken for row in source_rows) - target) <= 15
        )


def test_budget_above_all_caps_is_left_unallocated(spark):
    assert compute_targets(
        spark, [("a", 10, 5.0), ("b", 100, 2.0), ("c", 100, 0.0)], 1000
    ) == [30, 300, 0]


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    docs = make_df(spark, "source string", ["b", None, "a", "B", "é", "a"])
    assert rows(cyclic_weights(docs, (5, 2, 1))) == [
        ("B", 5),
        ("a", 2),
        ("b", 1),
        ("é", 5),
        (None, 2),
    ]


def test_each_source_is_within_half_a_document_of_target(spark, many_tasks):
    sources = ["hot"] * 6 + ["small", "middle", "middle", None]
    data = [(n, random_text(n, 5 + n % 40), sources[n % 10]) for n in range(400)]
    data += [(*row, "hot") for row in edge_case_rows("a b c")] + [
        (500, random_text(1, 50_000), "unweighted")
    ]
    weight_rows = [("hot", 1), ("hot", 1), ("small", 9), ("middle", 2), (None, 1)]
    weights = make_df(spark, "source string, weight int", weight_rows)
    docs = documents(spark, data, "source string").withColumn("target", lit("replaced"))
    mixed = mix_sources(docs, weights, budget_share=0.2)
    assert_preserves_columns(mixed)
    result = mixed.collect()

    assert len(result) == len(data)
    assert all(row.size == len((row.text or "").encode().split()) for row in result)
    targets = {row.source: row.target for row in result}
    assert sum(targets.values()) == pytest.approx(0.2 * sum(row.size for row in result))
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in result if row.source == source) - target) <= 22
        )
    assert {row.copies for row in result if row.source == "small"} == {3}
    assert {row.copies for row in result if row.source == "hot"} == {0, 1}
    assert {row.copies for row in result if row.source == "unweighted"} == {0}

    copies = Counter(row.doc_id for row in result for _ in range(row.copies))
    repartitioned_mix = mix_sources(docs.repartition(2), weights, budget_share=0.2)
    assert (
        Counter(row.doc_id for row in repeat_rows(repartitioned_mix).collect())
        == copies
    )


def test_handles_empty_corpus(spark):
    docs = documents(spark, [], "source string")
    assert repeat_rows(mix_sources(docs, cyclic_weights(docs, (1,)))).collect() == []
