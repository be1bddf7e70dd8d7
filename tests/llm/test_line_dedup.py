import random

from pyspark.sql.functions import lit

from brewline.llm.line_dedup import dedup_lines
from tests.llm.samples import assert_preserves_columns, documents
from tests.support import rows

FOOTER = "Subscribe to our newsletter"


def test_keeps_duplicate_line_only_in_highest_doc_id(spark, many_tasks):
    rare = "a line that just two documents share"
    short = "é" * 19
    prefix = "only ascii is folded: "
    data = [
        (1, f"one\n{FOOTER}\n\n{FOOTER}\n{rare}\n{rare}\n{short}\n{prefix}É"),
        (2, f"\x0b {FOOTER.upper()}\r\n{rare}\n{short}\n{prefix}é\n"),
        (3, FOOTER),
        (4, f"{FOOTER}\n{short}\n{prefix}é\n{FOOTER}"),
    ]
    assert rows(
        dedup_lines(documents(spark, data)).select(
            "doc_id", "n_lines", "dropped_lines", "kept_text"
        )
    ) == [
        (1, 8, [1, 3], f"one\n\n{rare}\n{rare}\n{short}\n{prefix}É"),
        (2, 5, [0], f"{rare}\n{short}\n{prefix}é\n"),
        (3, 1, [0], ""),
        (4, 4, [], data[3][1]),
    ]


def test_random_texts_match_reference_implementation(spark):
    rng = random.Random(1)
    lines = [f"Line number {i} {'é' * (i % 9)}" for i in range(150)]

    def normalize(line):
        return line.encode().strip().lower().decode()

    def sample_lines():
        return [
            rng.choice(["{}", " {}\r", "\t{}"]).format(line)
            for line in rng.choices(lines, k=rng.randint(1, 9))
        ]

    data = {doc_id: sample_lines() for doc_id in range(80)}
    ids_by_line = {
        normalize(line): [n for n in data if normalize(line) in map(normalize, data[n])]
        for line in lines
    }
    max_ids = {
        line: max(ids)
        for line, ids in ids_by_line.items()
        if len(ids) >= 3 and len(line) >= 20
    }
    expected = [
        (n, "\n".join(line for line in doc if max_ids.get(normalize(line), n) == n))
        for n, doc in data.items()
    ]
    docs = documents(spark, [(doc_id, "\n".join(doc)) for doc_id, doc in data.items()])
    assert (
        len(max_ids) > 10
        and rows(dedup_lines(docs).select("doc_id", "kept_text")) == expected
    )


def test_handles_edge_case_rows(spark):
    single_doc_line = "three repeated rows are one document"
    data = [
        (None, FOOTER),
        (None, None),
        (1, ""),
        *[(2, single_doc_line)] * 3,
        (3, FOOTER),
        (3, f"tie\n{FOOTER}"),
    ]
    result = dedup_lines(documents(spark, data).withColumn("kept_text", lit(0)))
    assert_preserves_columns(result)
    assert rows(result.select("doc_id", "n_lines", "kept_text")) == [
        (1, 1, ""),
        *[(2, 1, single_doc_line)] * 3,
        (3, 1, FOOTER),
        (3, 2, f"tie\n{FOOTER}"),
        *[(None, 1, "")] * 2,
    ]


def test_preserves_line_order_in_long_text(spark):
    numbers = [str(number) for number in range(50_000)]
    data = [(1, f"\n{FOOTER}\n".join(numbers)), (2, FOOTER), (3, FOOTER)]
    assert dedup_lines(documents(spark, data)).filter(
        "doc_id = 1"
    ).first().kept_text == "\n".join(numbers)


def test_handles_empty_corpus(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
