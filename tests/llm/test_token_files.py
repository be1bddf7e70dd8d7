import json
import os
import random
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from brewline.llm import queries, token_encoding, token_files
from brewline.llm.token_encoding import Encoder
from brewline.llm.token_files import read_token_files, write_token_files
from tests.llm.samples import documents, edge_case_rows, random_text
from tests.support import data_dir, make_df, read_records, rows, settings

WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Splitting text next to these characters and strings could change its tokenization.
EDGE_CASE_CHARS = [
    *"abSΣé1 \n\t\r.,!'<|\x00\x1c\x7f\x85\xa0\u0301\u0338\u1680\u180e\u2028\u3000😀漢"
]
EDGE_CASE_CHARS += ["  ", "'s", "<|endoftext|>"]


def reference_token_ids(tokenizer, texts, eos_id=1):
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_id] for encoding in encodings]


def encode_texts(encoder, texts):
    ids, counts = encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    return [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]


@pytest.mark.parametrize("file", [WORD_BPE, BYTE_BPE])
@pytest.mark.parametrize("specials_as_text", [False, True])
def test_chunked_encoding_matches_full_text_encoding(
    file, specials_as_text, monkeypatch
):
    monkeypatch.setattr(token_encoding, "REMEMBERED_PIECES", 500)
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = specials_as_text
    encoder = Encoder(Path(file).read_text(), 1, specials_as_text)
    assert encoder.cuts_words
    for _ in range(3):
        texts = [
            "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(25)))
            for _ in range(1500)
        ]
        assert encode_texts(encoder, texts) == reference_token_ids(tokenizer, texts)
    assert encode_texts(encoder, ["", ""]) == [[1], [1]]


@pytest.mark.parametrize("change", ["prefix space", "token with a space", "stripping"])
def test_context_sensitive_tokenizer_encodes_full_text_without_truncation(change):
    config = json.loads(Path(BYTE_BPE).read_text())
    if change == "prefix space":
        config["pre_tokenizer"]["add_prefix_space"] = True
    elif change == "stripping":
        config["normalizer"] = {
            "type": "Strip",
            "strip_left": True,
            "strip_right": True,
        }
    else:
        config["added_tokens"].append(
            config["added_tokens"][0] | {"id": 50257, "content": "two words"}
        )
    tokenizer = Tokenizer.from_str(json.dumps(config))
    texts = ["just two words.\nAnd more"]
    expected = reference_token_ids(tokenizer, texts)
    tokenizer.enable_truncation(2)
    encoder = Encoder(tokenizer.to_str(), 1)
    assert not encoder.cuts_words and encode_texts(encoder, texts) == expected


def test_edge_case_rows_round_trip_in_order_and_files_support_memmap(
    spark, many_tasks, tmp_path
):
    data = [
        *edge_case_rows("Some words."),
        *[(n, random_text(n, n)) for n in range(40)],
        (50, random_text(1, 60_000)),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        manifest = write_token_files(
            documents(spark, data), str(tmp_path), WORD_BPE, 1, part_tokens=100
        )
    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.number
    )

    ids = reference_token_ids(Tokenizer.from_file(WORD_BPE), [text for _, text in data])
    expected = [(doc_id, tokens) for (doc_id, _), tokens in zip(data, ids)]
    assert sorted(((row.doc_id, row.ids) for row in actual), key=repr) == sorted(
        expected, key=repr
    )
    assert [row.doc_id for row in actual] == [
        *sorted(doc_id for doc_id, _ in data if doc_id is not None),
        None,
        None,
    ]
    assert [row.number for row in actual] == list(range(len(data)))
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )

    parts = sorted(manifest.collect())
    memmap_docs = []
    assert len(parts) > 5 and [part.part for part in parts] == sorted(
        file.stem for file in tmp_path.glob("*.bin")
    )
    for part in parts:
        assert (part.first_document, part.first_token) == (
            len(memmap_docs),
            sum(map(len, memmap_docs)),
        )
        tokens = np.memmap(tmp_path / f"{part.part}.bin", "<u2", "r")
        memmap_docs += [
            tokens[a:b].tolist()
            for a, b in pairwise(np.memmap(tmp_path / f"{part.part}.idx", "<u8", "r"))
        ]
    assert memmap_docs == [row.ids for row in actual]


def test_supports_32_bit_ids_and_custom_order_and_rejects_corrupt_part(spark, tmp_path):
    docs = make_df(
        spark, "doc_id int, text string, slot int", [(1, "a", 2), (2, "b", 1)]
    )
    write_token_files(docs, str(tmp_path), BYTE_BPE, 70_000, order_by=["slot"])
    assert rows(read_token_files(spark, str(tmp_path))) == [
        (1, 1, 2, 2, [64, 70_000]),
        (2, 0, 0, 2, [65, 70_000]),
    ]
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), BYTE_BPE, 1)
    next(tmp_path.glob("*.bin")).write_bytes(b"\0\0")
    with pytest.raises(PythonException, match="sizes that the manifest states"):
        read_token_files(spark, str(tmp_path)).collect()


def test_ignores_partial_output_from_failed_write_attempt(spark, tmp_path, monkeypatch):
    def fail_first_attempt(batches, _):
        for i, batch in enumerate(batches):
            if i == 3 and TaskContext.get().attemptNumber() == 0:
                raise OSError("this task's executor is gone")
            yield batch

    monkeypatch.setattr(token_files, "by_text_size", fail_first_attempt)
    data = [(n, random_text(n, 5)) for n in range(20)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        write_token_files(
            documents(spark, data), str(tmp_path), WORD_BPE, 1, part_tokens=80
        )
    assert list(tmp_path.glob("_*.bin"))
    expected = reference_token_ids(
        Tokenizer.from_file(WORD_BPE), [text for _, text in data]
    )
    assert rows(read_token_files(spark, str(tmp_path)).select("doc_id", "ids")) == list(
        enumerate(expected)
    )


def test_handles_empty_corpus_and_rejects_non_integer_doc_ids(spark, tmp_path):
    assert (
        write_token_files(documents(spark, []), str(tmp_path), WORD_BPE, 1).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(TypeError, match="doc_id must be an integer"):
        write_token_files(
            make_df(spark, "doc_id string, text string", []),
            str(tmp_path / "other"),
            WORD_BPE,
            1,
        )


def test_sample_corpus_export_matches_reference_tokenizer(spark):
    input_dir = data_dir("sf0.001")
    doc_ids, texts = zip(
        *sorted(
            (row["doc_id"], row["text"]) for row in read_records(input_dir, "documents")
        )
    )
    ids = reference_token_ids(Tokenizer.from_file(WORD_BPE), texts)
    checksums = [zlib.crc32(np.array(tokens, "<u4")) for tokens in ids]
    expected = zip(
        doc_ids, accumulate(map(len, ids), initial=0), map(len, ids), checksums
    )
    assert rows(queries.token_export(spark, input_dir)) == list(expected)
