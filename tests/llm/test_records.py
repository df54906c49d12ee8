"""Record files: framing, exact round trips and reading in random order."""

import os
import zlib

import numpy as np
import pytest

from pricebars.llm import records

FOLDER = os.environ.get("TOKENIZER_DIR", "")


def crc32c(data: bytes) -> int:
    """CRC-32C bit by bit."""
    value = 0xFFFFFFFF
    for byte in data:
        value ^= byte
        for _ in range(8):
            value = value >> 1 ^ (0x82F63B78 if value & 1 else 0)
    return value ^ 0xFFFFFFFF


def masked(value: int) -> int:
    return ((value >> 15 | value << 17) + 0xA282EAD8) & 0xFFFFFFFF


def test_checksums_of_spans_of_all_sizes():
    assert crc32c(b"123456789") == 0xE3069283  # the published check value
    rng = np.random.default_rng(0)
    sizes = np.array([1, 2, 3, 1, 7, 8, 9, 64, 100, 1])
    words = rng.integers(0, 1 << 32, sizes.sum(), np.uint32)
    found, first = records.masked_checksums(words, sizes), 0
    for size, value in zip(sizes, found):
        assert value == masked(crc32c(words[first : first + size].astype("<u4").tobytes()))
        first += size


@pytest.mark.parametrize("narrow", [True, False])
def test_a_damaged_record_is_noticed(narrow):
    words, sizes = records.frame(np.array([5, -3]), np.arange(7, dtype=np.uint32), np.array([0, 0, 7]), narrow)
    doc_ids, ids, begins = records.unframe(words, sizes)
    assert (doc_ids.tolist(), ids.tolist(), begins.tolist()) == ([5, -3], list(range(7)), [0, 0, 7])
    for place in range(len(words)):
        broken = words.copy()
        broken[place] ^= np.uint32(1 << 9)
        with pytest.raises(ValueError, match="damaged"):
            records.unframe(broken, sizes)


@pytest.fixture(scope="module")
def docs(spark):
    texts = ["a b c", None, "", " \n", "Hello, WORLD's end 42", "y" * 50_000, "word " * 30_000, "é 日本", "a b c"]
    rows = [(7 * i % 9, text, "x", "y") for i, text in enumerate(texts)] + [(None, "no id", "x", "y"), (3, "id again", "x", "y")]
    return spark.createDataFrame(rows, "doc_id long, text string, file string, ids string").repartition(4)


def test_documents_come_back_in_order(spark, docs, tmp_path, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(records, "PART", 1 << 16)
    path, root = f"{FOLDER}/word_bpe_49k.json", f"file://{tmp_path}/records"
    records.write_records(docs, path, root)
    plain, start = Tokenizer.from_file(path), 0
    found = sorted(records.read_records(spark, root).collect(), key=lambda row: row["start"])
    assert [row["doc_id"] for row in found] == [None, 0, 1, 2, 3, 3, 4, 5, 6, 7, 8]
    texts = {}
    for row in docs.collect():
        texts.setdefault(row["doc_id"], []).append([*plain.encode(row["text"] or "", add_special_tokens=False).ids, 1])
    for row in found:
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        texts[row["doc_id"]].remove(ids)
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        start += len(ids)

    one, two, other = ([row["doc_id"] for row in records.read_records(spark, root, seed).collect()] for seed in (1, 1, 2))
    assert one == two != other and sorted(map(str, one)) == sorted(str(row["doc_id"]) for row in found)


def test_files_can_be_read_without_the_index(spark, docs, tmp_path):
    root = str(tmp_path / "records")
    records.write_records(docs, f"{FOLDER}/word_bpe_49k.json", root)
    doc_ids = []
    for name in sorted(os.listdir(f"{root}/data")):
        data, at = open(f"{root}/data/{name}", "rb").read(), 0
        while at < len(data):
            size = int.from_bytes(data[at : at + 8], "little")
            assert int.from_bytes(data[at + 8 : at + 12], "little") == masked(crc32c(data[at : at + 8]))
            doc_ids.append(int.from_bytes(data[at + 12 : at + 20], "little", signed=True))
            at += size + 16
    assert doc_ids == [records.NO_ID, 0, 1, 2, 3, 3, 4, 5, 6, 7, 8]


def test_no_documents_give_no_records(spark, docs, tmp_path):
    records.write_records(docs.limit(0), f"{FOLDER}/word_bpe_49k.json", str(tmp_path / "records"))
    assert records.read_records(spark, str(tmp_path / "records")).count() == 0


def test_the_table_comes_back(spark, small_dir):
    from tokenizers import Tokenizer

    plain, start = Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json"), 0
    found = {row["doc_id"]: tuple(row)[1:] for row in records.document_records(spark, small_dir).collect()}
    for row in spark.read.parquet(f"{small_dir}/documents.parquet").orderBy("doc_id").collect():
        ids = np.array([*plain.encode(row["text"] or "", add_special_tokens=False).ids, 1], "<u4")
        assert found.pop(row["doc_id"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert not found
