"""Files of token ids: exact round trips, random access and odd rows.  All texts are made up for the tests."""

import io
import os
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from staylens.llm import token_files
from staylens.llm.jobs import token_files_job
from staylens.llm.storage import tokenizer_path
from staylens.llm.token_files import TokenFile, TokenFileWriter, read_token_files, write_token_files
from staylens.llm.word_encoder import WordEncoder

WORDS = tokenizer_path(name="word_bpe_49k.json")
ODD = ["Don't  stop\tat\nlines", "a<|endoftext|>b <|startoftext|>", "ΣΑΣ İstanbul é ́x ﬁ ½ ²", "x\x1cy\x85z　w v", "nul\0nul", "日本語 ñandú's 1234...'S", "ß ŉ ǰ Ǆ"]


def expected(texts):
    tokenizer = Tokenizer.from_file(WORDS)
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes() for t in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_encoder_equals_the_tokenizer(name):
    path = tokenizer_path(name=name)
    tokenizer, encoder = Tokenizer.from_file(path), WordEncoder(open(path, encoding="utf-8").read())
    for text in [*ODD, "", " ", "".join(map(chr, range(1, 0x600))), " ".join(map(chr, range(33, 0x600)))]:
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_files_return_the_ids_in_order_of_the_documents(spark, tmp_path, monkeypatch):
    texts = [None, "", *ODD, "word and word " * 3000, "the same", "the same"]
    rows = [(9 - i if i < 9 else 5, t, "extra") for i, t in enumerate(texts)] + [(None, "no id", "extra"), (2**40, "far", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    write_token_files(docs, WORDS, f"{tmp_path}/ids")
    found = sorted(read_token_files(spark, f"{tmp_path}/ids").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i or 0))
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    assert sorted((r.doc_id or -1, bytes(r.ids)) for r in found) == sorted(zip([r[0] or -1 for r in rows], expected([r[1] for r in rows])))
    some = read_token_files(spark, f"{tmp_path}/ids", [5, 2**40, 77]).collect()
    assert sorted(map(tuple, some)) == sorted(tuple(r) for r in found if r.doc_id in (5, 2**40))


def test_any_zstandard_reader_reads_a_file_and_readers_touch_only_what_they_need(monkeypatch):
    monkeypatch.setattr(token_files, "FRAME_TOKENS", 100)
    documents = [np.arange(n, dtype="<u4").tobytes() for n in (1, 250, 100, 3)]
    writer = TokenFileWriter()
    for i, ids in enumerate(documents):
        writer.add(None if i == 2 else i, ids)
    content = writer.content(3, 1)
    assert zstandard.ZstdDecompressor().stream_reader(io.BytesIO(content), read_across_frames=True).read() == b"".join(documents)
    file = TokenFile(io.BytesIO(content))
    assert (file.part, file.number, file.documents["has_id"].tolist()) == (3, 1, [1, 1, 0, 1])
    assert [file.ids(i) for i in range(4)] == documents
    damaged = bytearray(content)
    damaged[2] ^= 255  # inside the first document
    file = TokenFile(io.BytesIO(bytes(damaged)))
    assert file.ids(1) == documents[1]
    with pytest.raises((ValueError, zstandard.ZstdError)):
        file.ids(0)


def test_empty_table(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), WORDS, f"{tmp_path}/none")
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_digests_of_the_documents_table(spark, data_dir):
    for scale in ("odd", "sf0.01"):
        found = token_files_job(spark, os.path.join(data_dir, scale)).toPandas().sort_values("doc_id")
        docs = spark.read.parquet(f"{data_dir}/{scale}/documents.parquet").select("doc_id", "text").toPandas().sort_values("doc_id")
        ids = expected(docs.text)
        assert found.doc_id.tolist() == docs.doc_id.tolist()
        assert found.n_tokens.tolist() == [len(x) // 4 for x in ids]
        assert found.start.tolist() == np.cumsum([0, *found.n_tokens])[:-1].tolist()
        assert found.ids_crc32.tolist() == [zlib.crc32(x) for x in ids]
