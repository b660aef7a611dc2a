"""Aligned tokens against a plain alignment, character by character.  All texts are made up for the tests."""

import hashlib
import os
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from staylens.llm import token_alignment
from staylens.llm.jobs import aligned_tokens_job
from staylens.llm.packing import SPLIT
from staylens.llm.storage import tokenizer_path
from staylens.llm.token_alignment import align_tokenizers, gallop, overlaps

RANKS, PIECES = tokenizer_path(name="byte_bpe_50k.tiktoken"), tokenizer_path(name="piece_bpe_32k.model")
TEXTS = [
    None, "", " ", "  two  spaces ", "a <|endoftext|> b</s><s><unk><0x41>", "tab\tline\r\n next\x1c x\x85 y　 z", "the ▁ mark", "nul\0",
    "日本語の文章です。 שלום мир 🎉🎉", "aaaa" * 500, "plain words and plain words again", "plain words and plain words again", "it's 12345 °C",
]


def plain_alignment(texts):
    """The result rows without doc_id, by comparing the spans of all tokens."""
    first, second = Tokenizer.from_file(tokenizer_path()), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    found, totals = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(byte[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, second.id_to_piece(i)) for i in b)]
        whole = (" " + text).encode() if text else None
        if b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            found.append((0, 0, 0, "", []))
            continue
        a_ends, b_ends = np.cumsum([len(x) for x in a_bytes]).tolist(), np.cumsum([len(x) for x in b_bytes]).tolist()
        place_a, place_b = {e: i + 1 for i, e in enumerate(a_ends)}, {e: i + 1 for i, e in enumerate(b_ends)}
        groups, links, i, j = [], [], 0, 0
        for end in sorted(place_a.keys() & place_b.keys()):
            x, y = place_a[end], place_b[end]
            groups.append(",".join(map(str, a[i:x])) + "|" + ",".join(map(str, b[j:y])))
            links += [
                (a[p], b[q]) for p in range(i, x) for q in range(j, y)
                if a_ends[p] - len(a_bytes[p]) < b_ends[q] and b_ends[q] - len(b_bytes[q]) < a_ends[p]
            ]
            i, j = x, y
        totals.update(links)
        found.append((len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest(), links))
    best = {}
    for (_, b), n in totals.items():
        best[b] = max(best.get(b, 0), n)
    return [
        (*row[:3], len(row[4]), row[3], sum(totals[x] == best[x[1]] for x in row[4]), sum(totals[x] for x in row[4])) for row in found
    ]


COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]


def test_like_a_plain_alignment(spark, monkeypatch):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, block int").repartition(3)
    for links in (token_alignment.BLOCK_LINKS, 5):
        found = align_tokenizers(docs, RANKS, SPLIT, PIECES, block_links=links).select("doc_id", *COLUMNS).orderBy("doc_id").collect()
        assert [tuple(r)[1:] for r in found] == plain_alignment(TEXTS)
    assert align_tokenizers(docs.limit(0), RANKS, SPLIT, PIECES).count() == 0


def test_documents_table(spark, data_dir):
    for scale in ("odd", "sf0.001"):
        folder = os.path.join(data_dir, scale)
        docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
        found = aligned_tokens_job(spark, folder).orderBy("doc_id").collect()
        assert [r.doc_id for r in found] == [r.doc_id for r in docs]
        assert [tuple(r[c] for c in COLUMNS) for r in found] == plain_alignment([r.text for r in docs])


def test_search_and_overlaps_of_random_lists():
    rng = np.random.default_rng(5)
    for size in (1, 2, 50, 3000):
        ends = np.unique(rng.integers(1, 4 * size + 2, size))
        values = np.sort(rng.integers(1, ends[-1] + 1, 200))
        assert (gallop(values, ends, rng.integers(0, len(ends), 200)) == np.searchsorted(ends, values)).all()
        other = np.unique(np.append(rng.integers(1, ends[-1] + 1, size // 3 + 1), ends[-1]))
        marks = np.array([ends[-1]]), np.array([len(ends) - 1]), np.array([len(other) - 1])
        common_a, common_b, links_a, links_b = overlaps(ends, other, marks)
        assert ends[common_a].tolist() == other[common_b].tolist() == sorted(set(ends.tolist()) & set(other.tolist()))
        starts, others = np.append(0, ends[:-1]), np.append(0, other[:-1])
        near = (starts[:, None] < other) & (others < ends[:, None])
        assert set(zip(links_a.tolist(), links_b.tolist())) == set(map(tuple, np.argwhere(near).tolist())) and len(links_a) == near.sum()
