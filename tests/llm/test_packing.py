"""Sequence packing: every token keeps its place, and few sequences are needed."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from tidemark.llm import tokenizer
from tidemark.llm.packing import pack, packed_documents, tokenized


def check(rows, items: dict, length: int) -> int:
    """Pieces hold each item's tokens in order, fill their sequences without gaps and are cut only where needed."""
    found, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        found[r["doc_id"]].append((r["piece"], r["start"], r["tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], len(r["tokens"])))
    assert {doc: [t for _, _, tokens in sorted(pieces) for t in tokens] for doc, pieces in found.items()} == {
        doc: tokens for doc, tokens in items.items() if tokens}
    for pieces in found.values():
        at = 0
        for number, (piece, start, tokens) in enumerate(sorted(pieces)):
            assert (piece, start) == (number, at) and (number == 0 or len(tokens) == length)
            at += len(tokens)
        assert len(pieces) == -(-at // length)
    for places in sequences.values():
        at = 0
        for offset, size in sorted(places):
            assert offset == at
            at += size
        assert at <= length
    return len(sequences)


@pytest.mark.parametrize("task_sequences", [50_000, 20])
def test_pack(spark, task_sequences):
    rng = random.Random(4)
    items = {i: [rng.randrange(9) for _ in range(rng.choice([rng.randint(1, 30), rng.randint(20, 60), 100, 250]))] for i in range(900)}
    items |= {1000: [], 1001: None, 1002: [7] * 5000}
    rows = spark.createDataFrame(list(items.items()), "doc_id long, tokens array<int>").repartition(7)
    used = check(pack(rows, 100, task_sequences).collect(), items, 100)
    least = sum(len(tokens or []) for tokens in items.values()) / 100
    assert used <= 1.03 * least + 1


def test_nothing_to_pack(spark):
    assert pack(spark.createDataFrame([], "doc_id long, tokens array<int>")).count() == 0
    copies = spark.createDataFrame([(None, [1, 2])] * 3, "doc_id long, tokens array<int>").repartition(3)
    rows = pack(copies, 6).collect()
    assert len({r["sequence_id"] for r in rows}) == 1 and sorted(r["offset"] for r in rows) == [0, 2, 4]


def test_tokens_equal_the_tokenizer_file(spark, docs, texts):
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ranks = tokenizer.default_ranks(folder)
    for row in tokenized(docs, ranks).collect():
        assert row["tokens"] == library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids + [0]
    odd = [" " * 300_000 + "x", "a" * 300_000, "\n\t" * 1000, "!?" * 100_000]
    rows = tokenized(spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string"), ranks).collect()
    assert {r["doc_id"]: r["tokens"] for r in rows} == {
        i: library.encode(text, add_special_tokens=False).ids + [0] for i, text in enumerate(odd)}


def test_digests(spark, docs, texts, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = packed_documents(spark, scratch).collect()
    assert {r["doc_id"] for r in rows} == set(texts)
    assert {(r["length"], r["ids_crc32"]) for r in rows if r["doc_id"] in (70, 71)} == {(1, 0x2144DF1C)}
