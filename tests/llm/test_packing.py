"""Packed pieces put every document back together."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from ecospark.llm.packing import TextEncoder, attention_cost, pack_documents, pack_lengths
from texts import frame, odd_texts, prose

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def whole_ids(texts):
    tokenizer = Tokenizer.from_file(PATH)
    return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_ids_are_those_of_the_tokenizer():
    r = random.Random(3)
    texts = [t or "" for t in odd_texts()]
    texts += ["".join(r.choices(["a", "b'll", "'S", " ", "\n", "\t", "é", "12", "!?", " ", " ", "\x1c", "\x85", "<|endoftext|>", "\U0001f600"], k=30))
              for _ in range(400)] + [" " * 1_000_000 + "x"]
    encoder = TextEncoder(PATH)
    got = [np.frombuffer(encoder.encode(t), "<u4").tolist() for t in texts]
    assert got == whole_ids(texts)


def test_pieces_cover_every_document(spark):
    texts = odd_texts() + [prose(i, 20 * i) for i in range(40)]
    ids = [np.array(i + [0], "<u4") for i in whole_ids([t or "" for t in texts])]
    pieces = pack_documents(frame(spark, texts).coalesce(2), PATH, pool_tokens=20_000, with_ids=True).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start:p.start + p.length].tobytes())
        assert p.doc_tokens == len(ids[p.doc_id])
        assert p.ids == ids[p.doc_id][p.start:p.start + p.length].tolist()
        by_doc[p.doc_id].append((p.start, p.length))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for i, tokens in enumerate(ids):
        at = 0
        for start, length in sorted(by_doc[i]):
            assert start == at and length > 0
            at += length
        assert at == len(tokens)
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024 and at.bit_count() == 1


def test_costs_are_balanced_and_few_documents_are_cut():
    r = random.Random(1)
    lengths = [r.randint(1, 900) for _ in range(2000)]
    sequences = pack_lengths(lengths, 1024)
    full = [s for s in sequences if sum(n for *_, n in s) == 1024]
    assert len(full) >= len(sequences) - 10
    assert sum(map(len, sequences)) < 1.4 * len(lengths)
    costs = [sum(attention_cost(n) for *_, n in s) for s in full]
    assert np.std(costs) < 0.25 * np.mean(costs)


def test_no_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, None), (3, None)], "doc_id long, text string")
    pieces = pack_documents(docs, PATH).collect()
    assert {(p.doc_id or 0, p.doc_tokens) for p in pieces} == {(0, 3), (3, 1)}
    assert sum(p.length for p in pieces) == 5
    assert pack_documents(docs.limit(0), PATH).count() == 0
