"""SimHash groups against a plain all-pairs version."""

import random

import xxhash

from ecospark.operators.components import connected_components
from ecospark.llm.simhash import close_fingerprints, first_of_each_group, near_duplicates
from texts import frame, odd_texts, prose


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_roots(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if root[a] > root[b] and linked(a, b):
                    root[a], changed = root[b], True
    return root


def test_groups_match_all_pairs(spark):
    texts = odd_texts()
    for seed in range(12):
        words = prose(100 + seed, 400).split(" ")
        texts.append(" ".join(words))
        words[seed * 7] = "changed"
        texts.append(" ".join(words))
    prints = [plain_fingerprint(t) for t in texts]
    roots = plain_roots(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(frame(spark, texts)).collect()}
    assert got == {i: (f"{p:016x}", roots[i]) for i, p in enumerate(prints)}
    assert len(set(roots.values())) < len(texts) - 5


def test_no_close_pair_is_missed(spark):
    r = random.Random(5)
    values = set()
    for _ in range(40):
        v = r.getrandbits(64)
        values |= {v, v ^ 1 << r.randrange(64), v ^ 1 << r.randrange(64) ^ 1 << r.randrange(64), v ^ 0b111 << r.randrange(61)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    frame_ = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    got = {(p.a, p.b) for p in close_fingerprints(frame_).collect()}
    assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2}


def test_components_of_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (301, 300), (300, 301)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), 300: 300, 301: 300}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_one_document_of_each_group_stays(spark):
    texts = [prose(1, 50), prose(1, 50), prose(2, 50), None, "", prose(1, 50)]
    kept = first_of_each_group(frame(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]
    assert kept.columns == frame(spark, texts).columns


def test_missing_ids_repeated_rows_and_no_rows(spark):
    rows = [(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, "quite another text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(docs).collect()))
    assert got == [(0, 0), (0, 7), (7, 7), (7, 7)]
    assert near_duplicates(docs.limit(0)).count() == 0
