"""Operators that compare documents or pack them, against brute-force versions."""

import collections
import os

import numpy as np
import pytest

from wicker.llm.packing import pack_documents, plan_sequences
from wicker.llm.simhash import fingerprint, group_near_duplicates
from wicker.llm.substrings import remove_repeats


def _removed(texts, size):
    data = [(t or "").encode() for t in texts]
    starts = collections.Counter(b[i : i + size] for b in data for i in range(len(b) - size + 1))
    out = []
    for b in data:
        gone = {i + k for i in range(len(b) - size + 1) if starts[b[i : i + size]] > 1 for k in range(size)}
        out.append((len(b), len(gone), bytes(c for i, c in enumerate(b) if i not in gone)))
    return out


@pytest.mark.parametrize("group_bytes", [1_000_000, 60])
def test_repeated_substrings_match_brute_force(spark, group_bytes):
    rng = np.random.default_rng(2)
    shared = "".join(rng.choice(list("abcé"), 40))
    texts = ["".join(rng.choice(list("abé"), int(n))) + shared[: int(n)] for n in rng.integers(0, 60, 60)] + [None, "", shared, shared, "aaaaaaaaaaaaaaaaaaaaaaaa"]
    docs = spark.createDataFrame([(k % 50, t, "x") for k, t in enumerate(texts)], "doc_id int, text string, piece string")
    rows = remove_repeats(docs, min_bytes=12, gram=5, group_bytes=group_bytes).select("text", "repeats.*").collect()
    expected = collections.Counter(zip(texts, _removed(texts, 12)))
    assert collections.Counter((r["text"], (r["n_bytes"], r["n_removed"], bytes(r["kept"]))) for r in rows) == expected


def test_near_duplicate_components_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base = [rng.choice(list("abcdefghij"), 120) for _ in range(12)]
    texts = []
    for k in range(240):
        words = base[k % 12].copy()
        words[rng.integers(0, 120, k % 4)] = "z"
        texts.append(" ".join(words))
    texts += [None, "", " ", texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(group_near_duplicates(docs).collect(), key=lambda r: r["doc_id"])
    prints = np.array([fingerprint(t.encode() if t else None) for t in texts], np.uint64)
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 4):
            a, b = sorted((group[i], group[j]))
            group = [a if g == b else g for g in group]
    assert [r["component_id"] for r in rows] == group
    assert sum(r["is_first"] for r in rows) == len(set(group))
    assert group_near_duplicates(docs.limit(0)).count() == 0


def test_plans_hold_every_piece():
    rng = np.random.default_rng(0)
    for _ in range(200):
        size = int(rng.integers(5, 60))
        lengths = collections.Counter(rng.integers(1, size + 1, int(rng.integers(1, 80))).tolist())
        packed = collections.Counter()
        for content, n in plan_sequences(dict(lengths), size):
            assert n > 0 and sum(k * m for k, m in content.items()) <= size
            packed.update({k: m * n for k, m in content.items()})
        assert packed == lengths


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizers")
def test_packing_keeps_all_tokens(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["A few words,  two spaces\n\n and it's é漢!", "word " * 300, "", None, "<|endoftext|> x", "<|endoftext|> x"]
    docs = spark.createDataFrame([(k // 2, t) for k, t in enumerate(texts)], "doc_id long, text string")
    rows = pack_documents(docs, path, size=64).collect()
    encoder = Tokenizer.from_file(path)
    assert sum(r["length"] for r in rows) == sum(len(encoder.encode(t or "", add_special_tokens=False).ids) + 1 for t in texts)
    ends = collections.defaultdict(int)
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 64
