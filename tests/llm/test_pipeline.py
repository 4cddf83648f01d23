"""The pipeline from documents to packed sequences, on small tables made for the test."""

import hashlib
import json

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, __text string"


def _prose(k: int, n: int = 60) -> str:
    """Words that no other text shares."""
    return " ".join(hashlib.sha256(f"{k} {i}".encode()).hexdigest()[:7] for i in range(n))


QUESTION = _prose(1000, 30)
# Made up for the test: no real credentials.
SECRET = f"{_prose(5, 80)} secret=hunter2hunter2"
TEXTS = {
    1: _prose(1), 2: _prose(2), 3: _prose(1), 4: f"{_prose(4, 20)} {QUESTION}", 5: SECRET, 6: None, 7: "", 8: _prose(8, 4000),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents with nulls, repeated rows, copies and a column named like an inner one; a benchmark and labels."""
    root = str(tmp_path_factory.mktemp("corpus"))
    bad = {k: f"zonk {_prose(k, 20)} zonk zonk" for k in range(100, 160)}
    good = {k: _prose(k, 23) for k in range(200, 320)}
    rows = [(k, t, "en", None, None if t is None else len(t), "own") for k, t in {**TEXTS, **bad, **good}.items()]
    rows += [rows[1], (None, None, None, None, None, None)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([("q", QUESTION), ("none", None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    labels = [(k, int(k in bad)) for k in [*bad, *good]]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def _documents(spark, tables):
    return spark.read.parquet(f"{tables}/documents.parquet")


def test_toxic_documents_go(spark, tables):
    docs = _documents(spark, tables)
    kept = pipeline.drop_toxic(spark, docs, tables)
    ids = {r["doc_id"] for r in kept.select("doc_id").collect()}
    assert kept.columns == docs.columns
    assert not ids & set(range(100, 160)) and len(ids & set(range(200, 320))) >= 115


def test_one_near_copy_stays(spark, tables):
    docs = _documents(spark, tables).where("doc_id < 100 or doc_id is null")
    kept = pipeline.drop_near_duplicates(spark, docs, tables)
    assert kept.columns == docs.columns
    left = kept.collect()
    assert sorted(r["doc_id"] for r in left if r["text"]) == [1, 2, 4, 5, 8]
    assert len(left) == 6  # texts without words are copies of each other


def test_benchmark_copies_go_and_secrets_are_masked(spark, tables):
    docs = _documents(spark, tables).where("doc_id < 100 or doc_id is null")
    clean = pipeline.drop_benchmark_copies(spark, docs, tables)
    assert clean.columns == docs.columns and clean.count() == docs.count() - 1 and clean.where("doc_id = 4").isEmpty()
    masked = pipeline.redact_secrets(spark, docs, tables)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    texts = {r["doc_id"]: r for r in masked.collect()}
    assert "hunter" not in texts[5]["text"] and texts[5]["n_chars"] == len(texts[5]["text"]) and texts[5]["__text"] == "own"
    assert all(texts[k]["text"] == t for k, t in TEXTS.items() if k != 5)


def test_stages_take_empty_tables(spark, tables):
    none = _documents(spark, tables).limit(0)
    for _, stage in pipeline.STAGES[:-1]:
        left = stage(spark, none, tables)
        assert left.columns == none.columns and left.count() == 0


@pytest.fixture()
def vocabulary(tmp_path, monkeypatch):
    """A vocabulary of the 256 bytes alone, in the format and under the name that packing reads."""
    from tokenizers import Tokenizer, decoders, models, pre_tokenizers

    letters = sorted(pre_tokenizers.ByteLevel.alphabet())
    tokenizer = Tokenizer(models.BPE({"<end>": 0, **{x: k + 1 for k, x in enumerate(letters)}}, []))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.decoder = decoders.ByteLevel()
    tokenizer.save(str(tmp_path / "byte_bpe_50k.json"))
    assert json.loads((tmp_path / "byte_bpe_50k.json").read_text())["model"]["type"] == "BPE"
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))


def test_whole_pipeline(spark, tables, vocabulary):
    pieces = [r.asDict() for r in pipeline.run(spark, tables).collect()]
    ids = {r["doc_id"] for r in pieces}
    assert {1, 2, 5, 8} <= ids and not ids & {3, 4, *range(100, 160)}
    assert sum(r["length"] for r in pieces if r["doc_id"] == 8) == len(TEXTS[8]) + 1
    ends = {}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 2048
