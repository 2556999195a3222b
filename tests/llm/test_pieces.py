"""SentencePiece round trips against the library itself. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from sentencepiece import SentencePieceProcessor

from plover.llm import jobs, pieces

PARTS = [" ", "  ", "a", "b", "the", "▁", "é", "é", "\n", "\t", "½", "　", "\x00", "你", "😀", "<s>", "</s>", "<unk>", "<0x0A>", "\xa0", "'s", "1", "."]


def test_equals_library(spark):
    model = jobs.tokenizer_path(file=jobs.PIECE_FILE)
    library = SentencePieceProcessor(model_file=model)
    rng = random.Random(3)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(14))) for _ in range(5000)]
    texts += [None, "", " ", "word " * 30_000, "x" * 20_000, "same", "same"]
    table = spark.createDataFrame([(t, 1, "old") for t in texts], "text string, _text int, ids string")
    got = pieces.encode(table, model).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = library.encode(r.text or "")
        assert r.ids == ids and r.decoded == library.decode(ids) and r._text == 1
    assert pieces.encode(table.limit(0), model).isEmpty()


def test_job_digests(spark, odd):
    library = SentencePieceProcessor(model_file=jobs.tokenizer_path(file=jobs.PIECE_FILE))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect():
        ids = library.encode(r.text or "")
        want.append((r.doc_id, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids))))
    assert sorted(map(tuple, jobs.piece_round_trip(spark, odd).collect()), key=repr) == sorted(want, key=repr)


def test_texts_share_calls_of_the_model(monkeypatch):
    """New words of many texts are segmented in one call, those of long texts in some more."""
    with open(jobs.tokenizer_path(file=jobs.PIECE_FILE), "rb") as file:
        table = pieces.PieceTable(file.read())
    calls, learn = [], table.learn
    monkeypatch.setattr(table, "learn", lambda words: (calls.append(len(words)), learn(words)))
    texts = [f"word{i} and word{i + 1}" for i in range(200)] + [None, ""]
    want = [(table.processor.encode(t or ""), t or "") for t in texts]
    for limit, most in ((1_000_000, 1), (1000, 10)):
        monkeypatch.setattr(pieces, "CHARACTERS_TOGETHER", limit)
        table.restart()
        got = [([int.from_bytes(ids[i:i + 4], "little") for i in range(0, len(ids), 4)], text) for ids, text in table.round_trips(texts)]
        assert got == want and sum(map(bool, calls)) <= most
        calls.clear()
