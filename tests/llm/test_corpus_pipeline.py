"""The corpus pipeline from end to end on made-up documents, each of which one stage is about."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline

WORDS = "river stone cloud market garden letter window bridge winter copper silver forest engine captain village music".split()


def _text(seed: int, n: int = 80) -> str:
    r = np.random.default_rng(seed)
    return " ".join(f"{w.capitalize()} {r.integers(1000)}." if i % 8 == 7 else w for i, w in enumerate(r.choice(WORDS, n)))


def _tables(spark, folder):
    insult = lambda n: f"{_text(n, 40)} you grubbling snorfwit, grubbling snorfwits all of you {_text(n + 1, 10)}"
    docs = {n: _text(n) for n in range(120)} | {n: insult(n) for n in range(200, 240)}
    labels = [(n, 1, int(n >= 200)) for n in docs if n % 2]
    passage, item = " ".join(f"Passage {n} goes on for seven whole words." for n in range(9)), _text(900, 30)
    docs |= {300: _text(7), 301: f"{_text(301)} {passage}", 302: f"{_text(302)} {passage}", 303: f"{_text(303)} {item} {_text(304)}", 305: _text(905, 30), 306: None, 307: ""}
    clash = "score string, n_removed string, hits string, _row string"
    spark.createDataFrame([(n, text, *("x",) * 4) for n, text in docs.items()], f"doc_id long, text string, {clash}").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", item), ("b", docs[305])], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs, passage, item


def test_each_stage_takes_effect(spark, scratch, monkeypatch):
    docs, passage, item = _tables(spark, scratch)
    seen = {}

    def watched(name, stage):
        def run(spark, rows, root):
            seen[name] = {row.doc_id: row.text for row in rows.collect()}
            result = stage(spark, rows, root)
            assert name == "tokens" or result.columns == rows.columns
            return result

        return run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, watched(name, stage)) for name, stage in corpus_pipeline.STAGES])
    got = {row.doc_id: row for row in corpus_pipeline.run(spark, scratch).collect()}
    assert seen["toxicity"] == docs
    assert set(seen["near_copies"]) == {n for n in docs if not 200 <= n < 240}
    # 300 copies 7; the null and the empty text are copies of each other.
    assert set(seen["repeated_passages"]) == set(seen["near_copies"]) - {300, 307}
    cut = {n: text for n, text in seen["benchmark_passages"].items() if text != seen["repeated_passages"][n]}
    assert set(cut) >= {302} and passage in seen["benchmark_passages"][301] and passage[10:] not in cut[302]
    assert set(seen["tokens"]) == set(seen["repeated_passages"]) - {305} and item not in seen["tokens"][303]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for n, text in seen["tokens"].items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[n].ids == ids and got[n].decoded == library.decode(ids, skip_special_tokens=False)
