import random

import corpus_pipeline

from trailwatch.llm.packing import Encoder, vocabulary_file

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_what_they_should(spark, table, tmp_path):
    rng = random.Random(9)
    english = "the and of to that with this from have which people water".split()
    text = lambda n=60: " ".join(rng.choice(english) + rng.choice(["", "s", "ly", "ing"]) for _ in range(n))
    item, copied = text(20), text()
    # Made-up documents: doubles, a benchmark passage, an address that belongs to nobody, and odd rows.
    texts = {k: text() for k in range(40)} | {50: copied, 51: copied, 52: copied + " end", 60: f"{text(9)} {item}", 61: f"{text(9)} mail a.b@c.de now", 70: None, 71: "", 72: "12 34"}
    rows = [(k, t, "en", "s", len(t or "")) for k, t in texts.items()] + [(None, text(), None, None, None), (3, texts[3], "en", "s", 1)]
    table(COLUMNS, rows).write.parquet(str(tmp_path / "documents.parquet"))
    table("item_id long, text string", [(1, item), (2, None)]).write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {r.doc_id: r for r in docs.collect()}
    assert sorted(k for k in kept if k is not None) == [*range(40), 50, 61] and None in kept
    assert kept[61].text.endswith("mail [EMAIL] now") and kept[61].n_chars == len(kept[61].text) and kept[5].text == texts[5]
    pieces = [r for r in corpus_pipeline.run(spark, str(tmp_path)).collect() if r.doc_id == 61]
    assert b"".join(p.ids for p in sorted(pieces, key=lambda p: p.start))[:-4] == Encoder(vocabulary_file()).encode(kept[61].text)


def test_rows_are_judged_without_relying_on_ids(spark, table, tmp_path):
    rng = random.Random(4)
    text = lambda n=60: " ".join(f"word{rng.randrange(9999)}" for _ in range(n))
    # Made-up documents: two texts under one id, copies without an id, and a benchmark passage without an id.
    item, copied, one, other = text(20), text(), text(), text()
    rows = [(1, one), (1, other), (None, copied), (None, copied), (7, copied), (None, f"{text(9)} {item}")]
    table("item_id long, text string", [(1, item)]).write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = table(COLUMNS, [(k, t, "en", "s", len(t)) for k, t in rows])
    docs = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    docs = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted((r.doc_id, r.text) for r in docs.collect()) == sorted([(1, one), (1, other), (7, copied)])


def test_stages_take_empty_tables(spark, table, tmp_path):
    table("item_id long, text string", []).write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table(COLUMNS, []), str(tmp_path)).count() == 0
