"""The stages of the corpus pipeline together, on documents made up for the test."""

import random

import corpus_pipeline
from marquee.llm.packing import byte_level_encoding, read_vocabulary

# Columns with the names that operators use for their own results.
SCHEMA = (
    "doc_id long, text string, lang string, n_chars long, score double, lang_pred string, n_words int, n_removed string, "
    "_row int, others string"
)
OWN = (0.5, "mine", 3, "x", 4, "y")


def sentence(n, seed):
    draw = random.Random(seed)
    return " ".join(draw.choice("the and of with that from this which have been".split()) + str(draw.randrange(10**6)) for _ in range(n))


def test_documents_run_through_all_stages(spark, tmp_path, monkeypatch):
    shared, item = sentence(60, 1), sentence(40, 2)
    texts = {
        1: sentence(80, 3),
        2: sentence(80, 3),  # a copy of the one before
        3: f"{sentence(50, 4)} {shared} {sentence(50, 5)}",
        4: f"{sentence(70, 6)} {shared}",
        5: f"{sentence(90, 7)} {item}",
        6: "12 34 56",
        7: None,
        8: sentence(30, 8),
    }
    rows = [(i, t, None if i == 8 else "en", len(t or ""), *OWN) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    want = {1: texts[1], 3: f"{sentence(50, 4)} {sentence(50, 5)}", 4: sentence(70, 6), 8: texts[8]}

    before_packing = []
    pack = corpus_pipeline.pack_sequences

    def packing(spark, docs, folder):
        before_packing.append(docs)
        return pack(spark, docs, folder)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*corpus_pipeline.STAGES[:-1], ("packing", packing)])
    pieces = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "piece").collect()
    [docs] = before_packing
    assert docs.schema.simpleString() == spark.read.parquet(f"{tmp_path}/documents.parquet").schema.simpleString()
    assert sorted(map(tuple, docs.collect())) == [(i, t, "en", len(t), *OWN) for i, t in want.items()]

    encoding = byte_level_encoding(read_vocabulary(f"{corpus_pipeline.os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"))
    ids = {i: [] for i in want}
    for p in pieces:
        ids[p.doc_id] += memoryview(p.token_ids).cast("I").tolist()
    assert {i: encoding.decode(v[:-1]) for i, v in ids.items()} == want
