"""The corpus pipeline on a small folder made up here, with odd rows."""

import numpy as np

import corpus_pipeline

ITEM = "which of these seven rivers reaches the northern sea after passing through four different countries on its way"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, id string"
WORDS = ("the of and to in that it was for on are with as his they be at one have this from or had by hot word but what "
         "some we can out other were all there when up use your how said an each she which do their time if will way "
         "about many then them write would like so these her long make thing see him two has look more day could go").split()


def sentence(seed, words=80):
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


def write(spark, folder, texts):
    rows = [(i, t, "en", None if i and i % 7 == 3 else f"s{i % 3 if i else 0}", len(t or ""), "x", "y") for i, t in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_stages_take_effect_and_texts_arrive(spark, tmp_path):
    plain = [(i, sentence(i)) for i in range(60)]
    near = plain[5][1].rsplit(" ", 1)[0] + " changed"
    odd = [(100, plain[5][1]), (101, near), (102, f"{sentence(200)} {ITEM} {sentence(201)}"), (103, None), (104, ""),
           (7, plain[7][1]), (None, sentence(300))]
    write(spark, str(tmp_path), plain + odd)
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    found = {r["doc_id"] for r in rows}
    assert found <= {i for i, _ in plain} | {None} and len(found) > 50
    assert {100, 101, 102}.isdisjoint(found)
    texts = dict(plain + odd)
    assert all(r["text"] in texts[r["doc_id"]] and len(r["text"]) == r["n_chars"] and r["id"] == "y" for r in rows)
    for shard in {r["shard"] for r in rows}:
        places = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert places == list(range(len(places)))


def test_empty_documents(spark, tmp_path):
    write(spark, str(tmp_path), [])
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.count() == 0 and {"doc_id", "text", "shard", "slot"} <= set(out.columns)
