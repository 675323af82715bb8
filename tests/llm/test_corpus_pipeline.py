import pytest

import corpus_pipeline

#: Names that the stages' own columns have.
CLASHING = ["copy", "copies", "of", "id", "row", "slot", "_slot", "_shard", "name", "size", "key", "kept", "component_id", "score"]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in CLASHING)


@pytest.fixture(scope="module")
def corpus(spark, prose, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    leak = prose(900, 30)
    texts = {i: prose(i, 40 + i) for i in range(40)}
    texts |= {50: texts[3], 51: texts[3] + " end", 52: f"{prose(52, 50)} {leak} {prose(53, 50)}", 53: prose(54, 30_000),
              54: "", 55: None, 56: "12 34 --"}
    rows = [(i, text, "xx" if i % 5 else None, (None, "a", "b")[i % 3], None, *CLASHING) for i, text in texts.items()]
    rows += [rows[7], (None, prose(99, 60), None, None, None, *CLASHING)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, leak), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0), (2, 0, 1), (None, None, None)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_keeps_what_it_should(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    ids = {}
    for name, function in corpus_pipeline.STAGES:
        found = function(spark, docs, corpus)
        rows = found.collect()
        ids[name] = {r.doc_id for r in rows}
        assert found.columns == docs.columns + ["shard"] * (name == "sharding")
        assert all(r[c] == c for r in rows for c in CLASHING)
    everything = {r.doc_id for r in docs.collect()}
    assert ids["language identification"] == everything - {54, 55, 56}
    assert ids["near-duplicate removal"] == everything - {50, 51}
    assert ids["benchmark decontamination"] == everything - {52}
    assert ids["source mixing"] <= everything and ids["sharding"] == everything


def test_an_empty_table_stays_empty(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    for _, function in corpus_pipeline.STAGES:
        assert function(spark, docs, corpus).count() == 0
