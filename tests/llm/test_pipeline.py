"""The stages of the corpus pipeline on null and repeated ids and clashing column names."""

from collections import Counter

import corpus_pipeline
from tests.llm.rows import prose

SCHEMA = "doc_id long, text string, source string, n_chars long, _row string, _times string, _slot string, id string, copies string"


def table(spark, rows):
    return spark.createDataFrame([(i, t, s, len(t or ""), "a", "b", "c", "d", "e") for i, t, s in rows], SCHEMA)


def texts(df):
    return Counter((r.doc_id, r.text) for r in df.collect())


def stage(name, spark, docs, folder):
    out = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert [c for c in out.columns if c != "shard"] == docs.columns
    return texts(out)


def test_every_stage_decides_about_single_rows(spark, tmp_folder):
    good = [prose(k, 60) for k in range(40)]
    junk = " ".join(["zzqx 11 @@ %%"] * 20)  # made-up noise
    rows = [(k, t, "a") for k, t in enumerate(good[:30])] + [(None, good[30], "a"), (None, good[31], None), (7, good[32], "b"), (7, junk, "b"), (None, junk, "a")]
    spark.createDataFrame([(k, 1, 0) for k in range(25) if k != 7], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_folder}/labels.parquet")
    spark.createDataFrame([(1, good[31])], "item_id long, text string").write.parquet(f"{tmp_folder}/benchmark.parquet")
    docs = table(spark, rows)

    kept = stage("quality classifier", spark, docs, tmp_folder)
    assert {i for i, t in kept if t == junk} == set() and (7, good[32]) in kept and {(None, good[30]), (None, good[31])} <= set(kept)

    copies = table(spark, [(5, good[0], "a"), (5, good[0], "a"), (None, good[0] + " more", "b"), (None, good[1], "a"), (None, None, "a"), (None, "", "a"), (5, good[2], "a")])
    left = stage("n-gram Jaccard join", spark, copies, tmp_folder)
    assert sorted(left.values()) == [1] * 5 and {t for _, t in left} - {good[0] + " more"} >= {good[1], good[2], None, ""}

    clean = stage("benchmark decontamination", spark, docs, tmp_folder)
    assert clean == texts(docs) - Counter([(None, good[31])])

    mixed = stage("mixing sources to target weights", spark, docs, tmp_folder)
    assert set(mixed) <= set(texts(docs)) and any(i is None for i, _ in mixed)
    assert stage("sharding", spark, docs, tmp_folder) == texts(docs)
