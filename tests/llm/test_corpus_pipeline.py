"""The stages from raw documents to training sequences, on small made-up rows."""

from __future__ import annotations

import random

import corpus_pipeline


def test_rows_without_an_id_are_judged_each_by_itself(spark, scratch):
    rng = random.Random(6)
    plain = [" ".join(f"word{rng.randrange(9999)}" for _ in range(60)) for _ in range(5)]
    item = "which river runs past the old mill of the northern valley"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, plain[0], "en"), (None, plain[0], "de"), (None, plain[1], "fr"), (None, plain[1], "it"), (None, f"{plain[2]} {item}", "es"), (4, f"{plain[3]} {item}", "pt"), (None, plain[4] + plain[0], "nl")]
    docs = spark.createDataFrame([(*r, r[2]) for r in rows], "doc_id long, text string, lang string, _key string")

    apart = {r.lang for r in corpus_pipeline.drop_near_copies(spark, docs, scratch).collect()}
    assert apart in ({"en", "fr", "es", "pt", "nl"}, {"en", "it", "es", "pt", "nl"})
    clean = corpus_pipeline.drop_leaks(spark, docs, scratch)
    assert clean.where("_key is null or _key <> lang").count() == 0
    assert clean.columns == docs.columns and {r.lang for r in clean.collect()} == {"en", "de", "fr", "it", "nl"}
    cut = {r.lang: r.text for r in corpus_pipeline.cut_repeats(spark, docs, scratch).collect()}
    assert len(cut) == len(rows) and cut["en"] == plain[0] and cut["de"] == "" and cut["nl"] == plain[4] and cut["fr"] == plain[1]
