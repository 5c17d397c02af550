"""One run of all stages over small made-up tables."""

import corpus_pipeline
from tests.llm.conftest import prose

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, left string, row int"


def test_pipeline_keeps_what_is_good_and_unique(spark, tmp_path):
    shared = "This very long line stands at the end of many pages of the site."
    good = [prose(i, 120) + "." for i in range(60)]
    texts = [f"{t}\n{shared}" for t in good] + [good[0] + f"\n{shared}", good[7], "zz " * 100, None, good[3] + " " + prose(900, 20)]
    leak = len(texts) - 1
    docs = [(i, t, "en", "web", len(t or ""), "l", 1) for i, t in enumerate(texts)]
    labels = [(i, int(i < 60), 0) for i in range(63)]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(900, 20))], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in pieces}
    assert len(kept & {0, 60}) == 1 and len(kept & {7, 61}) == 1 and leak not in kept
    assert set(range(1, 60)) - {3, 7} <= kept
    used = sorted((r.sequence_id * 2048 + r.offset, r.length) for r in pieces)
    assert all(a + n == b for (a, n), (b, _) in zip(used, used[1:]))
