"""The corpus pipeline from tables to token ids."""

import random

import corpus_pipeline


def test_exact_copies_leave_one_document(spark, docs, tmp_path):
    r = random.Random(12)
    line = lambda: " ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(8))
    text = "\n".join(line() for _ in range(10))
    rows = docs([*((i, text) for i in range(1, 7)), *((100 + i, "\n".join(line() for _ in range(10))) for i in range(20))])
    # The copies have a source of their own, small enough for the mix to take it whole.
    rows = rows.selectExpr("doc_id", "text", "lang", "if(doc_id < 100, 'src1', 'src2') source", "n_chars")
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).where("source = 'src1'").collect()
    assert [(x.doc_id, x.exact) for x in out] == [(1, True)]
