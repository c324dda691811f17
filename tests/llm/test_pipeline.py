"""The cleaning pipeline over a small made-up corpus with odd rows and clashing column names."""

import random

from corpus_pipeline import STAGES, run
from reachlab.session import run_dir


def test_each_stage_takes_what_it_should(spark):
    r = random.Random(4)
    words = [a + b for a in ("ba", "ko", "mi", "ru", "te", "so") for b in ("lan", "dor", "fix", "nek", "pum")]

    def prose(n):
        return " ".join(r.choices(words, k=n))
    item, line = prose(15), prose(12)
    texts = [prose(80) for _ in range(30)]
    rows = [(k, t) for k, t in enumerate(texts)] + [(54, texts[3]), (51, f"{prose(40)} {item} {prose(40)}"), (52, None), (53, "  "), (None, prose(60))]
    rows += [(60 + k, f"{prose(50)}\n{line}\n{prose(50)}") for k in range(2)]
    rows += [(70 + k, f"{prose(9)} grolhead {prose(9)} grolhead snibbet") for k in range(40)]  # made-up insults
    base = run_dir(spark, "corpus")
    spark.createDataFrame([(*row, [7], "x", k) for k, row in enumerate(rows)], "doc_id long, text string, ids array<int>, row string, score int") \
        .write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(k, int(k >= 70)) for k in [*range(30), *range(70, 110)]], "doc_id long, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([("b1", item), ("b2", None)], "item_id string, text string").write.parquet(f"{base}/benchmark.parquet")
    got = run(spark, base)
    assert got.columns == ["doc_id", "row", "score", "ids"] and [name for name, _ in STAGES][0] == "toxicity"
    kept = {x.doc_id for x in got.collect()}
    assert not kept & {51, 53, 54, *range(70, 110)}
    assert kept >= {*range(30), 52, 60, 61, None}
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{base}/none/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{base}/{name}.parquet").limit(0).write.parquet(f"{base}/none/{name}.parquet")
    assert run(spark, f"{base}/none").count() == 0
