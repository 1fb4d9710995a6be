import random

import corpus_pipeline
from barkeep.llm.corpus import saved


def test_every_stage_takes_odd_rows(spark, odd, nothing):
    for docs in (odd, nothing):
        for name, stage in corpus_pipeline.STAGES:
            columns, docs = docs.columns, saved(stage(spark, docs, ""), "test-stage")
            assert docs.columns == columns or name == "packing"
    assert docs.count() == 0


def test_filters_keep_one_of_each_clean_text(spark):
    # Made-up texts: clean ones, a copy and a near copy of some, one too short and one that repeats itself.
    rng = random.Random(4)
    clean = [" ".join(f"w{rng.randrange(5000)}" for _ in range(100 + i % 7)) for i in range(60)]
    texts = [*clean, *clean[:5], *(text + " more" for text in clean[5:10]), "too short", "again and " * 80]
    docs = spark.createDataFrame([(i, text, "en", "a") for i, text in enumerate(texts)],
                                 "doc_id bigint, text string, lang string, source string")
    left = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = saved(stage(spark, docs, ""), "test-stage")
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left == [list(range(70)), [*range(60), *range(65, 70)], list(range(60))]
