"""The corpus pipeline on a small table with one planted case for every stage. All texts are made up."""

import random

import corpus_pipeline
from matchlake.session import scratch_path

SYLLABLES = ["ba", "do", "ki", "lu", "me", "ra", "so", "ti"]


def prose(seed, n=120):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=4)) for _ in range(n))


def test_stages_drop_what_is_planted(spark):
    folder = scratch_path(spark, "pipeline-tables")
    rows = [(i, prose(i)) for i in range(60)]
    rows += [(100 + i, f"{prose(100 + i, 20)}. you grumblefix. {prose(200 + i, 20)}") for i in range(30)]
    rows += [(200, prose(3).upper()), (201, prose(4) + " more"), (202, f"{prose(77)} {prose(999, 15)}"), (203, None), (60, prose(61)), (60, prose(61))]
    docs = spark.createDataFrame([(i, t, "en", "s", None) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(100 <= i < 200)) for i, _ in rows if i < 120], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(999, 15))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = sorted(r.doc_id for r in corpus_pipeline.run(spark, folder).collect())
    # The copy with the largest id stays of exact copies, the smallest of near ones.
    assert found == [*(i for i in range(61) if i != 3), 200, 203]
