"""The corpus pipeline on odd rows. All texts here are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_hash string, kept string, site string"
COMMON = "the of and to a in is that it for was with as are by be on not or from at this an".split()


def prose(seed: int, lines: int = 8) -> str:
    """Lines of 12 words that pass for prose; no two seeds give near-duplicates."""
    rng = random.Random(seed)
    made = ["".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(4, 8))) for _ in range(300)]
    return "\n".join(" ".join(rng.choice(COMMON if i % 3 == 0 else made) for i in range(12)) for _ in range(lines))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))
    passage = " ".join(prose(1000).split()[:30])
    texts = [(i, prose(i)) for i in range(40)]
    texts += [(100 + i, prose(7)) for i in range(30)]  # copies that are over a third of all rows
    texts += [(200, prose(200) + "\n" + passage), (3, prose(3)), (3, prose(300)), (None, prose(400)), (None, prose(8))]
    texts += [(201, None), (202, ""), (203, "short"), (204, "spam " * 400)]
    rows = [(i, t, None, "src0" if n % 3 else None, None, "clash", None, "clash") for n, (i, t) in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([("b1", passage), (None, None)], "item_id string, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


def test_pipeline_keeps_one_clean_copy_of_each_text(spark, tables):
    found = corpus_pipeline.run(spark, tables)
    rows = found.collect()
    wanted = {(i, prose(i)) for i in range(40)} | {(3, prose(300)), (None, prose(400)), (100, "")}  # 100: what is left of the copies
    assert {(r.doc_id, r.text) for r in rows} == wanted and len(rows) == len(wanted)
    assert all(r.same_ids and r.round_trip and r.n_chars == len(r.text) for r in rows)
    assert found.columns[:8] == [c.split()[0] for c in SCHEMA.split(", ")]


def test_stages_take_empty_tables_and_keep_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, step in corpus_pipeline.STAGES[:-1]:
        out = step(spark, docs, tables)
        assert out.columns == docs.columns and out.count() == 0
    assert corpus_pipeline.encode_texts(spark, docs, tables).count() == 0


def test_every_stage_takes_rows_of_nulls(spark, tables):
    docs = spark.createDataFrame([(None,) * 8, (None,) * 8], SCHEMA).withColumn("n_chars", F.lit(0).cast("long"))
    left = [step(spark, docs, tables).count() for _, step in corpus_pipeline.STAGES]
    assert left == [0, 2, 1, 2, 2]
