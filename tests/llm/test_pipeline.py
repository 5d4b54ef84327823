import corpus_pipeline as pipeline
from reelgrid.llm.text import stored

from .helpers import documents, passage, texts


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, scratch):
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    leak = passage(200, 40)
    rows = texts() + ["", passage(201, 50) + " " + leak, "12 34 - 56"]
    docs = documents(spark, rows).select(columns)
    docs = docs.union(docs.where("doc_id = 0")).union(docs.where("doc_id in (4, 5)").selectExpr("null", *columns[1:]))
    spark.createDataFrame([(1, leak), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    known = pipeline.keep_known_languages(spark, docs, scratch)
    ids = [r.doc_id for r in known.collect()]
    assert known.columns == columns
    assert set(range(len(rows))) - set(ids) == {16, 17, 18, 19, 26, 28}  # no letters
    one = pipeline.keep_one_of_near_copies(spark, known, scratch)
    ids = [r.doc_id for r in one.collect()]
    assert one.columns == columns and len(ids) == len(set(ids))
    assert None not in ids and not {12, 13, 14} & set(ids) and set(range(12)) <= set(ids)
    clean = pipeline.drop_benchmark_text(spark, one, scratch)
    assert set(ids) - {r.doc_id for r in clean.collect()} == {27}
    mixed = pipeline.mix(spark, clean, scratch)
    assert mixed.columns == columns and mixed.count() > 5
    mixed = stored(mixed, "mixed")
    tokens = pipeline.write_token_shards(spark, mixed, scratch)
    order = [r.doc_id for r in mixed.collect()]
    assert [r.doc_id for r in tokens.orderBy("start").collect()] == order != sorted(order)


def test_stages_take_an_empty_table(spark, scratch):
    none = documents(spark).where("false")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in pipeline.STAGES:
        assert stage(spark, none, scratch).count() == 0


def test_columns_named_like_the_model_s_keep_their_values(spark, scratch):
    docs = documents(spark).selectExpr("doc_id", "text", "lang", "source", "n_chars", "doc_id * 2 AS score", "'mine' AS lang_pred", "'x' AS accepted")
    known = pipeline.keep_known_languages(spark, docs, scratch)
    rows = known.collect()
    assert known.schema == docs.schema and len(rows) > 10
    assert all((r.score, r.lang_pred, r.accepted) == (2 * r.doc_id, "mine", "x") for r in rows)
