"""The whole pipeline on the test data's smallest scale."""

from corpus_pipeline import STAGES, keep_known_languages, keep_one_of_near_duplicates, run
from support import data_dir


def test_every_stage_keeps_the_columns_of_documents(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").limit(150)
    for _, stage in STAGES[:-1]:
        result = stage(spark, docs, data_dir("odd"))
        assert result.schema.simpleString() == docs.schema.simpleString()
        assert stage(spark, docs.limit(0), data_dir("odd")).count() == 0


def test_pipeline_packs_documents(spark):
    packed = run(spark, data_dir("sf0.001"))
    assert packed.where("length > 4096 or octet_length(ids) != 4 * length").count() == 0 < packed.count()


def test_near_duplicates_go_from_a_similarity_of_four_fifths(spark):
    """Made-up texts: 1 and 2 share 196 of 239 runs of five words (0.82), 3 and 4 share 196 of 256 (0.77)."""
    word = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    texts = [(1, word("a", 200)), (2, f"{word('a', 200)} {word('b', 43)}"), (3, word("c", 200)), (4, f"{word('c', 200)} {word('d', 60)}")]
    kept = keep_one_of_near_duplicates(spark, spark.createDataFrame(texts, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]


def test_documents_without_language_labels_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 !?", None), (3, None, None), (4, "é", None)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in keep_known_languages(spark, docs, "").collect()) == [1, 4]


def test_columns_named_like_those_of_a_stage_are_kept(spark):
    docs = spark.createDataFrame([(1, "some words", "en", "a", "own", "mine", "other"), (2, "more words here", "en", "a", "own", "mine", "other")],
                                 "doc_id long, text string, lang string, source string, Language string, mix string, mix_ string")
    for _, stage in STAGES[:-1]:
        result = stage(spark, docs, "")
        assert result.columns == docs.columns
        assert {tuple(r)[4:] for r in result.collect()} == {("own", "mine", "other")}
