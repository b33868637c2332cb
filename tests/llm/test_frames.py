from grantscope.llm.frames import sample_labelled_documents
from tests.llm.corpora import collect_sorted_by_id, documents


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def test_labelled_sample_deduplicates_by_doc_id(spark):
    corpus_df = documents(
        spark,
        [*(f"text {i:03}" for i in range(300)), None, "lost"],
        [7] * 300 + [8, None],
    )
    labels_df = make_labels_df(spark, [(7, 1), (7, 1), (8, 0), (8, None), (None, 1)])
    assert collect_sorted_by_id(
        sample_labelled_documents(corpus_df, labels_df, max_rows=3)
    ) == [(7, "text 000", 1), (8, "", 0)]


def test_labelled_sample_is_bounded_and_independent_of_partitioning(spark):
    corpus_df = documents(spark, ["text"] * 900)
    labels_df = make_labels_df(spark, [(doc_id, 1) for doc_id in range(900)])
    sampled_rows = collect_sorted_by_id(
        sample_labelled_documents(corpus_df, labels_df, max_rows=20)
    )
    assert len(sampled_rows) == 20
    assert (
        collect_sorted_by_id(
            sample_labelled_documents(
                corpus_df.repartition(5), labels_df.repartition(7), max_rows=20
            )
        )
        == sampled_rows
    )
