import pyarrow as pa
import pytest

import corpus_pipeline
from cohortline.llm import jaccard_join, kneser_ney, packing, quality_classifier, quality_rules
from cohortline.llm.tokens import default_tokenizer
from cohortline.session import BATCH_BYTES, bound_batches
from tests.llm import corpus
from tests.llm.test_quality_classifier import labelled

LABELS = "doc_id long, quality int, toxic int"


def write(spark, folder, rows, marks):
    corpus.frame(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(marks, LABELS).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_classifier_stage_rejects_what_is_left_of_bad_texts(spark, tmp_path):
    rows, marks = labelled(400)
    folder = write(spark, tmp_path, rows, marks)
    # Hardly any labelled text is left in what the stage gets.
    docs = corpus.frame(spark, [(i + 5000, *r[1:]) for i, r in enumerate(rows[300:])])
    kept = {r.doc_id - 4700 for r in corpus_pipeline.reject_by_classifier(spark, docs, folder).collect()}
    good = {i for i in range(300, 400) if i % 3}
    assert len(good - kept) <= 3 and len(kept - good) <= 3


def test_whole_run_on_odd_rows(spark, tmp_path):
    twice = [corpus.prose(20_000 + i, 80 + i % 50) for i in range(80)] * 2
    rows = [*corpus.rows(), *[(100_000 + i, text, "en", "x", 0) for i, text in enumerate(twice)],
            (None, corpus.prose(9999, 90), "en", "x", 0)]
    placed = corpus_pipeline.run(spark, write(spark, tmp_path, rows, [])).collect()
    ids = [r.doc_id for r in placed if r.piece == 0]
    copies = [i for i in ids if i is not None and i >= 100_000]
    assert ids.count(None) == 1 and len(ids) == len(set(ids))
    assert len(copies) == 80  # one of each two


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, [], [])).collect() == []


def batch_bytes(docs):
    """The sizes of the batches in which Python gets the texts."""
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["n"])

    return [r.n for r in docs.select("text").mapInArrow(sizes, "n long").collect()]


@pytest.mark.parametrize("stage", [
    lambda docs: kneser_ney.runs_of_blocks(docs, quality_rules.SYMBOL),
    lambda docs: quality_classifier.score(docs, quality_classifier.Network(quality_classifier.Settings())),
    jaccard_join.drop_near_duplicates,
    lambda docs: packing.token_pieces(docs, default_tokenizer()),
], ids=["rules", "classifier", "join", "packing"])
def test_long_texts_reach_python_in_bounded_batches(spark, stage):
    session = spark.newSession()
    stage(session.createDataFrame([(1, "a few words")], "doc_id long, text string"))
    long = session.range(0, 30, 1, 1).selectExpr("id AS doc_id", "repeat('12345678 ', 100000) AS text")
    assert max(batch_bytes(long)) < BATCH_BYTES + 1_000_000


def test_a_limit_of_the_session_stays(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "1000000")
    bound_batches(session)
    assert session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "1000000"
