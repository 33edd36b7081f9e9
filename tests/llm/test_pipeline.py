"""End-to-end and per-stage tests for the corpus pipeline."""

import pyarrow as pa
from pyspark.sql.functions import col, repeat, sha2

import corpus_pipeline
from tagtide.llm.bpe import Tokenizer, read_ranks
from tagtide.llm.corpus import read_corpus_table
from tagtide.storage.workspace import materialize
from tests.building import read_rows
from tests.comparing import rows
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES


def test_each_stage_drops_expected_edge_case_rows_and_preserves_columns(
    spark, odd_corpus
):
    docs = input_df = read_corpus_table(spark, odd_corpus, "documents")
    max_id, ids_per_stage = 2**63 - 1, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, odd_corpus))
        output_rows = rows(docs)
        assert docs.dtypes == input_df.dtypes and {row[3:] for row in output_rows} == {
            (*CONFLICTING_COLUMN_NAMES,)
        }
        ids_per_stage.append([row[0] for row in output_rows])
    assert ids_per_stage == [
        [None, None, -5, 4, 4, 4, 6, 8, 9, max_id],
        [None, -5, 4, 4, 6, 8, 9, max_id],
        [None, -5, 4, 6, 8, 9, max_id],
        [-5, 4, 6, 8, max_id],
    ]
    encoded = corpus_pipeline.encode_tokens(spark, input_df, odd_corpus)
    assert rows(encoded.filter("n_tokens = 0")) == [(1, [], 0), (2, [], 0)]


def test_output_tokens_decode_to_distinct_source_documents(spark, small_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_rows(small_dir, "documents")}
    decoded = Tokenizer(spark, read_ranks()).decode("token_ids").cast("string")
    output_texts = dict(
        rows(corpus_pipeline.run(spark, small_dir).select("doc_id", decoded))
    )
    assert output_texts.items() <= texts.items()
    assert (
        0.7 * len(texts)
        < len(set(output_texts.values()))
        == len(output_texts)
        < len(set(texts.values()))
    )


def test_empty_tables(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


def test_stages_limit_off_heap_buffer_sizes(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    session = spark.newSession()
    text = repeat(sha2(col("id").cast("string"), 256), 64).alias("text")
    docs = session.range(1000, numPartitions=1).select(col("id").alias("doc_id"), text)
    corpus_pipeline.encode_tokens(session, docs, "")
    assert max(rows(docs.mapInArrow(get_batch_sizes, "size long"))) < (1_200_000,)
    assert session.conf.get("parquet.hadoop.vectored.io.enabled") == "false"


def test_stages_do_not_override_explicit_buffer_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "3000000")
    session.conf.set("spark.hadoop.parquet.hadoop.vectored.io.enabled", "true")
    original_conf = session.conf.getAll
    corpus_pipeline.encode_tokens(session, session.sql("select 1 doc_id, 'a' text"), "")
    assert session.conf.getAll == original_conf
