"""Test the pipeline end to end, along with the query plan properties its stages rely on to scale."""

import re

import pytest

import corpus_pipeline
from moodmill.llm import frames, queries
from moodmill.llm.frames import materialise
from moodmill.llm.minhash import Resemblance
from moodmill.llm.tables import read_documents
from tests.comparing import bag
from tests.llm.test_bpe import count_row_digests
from tests.llm.test_near_duplicates import brute_force_near_duplicates
from tests.test_executor_loss import run_with_executor_loss
from tests.test_plan_shapes import find_operators, get_query_plan


def collect_stage_outputs(spark, data_dir):
    outputs = [read_documents(spark, data_dir)]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(materialise(stage(spark, outputs[-1], data_dir), name))
    assert all(output_df.dtypes == outputs[0].dtypes for output_df in outputs[:-1])
    return outputs


@pytest.fixture(scope="module")
def outputs(spark, small_dir):
    return collect_stage_outputs(spark, small_dir)


def test_each_stage_consumes_previous_stage_output(spark, small_dir, outputs):
    _, filtered, deduplicated, redacted = (
        {row.doc_id: row.text for row in output_df.collect()}
        for output_df in outputs[:4]
    )
    assert filtered.keys() == {
        row.doc_id
        for row in queries.quality_verdicts(spark, small_dir).collect()
        if row.kept
    }
    assert (
        deduplicated.keys()
        == {
            component_id
            for _, component_id in brute_force_near_duplicates(
                filtered, Resemblance()
            ).values()
        }
        != filtered.keys()
    )
    assert redacted.keys() == deduplicated.keys() and redacted != deduplicated

    mixed_rows = outputs[4].collect()
    assert all(row.text == redacted[row.doc_id] for row in mixed_rows)
    assert set(bag(outputs[4]).values()) == {1, 2}
    word_count = sum(len(text.split()) for text in redacted.values())
    assert sum(len(row.text.split()) for row in mixed_rows) == pytest.approx(
        1.5 * word_count, rel=0.03
    )
    assert bag(outputs[5].drop("ids")) == count_row_digests(mixed_rows)


def test_recovers_from_loss_of_all_executors_between_materialisations(
    spark, small_dir, outputs, monkeypatch
):
    monkeypatch.setattr(
        frames, "scratch_folder", run_with_executor_loss(spark, frames.scratch_folder)
    )
    assert bag(corpus_pipeline.run(spark, small_dir)) == bag(outputs[-1])


def test_failed_run_resumes_from_last_checkpoint(
    spark, tiny_dir, tmp_path, monkeypatch
):
    def make_filter_stage(condition):
        return lambda spark, docs, data_dir: docs.where(condition)

    failing_stage = make_filter_stage("raise_error('crash') IS NULL")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("long", make_filter_stage("n_chars > 500")), ("english", failing_stage)],
    )
    with pytest.raises(Exception, match="crash"):
        corpus_pipeline.run_with_checkpoints(spark, tiny_dir, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("long", failing_stage), ("english", make_filter_stage("lang = 'en'"))],
    )
    expected = bag(
        read_documents(spark, tiny_dir).where("n_chars > 500 AND lang = 'en'")
    )
    assert (
        expected
        and bag(corpus_pipeline.run_with_checkpoints(spark, tiny_dir, str(tmp_path)))
        == expected
    )


@pytest.mark.parametrize("corpus", ["odd_docs", "no_docs"])
def test_all_stages_handle_edge_case_rows_and_empty_input(
    spark, odd_labels, tmp_path, request, corpus
):
    docs_df = request.getfixturevalue(corpus)
    odd_labels.write.parquet(f"{tmp_path}/labels.parquet")
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        output_df = stage(spark, docs_df, str(tmp_path))
        assert output_df.dtypes == docs_df.dtypes
        assert bag(output_df).keys() <= bag(docs_df).keys()
    assert encode(spark, docs_df, str(tmp_path)).count() == docs_df.count()


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mix,
        queries.quality_verdicts,
        queries.balanced_shards,
        queries.pseudonymised_documents,
    ],
)
def test_native_queries_avoid_python_udfs_and_cross_joins(spark, tiny_dir, query):
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop",
        get_query_plan(query(spark, tiny_dir)),
    )


@pytest.mark.parametrize(
    ("stage", "python_calls"),
    [
        (corpus_pipeline.filter_quality, 0),
        (corpus_pipeline.remove_secrets, 1),
        (corpus_pipeline.mix_sources, 0),
        (corpus_pipeline.encode, 1),
    ],
)
def test_only_deduplication_shuffles_texts(spark, tiny_dir, stage, python_calls):
    plan = get_query_plan(
        stage(spark, spark.read.parquet(f"{tiny_dir}/documents.parquet"), tiny_dir)
    )
    assert not find_operators(plan, "Exchange")
    assert len(find_operators(plan, "ArrowEvalPython")) == python_calls
