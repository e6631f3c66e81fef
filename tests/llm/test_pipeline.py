import pytest

import corpus_pipeline
from emberline.llm import queries
from emberline.plans.lineage import materialise_as_parquet
from tests.llm.support import assert_rows_preserved, make_edge_case_rows, documents
from tests.support import sql_to_pandas


@pytest.fixture(scope="module")
def assessed(spark, data_dir):
    """Return the documents joined with their labels and the output of each individual operator."""
    docs = sql_to_pandas(
        "FROM documents LEFT JOIN labels USING (doc_id)", data_dir
    ).rename(columns={"toxic": "known"})
    for query in (
        queries.toxicity_grades,
        queries.quality_scores,
        queries.near_duplicates,
    ):
        docs = docs.merge(query(spark, data_dir).toPandas())
    docs["leaks"] = docs.doc_id.isin(
        queries.contamination(spark, data_dir).toPandas().doc_id
    )
    return docs.sort_values("doc_id")


def test_pipeline_packs_documents_that_pass_all_filters(spark, data_dir, assessed):
    deduplicated = assessed.query("not toxic and predicted == 1").drop_duplicates(
        "component_id"
    )
    packed = corpus_pipeline.run(spark, data_dir).toPandas()
    assert set(packed.doc_id) == set(deduplicated.doc_id[~deduplicated.leaks])
    assert len(assessed) / 2 < packed.doc_id.nunique() < len(deduplicated)


def test_each_stage_drops_only_its_target_rows(spark, data_dir, assessed):
    def select_texts(condition):
        return assessed.query(condition).drop_duplicates("component_id").text.tolist()

    clean_texts = select_texts("quality == 1 and known == 0 and not leaks")
    benchmark_text = sql_to_pandas("FROM benchmark", data_dir).text[0]
    retained_rows = [
        (1, clean_texts[0]),
        (None, clean_texts[1]),
        (3, "\n".join(clean_texts[10:60])),
    ]
    dropped_by_stage = {
        "toxicity": [(10, select_texts("known == 1 and toxic")[0])],
        "quality": [
            (11, select_texts("quality == 0 and known == 0")[0]),
            (12, None),
            (13, ""),
        ],
        "near_duplicates": [
            (1, clean_texts[0]),
            (14, clean_texts[0].replace(" ", "  ")),
        ],
        "decontamination": [
            (15, f"{clean_texts[2]} {benchmark_text} {clean_texts[3]}")
        ],
    }
    docs_df = source_df = documents(sum(dropped_by_stage.values(), retained_rows))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialise_as_parquet(stage(spark, docs_df, data_dir))
        del dropped_by_stage[name]
        assert_rows_preserved(
            docs_df, source_df, sum(dropped_by_stage.values(), retained_rows)
        )
    assert {
        row.doc_id for row in corpus_pipeline.pack(spark, docs_df, data_dir).collect()
    } == {1, None, 3}


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_case_rows_and_empty_table(spark, data_dir, stage):
    doc_ids = {
        row.doc_id
        for row in stage(spark, documents(make_edge_case_rows()), data_dir)
        .select("doc_id")
        .collect()
    }
    assert doc_ids and doc_ids <= {doc_id for doc_id, _ in make_edge_case_rows()}
    assert stage(spark, documents([]), data_dir).isEmpty()
