import logging

import numpy as np
import pytest

from emberline.streaming.brokers import FolderBroker
from emberline.streaming.running import await_all
from emberline.tweets import jobs, queries, serving, sql
from emberline.tweets.cleaning import (
    MINIMAL_STOP_WORDS,
    SENTIMENTS,
    SHORT_STOP_WORDS,
    CleaningRules,
    preprocess_tweets,
)
from emberline.tweets.training import SentimentModel
from tests.forum_by_hand import parse_json_object
from tests.odd_rows import LARGE_INT, make_message
from tests.support import (
    assert_rows,
    read_report,
    sql_to_pandas,
    read_table_rows,
    write_table,
)


@pytest.fixture(scope="module")
def examples(data_dir):
    return sql_to_pandas(
        f"FROM ({sql.PREPROCESS}) WHERE sentiment IN {SENTIMENTS}", data_dir
    )


@pytest.fixture(scope="module")
def small_model(spark, tmp_path_factory):
    """Train a model on synthetic tweets with custom stop words, retrain to overwrite it, and return its path."""
    base_dir = tmp_path_factory.mktemp("model")
    (base_dir / "in.csv").write_text(
        "text,sentiment\n" + "lovely day,positive\nawful day,negative\n,neutral\n" * 10
    )
    for _ in range(2):
        predictions_df = jobs.train_from_export(
            spark,
            str(base_dir / "in.csv"),
            str(base_dir),
            overwrite=True,
            stop_words=["day"],
        )
    assert predictions_df.count() == 2 * 20
    return str(base_dir / "models" / "logistic")


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (CleaningRules(), "caf good"),
        (CleaningRules(("good", "it's")), "the caf not about"),
        (CleaningRules(tuple(SHORT_STOP_WORDS)), "caf good about"),
        (
            CleaningRules(tuple(MINIMAL_STOP_WORDS), drop_www_links=False),
            "caf good about wwwx",
        ),
        (CleaningRules((), min_length=1), "the caf is not good about"),
    ],
)
def test_cleaning_rules(spark, rules, expected):
    tweets_df = spark.createDataFrame(
        [("@al The CAFÉ is not good #yum 42 about www.x",), (None,)], "text string"
    )
    assert_rows(preprocess_tweets(tweets_df, rules).select("text_clean"), [(expected,)])


def test_preprocessing_preserves_input_columns_and_logs_row_count(
    spark, tmp_path, caplog
):
    (tmp_path / "in.csv").write_text('id,text\n1,"Good,\n""day"""\n2,the\n')
    with caplog.at_level(logging.INFO, "emberline"):
        output_df = jobs.preprocess_export(
            spark, str(tmp_path / "in.csv"), str(tmp_path / "out.parquet")
        )
    assert_rows(output_df, [("1", 'Good,\n"day"', "good day")])
    assert "Wrote 1 tweets" in caplog.text


def test_feature_hashing_classifiers_generalise_and_match_after_reload(
    spark, data_dir, examples, tmp_path
):
    predictions_pdf = queries.train_classifiers(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    accuracy_by_model = {
        row["model_name"]: row["accuracy"]
        for row in read_report(tmp_path, "held_out_scores")
    }
    assert predictions_pdf.groupby("tweet_id").held_out.nunique().max() == 1 and set(
        accuracy_by_model
    ) == {"naive_bayes", "logistic"}
    for model_name, group_pdf in predictions_pdf.groupby("model_name"):
        assert accuracy_by_model[model_name] == pytest.approx(
            group_pdf[group_pdf.held_out].eval("predicted == sentiment").mean()
        )
        assert accuracy_by_model[model_name] >= 0.55
        model = SentimentModel.load(spark, str(tmp_path / "models" / model_name))
        rescored_df = model.classifier.predict(spark.createDataFrame(examples))
        assert_rows(
            rescored_df.select("tweet_id", "predicted"),
            group_pdf[["tweet_id", "predicted"]].values,
        )


def test_model_report_metrics_are_consistent(spark, data_dir, examples, tmp_path):
    report_pdf = queries.model_report(spark, data_dir, str(tmp_path)).toPandas()
    assert len(report_pdf) == 6 and set(report_pdf[report_pdf.is_best].accuracy) == {
        report_pdf.accuracy.max()
    }
    for _, metrics_pdf in report_pdf.groupby("model_name"):
        metrics_pdf = metrics_pdf.set_index("sentiment").loc[list(SENTIMENTS)]
        confusion_matrix = metrics_pdf[
            [f"as_{label}" for label in SENTIMENTS]
        ].to_numpy()
        assert (
            metrics_pdf.support.to_dict()
            == (examples.sentiment.value_counts() / 5).round().to_dict()
        )
        np.testing.assert_allclose(
            metrics_pdf.class_recall,
            confusion_matrix.diagonal() / confusion_matrix.sum(axis=1),
        )
        np.testing.assert_allclose(
            metrics_pdf.class_precision,
            confusion_matrix.diagonal() / confusion_matrix.sum(axis=0),
        )
        np.testing.assert_allclose(
            metrics_pdf.accuracy, confusion_matrix.trace() / confusion_matrix.sum()
        )
        np.testing.assert_allclose(
            metrics_pdf.weighted_f1,
            np.average(metrics_pdf.class_f1, weights=metrics_pdf.support),
        )
        assert metrics_pdf.accuracy.min() >= 0.65
    vocabulary_pdf = spark.read.parquet(
        str(tmp_path / "models" / "vocabulary")
    ).toPandas()
    train_count = len(examples) - report_pdf.support.sum() / 2
    np.testing.assert_allclose(
        vocabulary_pdf.idf, 1 + np.log((1 + train_count) / (1 + vocabulary_pdf.texts))
    )


def test_streamed_tweets_are_scored(spark, data_dir):
    scored_df = queries.stream_scoring(spark, data_dir)
    messages = [
        (row, parse_json_object(row["payload"]) or {})
        for row in read_table_rows(data_dir, "broker_messages")
        if row["topic"] == "tweets"
    ]
    expected = [
        (
            row["partition_no"],
            row["offset_no"],
            tweet.get("id"),
            tweet.get("sentiment_label"),
        )
        for row, tweet in messages
    ]
    assert_rows(scored_df.select(scored_df.columns[:4]), expected)
    scored_pdf = scored_df.toPandas()
    probabilities_pdf = scored_pdf[[f"p_{label}" for label in SENTIMENTS]]
    np.testing.assert_allclose(probabilities_pdf.sum(axis=1), 1)
    assert (
        probabilities_pdf.idxmax(axis=1) == "p_" + scored_pdf.predicted_sentiment
    ).all()
    assert (
        scored_pdf[scored_pdf.sentiment_label.isin(SENTIMENTS)]
        .eval("predicted_sentiment == sentiment_label")
        .mean()
        >= 0.6
    )


def test_scoring_uses_saved_cleaning_rules_and_resumes_from_checkpoint(
    spark, small_model, tmp_path
):
    batches = [
        [{"id": LARGE_INT, "text": "The LOVELY day @x"}, b"\xff"],
        [{"id": "2", "text": "awful"}],
    ]
    for batch_id, payloads in enumerate(batches):
        messages = [
            make_message("tweets", offset, payload, partition=batch_id)
            for offset, payload in enumerate(payloads)
        ]
        write_table(
            tmp_path / "in" / f"{batch_id}.parquet", "broker_messages", messages
        )
        broker = FolderBroker(str(tmp_path / "in"))
        output_path = str(tmp_path / "out")
        checkpoint_path = str(tmp_path / "checkpoint")
        await_all(
            [
                serving.start_scoring(
                    spark,
                    broker,
                    small_model,
                    output_path,
                    checkpoint_path,
                    interval=None,
                )
            ]
        )
    scored_df = spark.read.parquet(output_path)
    assert_rows(
        scored_df.select("tweet_id", "text_clean"),
        [(LARGE_INT, "the lovely"), (None, ""), (None, "awful")],
    )
    assert_rows(
        scored_df.where("text_clean != ''").select("predicted_sentiment"),
        [("positive",), ("negative",)],
    )


def test_stream_scoring_resumes_with_saved_model_and_matches_batch_scoring(
    spark, tmp_path
):
    examples = [
        ("lovely day", "positive"),
        ("awful day", "negative"),
        ("plain day", "neutral"),
    ] * 3 + [(None, None)]
    write_table(
        tmp_path / "tweets.parquet",
        "tweets",
        [(i, *row) for i, row in enumerate(examples)],
    )
    messages = [
        make_message("tweets", i, {"id": i, "text": text})
        for i, (text, _) in enumerate(examples)
    ]
    for batch_id in range(2):
        write_table(
            tmp_path / "broker_messages.parquet" / f"{batch_id}.parquet",
            "broker_messages",
            messages[batch_id::2],
        )
        stream_scored_df = queries.stream_scoring(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    batch_scored_df = queries.batch_scoring(spark, str(tmp_path), str(tmp_path / "out"))
    assert batch_scored_df.dropna().count() == len(examples)
    assert_rows(
        stream_scored_df.select(batch_scored_df.columns), batch_scored_df.collect()
    )


def test_score_table_accepts_unlabelled_csv(spark, small_model, tmp_path):
    source_path = tmp_path / "in.csv"
    output_path = str(tmp_path / "out")
    source_path.write_text('text,key\n"LOVELY,\nday",a\nawful,b\n')
    with pytest.raises(FileNotFoundError, match="no saved sentiment model"):
        jobs.score_table(spark, str(source_path), str(tmp_path / "absent"), output_path)
    scored_df = jobs.score_table(spark, str(source_path), small_model, output_path)
    assert_rows(
        scored_df.select("key", "predicted_sentiment"),
        [("a", "positive"), ("b", "negative")],
    )
