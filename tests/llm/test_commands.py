import pytest

from emberline import cli
from emberline.sources.constants import create_dataframe
from tests.llm.support import serialize_token_ids, reference_token_ids
from tests.support import assert_rows

LICENCE_NOTICE = "Released under the MIT License."


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    input_path = str(tmp_path / "in")
    output_path = str(tmp_path / "out")
    create_dataframe(
        [(1, "a/b", LICENCE_NOTICE)], "doc_id long, path string, text string"
    ).write.parquet(input_path)

    def run_command(name, *options):
        cli.main([name, input_path, *options, "--save", output_path], subjects=["llm"])
        return spark.read.parquet(output_path)

    return run_command


def test_training_sequences_command_uses_specified_tokenizer(run):
    token_ids = [*reference_token_ids("piece_bpe_32k.model", LICENCE_NOTICE), 9]
    sequences_df = run(
        "llm.training_sequences", "--tokenizer", "piece_bpe_32k.model", "--end-id", "9"
    )
    assert_rows(
        sequences_df, [(0, serialize_token_ids(token_ids), [1], [len(token_ids)])]
    )


def test_licences_command_writes_output(run):
    assert_rows(run("llm.licences"), [(1, "a/b", "MIT", 1.0, "notice", "a/b")])
