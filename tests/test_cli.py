"""End-to-end CLI tests that chain commands as an operator would."""

import json

import pytest

from broadsheet.catalog import all_queries
from broadsheet.cli import main


def run(command):
    main(command.split())


def test_list_prints_every_query_with_description(capsys):
    run("list")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries())
    assert all(line.endswith(".") for line in lines)


def test_missing_path_argument_exits_with_error(capsys):
    with pytest.raises(SystemExit):
        run("report --archive somewhere")
    assert "--reports" in capsys.readouterr().err


def test_store_upsert_train_and_predict_commands(spark, tiny_dir, tmp_path):
    run(f"store current --data {tiny_dir} --output {tmp_path}/current")
    run(f"upsert --data {tiny_dir} --output {tmp_path}/current")
    assert len(list(tmp_path.glob("current/_versions/version=*"))) == 2
    for command in ("train", "predict"):
        run(
            f"{command} categories --data {tiny_dir} --model {tmp_path}/model --save {tmp_path}/{command}"
        )
    train_output, predict_output = (
        spark.read.parquet(f"{tmp_path}/{command}") for command in ("train", "predict")
    )
    assert (
        predict_output.select(*train_output.columns).exceptAll(train_output).isEmpty()
    )
