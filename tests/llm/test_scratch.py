from pathlib import Path
from urllib.parse import urlparse

import pytest

from tickerloom.llm.scratch import run_stages, save


def get_input_folder(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_run_stages_deletes_only_its_own_intermediate_tables(spark):
    input_df = save(spark.range(3), "given")
    folders = []

    def double_ids(df):
        intermediate_df = save(df.selectExpr("2 * id as id"), "halfway")
        folders.extend([get_input_folder(df), get_input_folder(intermediate_df)])
        return intermediate_df

    result_df = run_stages(input_df, [("first", double_ids), ("second", double_ids)])
    assert [folder.exists() for folder in folders] == [True, False, False, False]
    run_stages(result_df, [("third", double_ids)])
    assert sorted(row.id for row in result_df.collect()) == [0, 4, 8]


def test_failed_stage_preserves_its_input(spark):
    stage_inputs = []

    def failing_stage(df):
        stage_inputs.append(df)
        raise RuntimeError("failed on purpose")

    with pytest.raises(RuntimeError, match="on purpose"):
        run_stages(
            spark.range(3), [("first", lambda df: df), ("second", failing_stage)]
        )
    assert stage_inputs[0].count() == 3
