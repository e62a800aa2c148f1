"""Test that the example in the ``topicmill.llm`` README runs as written."""

import re
from pathlib import Path

import topicmill.llm
from topicmill.llm.queries import read_table


def test_readme_example_runs(spark, given_folder, tmp_path, capsys):
    namespace = {name: str(tmp_path / name) for name in ("good_path", "shard_path")}
    namespace["spark"], namespace["documents"] = spark, read_table(
        spark, given_folder, "documents"
    )
    labels = read_table(spark, given_folder, "labels")
    namespace["labels"] = labels.withColumnRenamed("quality", "label")
    readme = (
        Path(topicmill.llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    )
    exec(re.search("```python\n(.*?)```", readme, re.DOTALL)[1], namespace)
    assert "min_lang" in capsys.readouterr().out
    assert len(list((tmp_path / "shard_path").glob("shard=*"))) == 8
