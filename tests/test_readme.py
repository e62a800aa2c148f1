"""Tests that the README examples run as written."""

import re
from pathlib import Path

from topicmill.queries.tables import Tables


def test_readme_python_examples_run(spark, made_up_folder, tmp_path, capsys):
    tables = Tables(spark, made_up_folder)
    paths = {
        name: str(tmp_path / name)
        for name in ("output_path", "inbox_path", "labels_path")
    }
    tables["posts"].write.parquet(paths["inbox_path"])
    namespace = {"spark": spark, "documents": tables["documents"], **paths}

    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for example in re.findall("```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)

    stdout = capsys.readouterr().out
    assert "is_elbow" in stdout and "lift" in stdout
    assert (
        namespace["posts"].read_labels(spark, paths["labels_path"]).count()
        == tables.texts().count()
    )
