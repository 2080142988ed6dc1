import os
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

import tallyhouse
from tallyhouse.llm.__main__ import main
from tests.llm.support import write_corpus


def test_accepts_job_specific_options(spark, tmp_path):
    corpus = write_corpus(
        tmp_path, documents=pa.table({"doc_id": [1, 2], "text": ["a", "b"]})
    )
    main(["shard_placements", corpus, "--target", str(tmp_path / "shards")])
    assert sorted(pq.read_table(tmp_path / "shards")["text"].to_pylist()) == ["a", "b"]


def test_runs_without_package_installed_on_executors(tmp_path):
    # Synthetic chat turns.
    openings = [{"role": "user", "line": 0}, {"role": "assistant", "line": 1}]
    transcripts = {
        "transcript": ["Q: a?\nA: b.", "Q: c?\nA: d."],
        "openings": [openings, None],
    }
    corpus = write_corpus(tmp_path, transcripts=pa.table(transcripts))
    driver_setup = (
        f"import sys; sys.path.append({str(Path(tallyhouse.__file__).parents[1])!r})"
    )
    script = f"{driver_setup}; from tallyhouse.llm.__main__ import main; main()"
    arguments = ["formatted_chats", corpus, "--output", "chats", "--master", "local[1]"]
    environment = os.environ | {"PYTHONPATH": ""}
    subprocess.check_call(
        [sys.executable, "-c", script, *arguments], cwd=tmp_path, env=environment
    )
    assert pq.read_table(tmp_path / "chats")["chat"][1].as_py() == (
        "<|im_start|>user\nc?<|im_end|>\n<|im_start|>assistant\nd.<|im_end|>\n"
    )
