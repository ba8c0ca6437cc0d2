import os
import subprocess
import sys
from pathlib import Path

import pytest

# Run from another folder, so that only the driver finds the library.
SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
import corpus_pipeline
from shelfline.llm import queries
from shelfline.session import build_session

spark = build_session("local[4]", **{"spark.sql.shuffle.partitions": "4"})
table = spark.read.parquet(f"{sys.argv[2]}/conversations.parquet")
assert queries.format_conversations(table).count() > 0
jobs = [getattr(queries, name) for name in sys.argv[3:]]
for job in [*jobs, corpus_pipeline.run]:
    assert job(spark, sys.argv[2]).count() > 0, job
"""
JOBS = [
    "predict_language", "judge_quality", "pack_documents", "predict_toxicity", "encode_and_decode", "drop_repeated_words",
    "drop_repeated_bytes", "link_near_embeddings", "link_near_documents", "store_token_ids", "find_hard_negatives",
    "fill_document_middles",
]


def test_workers_need_no_copy_of_the_library(data_root, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    root = str(Path(__file__).resolve().parents[2])
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    command = [sys.executable, "-c", SCRIPT, root, str(data_root / "sf0.001"), *JOBS]
    done = subprocess.run(command, cwd=tmp_path, env=env, capture_output=True, text=True, check=False)
    assert done.returncode == 0, done.stderr[-3000:]
