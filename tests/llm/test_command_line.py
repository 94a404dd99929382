from __future__ import annotations

from stockval.cli import main
from stockval.llm.jobs import JOBS


def test_cli_passes_options_to_job(spark, tiny_dir, tmp_path):
    main(
        ["token_counts", tiny_dir, "--limit", "100", "--output", f"{tmp_path}/out"],
        spark,
        JOBS,
    )
    counts = spark.read.parquet(f"{tmp_path}/out").collect()
    assert counts and all(row.over_limit == (row.n_tokens > 100) for row in counts)
