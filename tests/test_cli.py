from __future__ import annotations

import pytest

from stockval.cli import JOBS, build_parser, main


def test_every_job_prints_help(capsys):
    parser = build_parser()
    for job in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job, "--help"])
        assert "data_dir" in capsys.readouterr().out


def test_rejects_invalid_option_before_spark_starts(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["seed_ledger", "anywhere", "--costs", "5:100:tenths"])
    assert "--costs" in capsys.readouterr().err


def test_seed_value_reset_cycle_is_repeatable(spark, tmp_path):
    ledger_dir = str(tmp_path / "ledger")
    for cost in (7, 9):
        output_dir = str(tmp_path / f"costs-{cost}")
        seed_args = f"--unit-count 2 --item-count 3 --start 2023-09-01 --costs {cost}:{cost}:whole"
        main(["seed_ledger", ledger_dir, *seed_args.split()], spark)
        valuation_args = "--unit-id 2 --count-date 2024-01-01 --worklist 3,4 --strict"
        main(
            ["fifo_cost", ledger_dir, *valuation_args.split(), "--output", output_dir],
            spark,
        )
        assert dict(spark.read.parquet(output_dir).collect()) == {3: cost, 4: None}
        main(["reset_ledger", ledger_dir], spark)
