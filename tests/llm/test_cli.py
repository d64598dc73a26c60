"""Test the command-line interface for the corpus jobs."""

from __future__ import annotations

import pytest

from mortise.llm.__main__ import main


def test_help_describes_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert (
        "near_duplicates             Each document's SimHash" in capsys.readouterr().out
    )


def test_job_saves_one_row_per_document(spark, sample_data, tmp_path):
    data_dir = sample_data / "sf0.001"
    output_path = str(tmp_path / "out")
    main(["benchmark_leaks", "--data", str(data_dir), "--save", output_path])
    documents_df = spark.read.parquet(str(data_dir / "documents.parquet"))
    assert spark.read.parquet(output_path).count() == documents_df.count()
