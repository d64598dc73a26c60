"""Tests for the command-line interface."""

from __future__ import annotations

from collections import Counter

import pytest

from mortise.cli import discover_jobs, main
from mortise.sinks.stored import StoredTable
from tests.support import to_multiset, table


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(len(line.split()) > 3 for line in lines)


def test_run_prints_result_and_writes_tables_to_output_dir(
    spark, sample_data, tmp_path, capsys
):
    data_dir = str(sample_data / "sf0.001")
    main(
        [
            "run",
            "split_by_match",
            "--data",
            data_dir,
            "--output",
            str(tmp_path),
            "--rows",
            "3",
        ]
    )
    assert "only showing top 3 rows" in capsys.readouterr().out
    assert (tmp_path / "parcels" / "000001-whole" / "has_van=false").is_dir()


def test_run_rejects_output_dir_unused_by_job(spark, tmp_path):
    with pytest.raises(SystemExit, match="--save"):
        main(["run", "join_inner", "--data", str(tmp_path), "--output", str(tmp_path)])


def test_join_saves_result_for_arbitrary_tables(spark, tmp_path):
    left_path, right_path, output_path = (
        str(tmp_path / name) for name in ("a", "b", "out")
    )
    table(spark, [(1, "x"), (2, "x")], "id INT, tag STRING").write.parquet(left_path)
    table(spark, [(2, "x"), (2, "y")], "ref INT, tag STRING").write.parquet(right_path)
    main(
        [
            "join",
            left_path,
            right_path,
            "--on",
            "id=ref",
            "tag",
            "--how",
            "left_outer",
            "--save",
            output_path,
        ]
    )
    assert to_multiset(spark.read.parquet(output_path)) == Counter(
        [(1, "x", None, None), (2, "x", 2, "x")]
    )


def test_sql_saves_last_statement_result_and_is_idempotent(spark, folder, tmp_path):
    input_path = (folder / "numbers").path
    script_path = tmp_path / "odd.sql"
    output_dir = folder / "out"
    spark.range(4).write.parquet(input_path)
    script_path.write_text(
        "CREATE OR REPLACE TEMP VIEW o AS SELECT * FROM n WHERE id % 2 = 1; FROM o"
    )
    for _ in range(2):
        main(
            [
                "sql",
                "--file",
                str(script_path),
                "--table",
                "n",
                input_path,
                "--output",
                output_dir.path,
            ]
        )
    assert to_multiset(StoredTable(output_dir).read()) == Counter([(1,), (3,)])
