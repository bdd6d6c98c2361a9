from pathlib import Path

import pytest

from terrace.cli import entry_points, main
from tests.comparison import row_multiset, rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in entry_points())


def test_docs_list_every_job():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [name for name in entry_points() if f"`{name}`" not in jobs_doc] == []


def test_job_writes_table_to_given_namespace(spark, odd_dir, tmp_path):
    args = [
        "--warehouse",
        str(tmp_path / "lake"),
        "--namespace",
        "shop",
        "--output",
        str(tmp_path / "result"),
    ]
    assert main(["catalog_game_platform_bridge", odd_dir, *args], spark) == 0
    assert rows(spark.table("shop_clean.game_platforms")) == rows(
        spark.read.parquet(str(tmp_path / "result"))
    )


def test_cli_options_are_passed_to_job(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "page")
    assert (
        main(
            [
                "games_ranked_page",
                odd_dir,
                "--offset",
                "1",
                "--limit",
                "2",
                "--output",
                output_path,
            ],
            spark,
        )
        == 0
    )
    assert rows(spark.read.parquet(output_path).select("place")) == row_multiset(
        (2,), (3,)
    )


def test_exit_code_is_nonzero_on_quality_check_or_job_failure(
    spark, odd_dir, empty_dir
):
    assert main(["catalog_quality_tests", empty_dir], spark) == 0
    assert main(["catalog_quality_tests", odd_dir], spark) == 1
    assert main(["od_matrix_long", f"{odd_dir}/absent"], spark) == 1
    assert main(["care_clean_header", odd_dir, "--strict"], spark) == 1
    assert (
        main(["listings_end_to_end", odd_dir, "--settings", "absent.toml"], spark) == 1
    )
