"""Tests for the command-line interface."""

from tallystar import cli
from tests.comparing import assert_rows
from tests.exports import make_shop_export, write_export


def test_sql_command_queries_view_after_refresh(spark, tmp_path, target):
    source = write_export(tmp_path / "export", make_shop_export())
    output = str(tmp_path / "answer")
    cli.main(["refresh", source, target, "--load-time", "2024-04-01"], spark)
    query = (
        "SELECT sum(effort_spent_minutes), (SELECT count(*) FROM load_log) FROM v_hours"
    )
    cli.main(["sql", target, query, "--output", output], spark)
    assert_rows(spark.read.parquet(output), [(179, 3)])


def test_named_queries_are_listed_and_run(spark, tmp_path, capsys):
    cli.main(["queries"])
    assert "hours_report: The whole job" in capsys.readouterr().out
    cli.main(
        ["query", "concat_labels", write_export(tmp_path, make_shop_export())], spark
    )
    assert "auth,ui" in capsys.readouterr().out
