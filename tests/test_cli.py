import pytest

from stockflow.cli import build_parser, discover_jobs, main
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_every_job_with_its_summary():
    help_text = "".join(build_parser().format_help().split())
    for name, job in discover_jobs().items():
        assert name + "".join(job.__doc__.splitlines()[0].split()) in help_text


def test_policy_settings_are_exposed_as_cli_options(spark, sample, tmp_path):
    output_path = str(tmp_path / "policy")
    assert (
        main(["reorder_policy", sample, "--safety-factor", "0", "--save", output_path])
        == 0
    )
    assert set(
        collect_sorted_rows(spark.read.parquet(output_path), "safety_stock")
    ) == {(0,)}


def test_sql_file_can_query_dimension_and_fact_tables(awkward, tmp_path, capsys):
    sql_file = tmp_path / "mine.sql"
    sql_file.write_text(
        """-- größte Menge
        SELECT max(d.demand_units) AS `größte`
        FROM dim_sku JOIN fact_daily_demand d USING (sku_id) JOIN fact_inventory USING (sku_id);
        """,
        encoding="utf-8",
    )
    assert main(["run_sql_file", awkward, "--sql-file", str(sql_file)]) == 0
    stdout = capsys.readouterr().out
    assert "größte" in stdout and "1000000" in stdout


@pytest.mark.parametrize(
    ("job", "options", "message"),
    [
        ("run_sql_file", [], "no SQL file given"),
        ("run_sql_file", ["--sql-file", "nowhere.sql"], "no SQL file at nowhere.sql"),
        (
            "densify_demand",
            ["--start", "2026-04-02", "--end", "2026-04-01"],
            "before it starts",
        ),
        ("build_ledger", ["--policy-window", "0"], "at least one day"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    sample, capsys, job, options, message
):
    assert main([job, sample, *options]) == 1
    assert message in capsys.readouterr().err
