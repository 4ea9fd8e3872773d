import json

import pytest

from retailflow import cli
from retailflow.queries.index import all_queries
from retailflow.queries.kpis_sql import SALES_WITHOUT_RATE
from tests.support import assert_matches_sql


def test_run_status_and_stream_commands_use_settings_file(deployment, capsys):
    config = {
        key: value
        for key, value in vars(deployment.settings).items()
        if type(value) is str
    }
    deployment.write("settings.json", json.dumps(config))
    deployment.land("tokyo", "a.csv", "1,2024-01-05,Bag,Bags,1000,2")
    for command in (["run"], ["status"], ["stream", "load-monitor"]):
        cli.main([*command, "--settings", str(deployment.folder / "settings.json")])

    assert "|tokyo|1|1|1|12.00|0|" in capsys.readouterr().out.replace(" ", "")
    assert deployment.start().live_load_quality.read().count() == 1


def test_query_result_is_written_as_parquet(spark, small_export, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(["query", "unmatched_rates", small_export, "--output", output_path])
    assert_matches_sql(
        spark.read.parquet(output_path), SALES_WITHOUT_RATE, small_export
    )


def test_all_queries_are_listed(capsys):
    cli.main(["queries"])
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == list(all_queries())


def test_job_requires_settings_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run"])
    assert "--settings" in capsys.readouterr().err
