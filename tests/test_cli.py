import pytest

from meterhouse import Warehouse
from meterhouse.cli import main, get_named_queries
from meterhouse.schemas import FACTS
from tests.builders import column


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args])


def test_check_reports_foreign_key_violations_in_adopted_snapshot(
    spark, run, data_dir, tmp_path, capsys
):
    assert run("adopt", tmp_path, f"{data_dir}/sf0.001") == 0
    assert not Warehouse(spark, str(tmp_path)).read(FACTS).isEmpty()
    assert run("check", tmp_path) == 1
    assert "unknown" in capsys.readouterr().err
    assert run("adopt", tmp_path, f"{data_dir}/sf0.01") == 1


def test_list_prints_every_query_with_one_line_description(run, capsys):
    assert run("list") == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_named_queries())
    assert all(line.endswith(".") for line in lines)
