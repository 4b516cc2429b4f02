"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from rackledger.catalog import get_all_queries
from rackledger.cli import main
from rackledger.sources.csv import read_csv
from tests.support import to_sorted_tuples
from tests.tables import billing_row, event_row


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0

    described_queries = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if len(line.split()) > 1
    ]
    assert described_queries == list(get_all_queries())


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )

    assert [name for name in get_all_queries() if f"| `{name}` |" not in docs] == []


def test_run_passes_parameters_and_saves_the_result(spark, folder_of, tmp_path):
    data_dir = folder_of(
        business_events=[event_row(event_description="A.b, a.B and axb")]
    )
    output_path = str(tmp_path / "hits.csv")

    assert (
        main(
            [
                "run",
                "event_search",
                data_dir,
                "--set",
                'terms=["a.b"]',
                "--save",
                output_path,
            ]
        )
        == 0
    )
    assert to_sorted_tuples(read_csv(spark, output_path), "term", "occurrences") == [
        ("a.b", "2")
    ]


@pytest.mark.parametrize(
    ("view", "options", "team"),
    [("ledger", [], "TEAM-X"), ("cloud_billing", ["--raw"], "team_x")],
)
def test_sql_queries_cleaned_or_raw_views(
    spark, folder_of, capsys, view, options, team
):
    data_dir = folder_of(cloud_billing=[billing_row(team_id="team_x")])

    assert main(["sql", f"SELECT team_id FROM {view}", data_dir, *options]) == 0
    assert team in capsys.readouterr().out


@pytest.mark.parametrize("arguments", [["run", "no_such_query", "."]])
def test_unknown_queries_and_parameters_are_usage_errors(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
