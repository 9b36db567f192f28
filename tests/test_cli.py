import pytest

from feedlens import cli
from feedlens.operators.power import Uplift
from feedlens.queries.catalog import run_query, standard_queries
from feedlens.queries.dataset import BASELINE_WEEK, table_path
from feedlens.sources.database import Database


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.parse_command([job, "--help"])
    assert exc_info.value.code == 0
    assert f"feedlens {job}" in capsys.readouterr().out


def test_parses_options_into_typed_arguments():
    common_args = "--feed logs --output out --period 2024-03-22..2024-03-28"
    expected = {"feed": "logs", "output": "out", "period": BASELINE_WEEK}
    _, arguments = cli.parse_command(
        f"linearized-test {common_args} --pairs 0,3 1,2".split()
    )
    assert arguments == expected | {"pairs": [(0, 3), (1, 2)]}
    _, arguments = cli.parse_command(
        f"power-study {common_args} --uplift-min-views 30 --uplift-gains 1,2,3".split()
    )
    assert arguments == expected | {"uplift": Uplift(min_views=30, gains=(1, 2, 3))}


@pytest.mark.parametrize(
    ("mistake", "complaint"),
    [
        ("--groups 1", "expected 2 numbers"),
        ("--test t", "invalid choice"),
        ("--period 2024-04-04..2024-03-01", "before its start"),
    ],
)
def test_rejects_invalid_options_at_parse_time(mistake, complaint, capsys):
    with pytest.raises(SystemExit):
        cli.parse_command(
            f"aa-test --feed logs --output out --period 2024-03-22 --groups 2,3 {mistake}".split()
        )
    assert complaint in capsys.readouterr().err


def test_reads_options_from_file(tmp_path):
    # These are dummy credentials.
    (tmp_path / "db").write_text(
        "--database-url=jdbc:x\n--database-schema=s\n--database-properties=user=u,password=p="
    )
    _, arguments = cli.parse_command(
        ["publish-group-activity", "--feed", "logs", f"@{tmp_path}/db"]
    )
    assert arguments["database"] == Database(
        "jdbc:x", "s", {"user": "u", "password": "p="}
    )
    assert "password" not in repr(arguments["database"])


def test_runs_batch_query_and_streaming_commands(
    spark, awkward_tables, tmp_path, capsys
):
    feed_path = table_path(awkward_tables, "feed_actions")
    cli.main(
        [
            "feed-report",
            "--run-date",
            "2024-05-20",
            "--feed",
            feed_path,
            "--outbox",
            f"{tmp_path}/outbox",
        ]
    )
    assert "Feed report for 19 May 2024" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "--name",
            "product_overlap",
            "--tables",
            awkward_tables,
            "--output",
            str(tmp_path),
        ]
    )
    cli.main(
        [
            "stream-daily-kpis",
            "--feed",
            feed_path,
            "--target",
            f"{tmp_path}/days",
            "--state",
            f"{tmp_path}/state",
        ]
    )
    for table in ("product_overlap", "days"):
        assert spark.read.parquet(f"{tmp_path}/{table}").count() >= 80


def test_queries_are_documented_and_unknown_names_are_rejected(spark):
    assert all(query.__doc__ for query in standard_queries().values())
    with pytest.raises(ValueError, match="choose from aa_pvalue_density"):
        run_query(spark, "nothing", "anywhere")
