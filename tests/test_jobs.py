import pytest

from grainlens.__main__ import JOBS, main
from grainlens.plans import ingest, lookups


@pytest.mark.parametrize("job, query", [
    ("clean-market", ingest.clean_market_job),
    ("trading-days", ingest.fill_trading_days),
    ("production-sheet", ingest.clean_production_workbook),
    ("production-workbooks", ingest.load_production_workbooks),
])
def test_job_writes_the_rows_of_its_query(spark, data_dir, tmp_path, job, query):
    folder, output = str(data_dir / "sf0.001"), str(tmp_path / "table")
    main([job, folder, output])
    main([job, folder, output])  # a second run replaces the table
    expected, found = query(spark, folder), spark.read.parquet(output)
    assert found.columns == expected.columns and found.count() == expected.count() > 0
    assert found.exceptAll(expected).isEmpty()


def test_weather_job_reports_its_rows(spark, data_dir, tmp_path, capsys):
    main(["clean-weather", str(data_dir / "sf0.001"), str(tmp_path / "weather")])
    assert capsys.readouterr().out == f"clean-weather: {spark.read.parquet(str(tmp_path / 'weather')).count()}\n"


@pytest.mark.parametrize("job, query", [("arrival-alerts", lookups.alert_on_arrival), ("live-snapshot", lookups.live_snapshot)])
def test_streaming_job_resumes(spark, data_dir, tmp_path, capsys, job, query):
    folder, rows = str(data_dir / "sf0.001"), None
    for _ in range(2):  # nothing has landed before the second run
        main([job, f"{folder}/mandi_records.parquet", folder, str(tmp_path / "kept")])
        out = capsys.readouterr().out
        assert rows in (None, out)
        rows = out
    assert rows == f"{job}: {query(spark, folder).count()}\n"


def test_help_lists_every_job(capsys):
    main([])
    out = capsys.readouterr().out
    assert all(job in out for job in JOBS)
