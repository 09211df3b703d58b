"""End-to-end tests for pipeline output and failure recovery."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import make_line, write_bronze_export
from tillhouse.cli import main
from tillhouse.plans import gold
from tillhouse.sources.tables import Table


def test_strict_run_reports_invalid_ship_date_and_preserves_files(spark, lake):
    write_bronze_export(
        lake, [make_line(ship_date=None), make_line(ship_date="pending", sales="0")]
    )
    main(["run", lake.base, "--strict-ship-date"])
    write_bronze_export(lake, [make_line(), make_line(ship_date="pending")])
    files_before = {path for path in Path(lake.base).rglob("*") if path.is_file()}
    with pytest.raises(SystemExit, match="Unreadable ship date: pending$"):
        main(["run", lake.base, "--strict-ship-date"])
    assert {
        path for path in Path(lake.base).rglob("*") if path.is_file()
    } == files_before


def test_run_without_exports_writes_nothing(lake):
    with pytest.raises(SystemExit, match="does not exist"):
        main(["run", lake.base])
    assert not Path(lake.base).exists()
