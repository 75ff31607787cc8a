"""Test that README commands and the example pipeline stay in sync with the code."""

import re
import shlex
import tomllib
from pathlib import Path

from hooplake.cli.parser import build_parser
from hooplake.plans.pipeline import Pipeline
from hooplake.sources.history import read_table
from hooplake.sources.records import land_records, landed_dates

ROOT = Path(__file__).parent.parent


def test_readme_commands_parse():
    commands = re.findall(
        r"^hooplake (.* --.*)$", (ROOT / "README.md").read_text(), re.M
    )
    assert commands
    for command in commands:
        build_parser().parse_args(shlex.split(command))


def test_example_pipeline_runs(spark, folders, warehouse):
    pipeline = Pipeline.from_settings(
        tomllib.loads((ROOT / "examples/pipeline.toml").read_text())
    )
    records_df = read_table(spark, folders["small"], "landing_records")
    reports = pipeline.run(
        landed_dates(records_df)[0], land_records(records_df), warehouse
    )
    assert [report.table for report in reports if report.counts.inserted_rows] == [
        f"prod.{entity.name}" for entity in pipeline.entities
    ]
