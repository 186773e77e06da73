"""Tests for report exports, the full pipeline and the CLI."""

import pytest

from subtide.__main__ import build_parser, find_jobs
from tests.helpers import (
    collect_tuples,
)


def test_cli_requires_output_dir_for_export_job(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["export_reports", "tables"])
    assert "--output" in capsys.readouterr().err


def test_cli_help_describes_every_job():
    help_text = "".join(build_parser().format_help().split())
    for name, job in find_jobs().items():
        assert name + "".join(job.__doc__.splitlines()[0].split()) in help_text
