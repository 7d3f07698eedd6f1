"""Tests that the documentation lists every entry point and that its examples run."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from riskloom.catalogue import entry_points

ROOT = Path(__file__).parents[1]


def test_every_report_and_job_is_documented():
    documented = re.findall(
        r"^\| `(\w+)`",
        (ROOT / "docs" / "reports.md").read_text(encoding="utf-8"),
        re.MULTILINE,
    )
    assert sorted(documented) == sorted(entry_points())


@pytest.mark.usefixtures("spark")
def test_readme_python_examples_run(table_sets, tmp_path, capsys):
    examples = "".join(
        re.findall(
            r"```python\n(.*?)```",
            (ROOT / "README.md").read_text(encoding="utf-8"),
            re.DOTALL,
        )
    )
    exec(
        examples.replace('"data', f'"{table_sets["small"]}').replace(
            '"reports"', f'"{tmp_path}"'
        ),
        {},
    )
    stdout = capsys.readouterr().out
    assert all(
        column in stdout
        for column in ("odds_ratio_to_next", "chi_square", "rows_changed", "sales_pct")
    )
