"""The job started from a catalog document, a filled-in sheet or an earlier run, and with outside services."""

from __future__ import annotations

import json
from dataclasses import fields
from pathlib import Path

import pytest
from partsmith.plans import jobs
from partsmith.plans.pipeline import PartsPipeline
from partsmith.session import checkpoint_dir
from tests.golden import golden_inputs

ITEMS = {"0007": 0, "0001": 2, "12345": 1, "0021": 2, "0112": 3}


def test_tables_are_written_once(spark, tmp_path):
    """The whole job: few tables that several steps share, and each stage and document once."""
    shared = Path(checkpoint_dir(spark).removeprefix("file:")) / "partsmith" / "shared"
    before = set(shared.glob("*"))
    result = jobs.catalog_to_parts(PartsPipeline(golden_inputs(spark)), str(tmp_path))
    assert len(set(shared.glob("*")) - before) <= 6
    assert {path.parent.name for path in tmp_path.glob("stages/*/*")} == {name for name in result.paths if name not in ("units", "parts_xml")}
