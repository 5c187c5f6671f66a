"""The command-line entry point runs a whole refresh and rejects malformed sources."""

from __future__ import annotations

import os
import tempfile

import pytest

from reelhouse import cli
from reelhouse.plans.warehouse import Warehouse


def test_refresh_from_the_command_line(spark, data_dir):
    location = os.path.join(data_dir, "sf0.001")
    root = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "wh")
    tables = [f"--table={n}={location}/{n}.parquet" for n in
              ("movie_metadata", "credits", "keywords", "ratings", "links", "ratings_small", "links_small")]
    assert cli.main(["refresh", "--root", root, "--name", "cli", *tables]) == 0
    assert Warehouse(spark, root).load_log().count() == 28
    assert spark.table("cli_fact_movie").count() > 0


def test_sources_must_be_name_equals_path():
    with pytest.raises(SystemExit):
        cli._pairs(["ratings"])
    assert cli._pairs(["a=/x=y"]) == {"a": "/x=y"}
