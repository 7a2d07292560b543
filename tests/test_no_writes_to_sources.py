"""Jobs that write (loads, ingest, checks, quarantine) never write into the
folder they read the sources from."""

import os
import shutil

import pytest

from starloom.catalog import jobs
from support import data_dir

WRITERS = ["create_warehouse_schema", "build_warehouse", "ingest_sources", "warehouse_primary_key_check",
           "order_detail_quarantine", "dim_training", "employee_department_scd2"]


def _listing(root):
    return sorted(os.path.relpath(os.path.join(d, f), root) for d, _, files in os.walk(root) for f in files)


@pytest.fixture(scope="module")
def sources(tmp_path_factory):
    root = tmp_path_factory.mktemp("sources") / "sf0.001"
    shutil.copytree(data_dir("sf0.001"), root)
    return str(root)


@pytest.mark.parametrize("name", WRITERS)
def test_source_folder_is_untouched(spark, sources, name):
    before = _listing(sources)
    jobs()[name](spark, sources).count()
    assert _listing(sources) == before
