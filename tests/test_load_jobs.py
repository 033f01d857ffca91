"""The jobs that load a feed. Each is held against its brute-force version, and then asked for what else it wrote."""

import random

import pytest

from quayside import FolderDrop, StoredTable
from quayside.feeds import RIDES
from quayside.operators.loading.delivery import Delivery
from quayside.operators.loading.quarantine import RecordClassifier
from tests.support import plain_loads
from tests.support.building import delimited
from tests.support.compare import assert_rows_equal
from tests.support.plain_site import site_of


@pytest.fixture
def check(spark, awkward_dir, out):
    """Run a job on the awkward installation, and compare its result with the brute-force one."""

    def run(job, **settings):
        expected = list(getattr(plain_loads, job.__name__)(site_of(awkward_dir)))
        assert_rows_equal(job(spark, awkward_dir, out.path, **settings), expected)
        return expected

    return run


def read_output_table(out, name):
    return StoredTable(out / name).read()


def report(out):
    return {
        row.file_path.rpartition("/")[2]: row
        for row in read_output_table(out, "load_report").collect()
    }


def test_feeds_load_from_real_folders_too(spark, tmp_path):
    (tmp_path / "rides").mkdir()
    (tmp_path / "rides" / "good.csv").write_text(delimited(RIDES, "1", ['"2\n"']))
    (tmp_path / "rides" / "open.csv").write_text(delimited(RIDES, "3", ['"'], "4"))
    drop = FolderDrop.under(spark, tmp_path)
    assert_rows_equal(
        Delivery(drop, RIDES).rows().select("ride_id"), [("1",), ("2\n",)]
    )
    quarantine = (
        RecordClassifier(drop).quarantine().select("line_no", "reason", "bytes_line_no")
    )
    assert_rows_equal(quarantine, [(3, "unclosed", 3), (3, "unclosed", 4)])
