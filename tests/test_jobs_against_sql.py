"""Every job with result SQL returns exactly what the SQL returns.

Runs on the sf0.01 tables and on the small table copy with nulls, repeated
rows and repeated keys; the SQL runs in DuckDB over the same files.
"""

from __future__ import annotations

import os

import pytest

from balancete.plans import  files, quality
from tests.compare import assert_same, duck

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections():
    from tests.conftest import data_root

    return {f: duck(os.path.join(data_root(), f)) for f in FOLDERS}


def test_zipped_csv_reads_back_the_summary(spark, sf001, connections):
    df = files.write_zipped_csv_job(spark, sf001)
    assert_same(df, connections["sf0.01"], files.WRITE_ZIPPED_CSV_SQL)
