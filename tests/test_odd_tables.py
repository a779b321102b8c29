"""The jobs on the small copy of the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_same_rows
from tests.test_oracles import CASES


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


ODD = [c for c in CASES if c[0] not in {"missing_test_windows", "placeholder_events",
                                         "events_with_placeholders", "counts_below"}]


@pytest.mark.parametrize("name,job,sql", ODD, ids=[c[0] for c in ODD])
def test_matches_result_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)
