"""Every job with reference SQL returns exactly what the SQL states.

Runs on the smallest extract folder and on the odd-data copy, which holds
NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from shelfcast.plans import analytics, dashboard, demand, ingest, risk, stock
from shelfcast.plans.reference_sql import reference_sql

from tests.compare import assert_same_rows

_MODULES = (ingest, analytics, demand, risk, dashboard, stock)


def job(name: str):
    for module in _MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(reference_sql()))
@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(name)(spark, data_dir), reference_sql()[name], data_dir)
