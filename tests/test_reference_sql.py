"""Every job with reference SQL returns the same rows as that SQL, on the regular
tables and on the small tables with nulls, repeats and odd values."""

import pytest

from helpers import assert_same_rows, duck
from ledgerlens import jobs
from ledgerlens.plans import reference_sql, reference_sql_names

NAMES = reference_sql_names()


@pytest.fixture(scope="module")
def cons(sf001, odd_dir):
    return {"sf0.01": (sf001, duck(sf001)), "odd": (odd_dir, duck(odd_dir))}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, cons, name, data):
    folder, con = cons[data]
    job = getattr(jobs, name)
    assert_same_rows(job(spark, folder), con, reference_sql(name), f"{name}@{data}")
