"""Every query with a reference SQL statement returns exactly the rows DuckDB computes."""

import pytest

from tests.compare import assert_same
from tests.conftest import data_dir
from tests.oracle_cases import CASES


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    source = data_dir(folder)
    assert_same(job(spark, source), source, sql)
