"""Each ready-made run against its reference SQL, on the sf0.01 and odd tables."""

import pytest

from martlet import runs, sql
from tests.compare import data_dir, diff

NAMES = sql.names()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_run_matches_reference_sql(spark, name, sf):
    folder = data_dir(sf)
    result = getattr(runs, name)(spark, folder)
    problems = diff(result, sql.load(name), folder)
    assert not problems, "\n".join(problems)
