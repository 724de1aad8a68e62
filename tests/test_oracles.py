"""Every job that has reference SQL returns what the SQL returns, on the
mid-size tables and on the small tables with nulls, repeated rows and
repeated keys."""

import os

import pytest

from tidemark.plans import catalog
from tidemark.plans.oracles import ORACLES

from tests.compare import diff, duckdb_result

NAMES = sorted(ORACLES)


def _dirs(root):
    out = [f"{root}/sf0.01"]
    odd = os.path.join(os.path.dirname(root), "odd") if not os.path.isdir(f"{root}/odd") else f"{root}/odd"
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, name):
    job = getattr(catalog, f"{name}_job")
    for data_dir in _dirs(data_root):
        got = job(spark, data_dir).toPandas()
        want = duckdb_result(data_dir, ORACLES[name])
        problems = diff(got, want)
        assert not problems, f"{name} on {data_dir}: {problems}"
