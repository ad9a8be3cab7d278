"""Every query with reference SQL returns exactly the rows DuckDB returns."""

from __future__ import annotations

import pytest

from lastmile.plans import jobs, messages, queries, reference_sql
from lastmile.streaming import jobs as stream_jobs
from tests.compare import assert_same

FOLDERS = ["sf0.001", "odd"]


def query_function(name):
    for module in (queries, jobs, messages, stream_jobs):
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


def _reason_presence(cols, rows):
    i = cols.index("reject_reason")
    return [tuple((v is not None) if j == i else v for j, v in enumerate(r)) for r in rows]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_sql.names())
def test_matches_reference_sql(spark, data_dir, folder, name):
    path = f"{data_dir}/{folder}"
    transform = _reason_presence if name in ("status_validate", "order_archive_job") else None
    assert_same(query_function(name)(spark, path), path, reference_sql.statement(name), transform)
