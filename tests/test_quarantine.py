"""Quarantine jobs keep rejected input apart and leave earlier results readable on rerun."""

import uuid

from loglens.plans import behavior, quarantine
from loglens.session import configure, scratch_path


def test_line_validation_job_splits_and_reruns(spark, small):
    configure(spark)
    out = scratch_path(spark, "quarantine-tests", uuid.uuid4().hex)
    first = quarantine.run_line_validation(spark, small, out)
    again = quarantine.run_line_validation(spark, small, out)
    checked = behavior.line_validation_split(spark, small)
    assert again.count() == first.count() == checked.count()
    assert again.filter("accepted <> valid").count() == 0
    assert again.filter("NOT accepted").count() == checked.filter("NOT valid").count()


def test_legacy_ingest_job_quarantines(spark, small):
    configure(spark)
    out = scratch_path(spark, "quarantine-tests", uuid.uuid4().hex)
    result = quarantine.run_legacy_ingest(spark, small, out)
    assert result.filter("accepted <> (status = 'valid')").count() == 0
    assert result.count() == spark.read.parquet(f"{small}/legacy_lines.parquet").count()
