"""Zone-less timestamps must not move when the session runs in a zone with daylight saving."""

from __future__ import annotations

import pytest

from ledgerflow.plans.sql import load_sql
from ledgerflow.plans.taxi import queries as taxi
from ledgerflow.plans.taxi import steps as taxi_steps

from .compare import assert_matches_sql


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name", ["taxi_quality_report", "taxi_zone_daily"])
def test_taxi_jobs_ignore_session_zone(new_york, medium_dir, name):
    assert_matches_sql(getattr(taxi, name)(new_york, medium_dir), medium_dir, load_sql("ledgerflow.plans.taxi", name))
