"""Check that results are independent of session configuration and size-based join strategy selection."""

import pytest

from tests.compare import assert_matches_sql
from tillhouse.jobs import all_jobs
from tillhouse.statements import load_statement

JOBS = all_jobs()


@pytest.mark.parametrize(
    "name", ["quarantine_rejects", "price_as_of_repair", "item_abc_classes"]
)
def test_large_data_code_paths_match_reference_sql(
    spark, as_if_large, awkward_dir, name
):
    assert_matches_sql(
        JOBS[name](spark, awkward_dir), load_statement(name), awkward_dir
    )


def test_job_preserves_session_config_and_leaves_no_cached_rdds(spark, awkward_dir):
    original_conf = spark.conf.getAll
    JOBS["stream_silent_stores"](spark, awkward_dir, batches=1).collect()
    assert spark.conf.getAll == original_conf
    assert not spark.sparkContext._jsc.getPersistentRDDs()
