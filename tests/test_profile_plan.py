"""Check that column profiling does not sort the distinct values."""

from tests.inputs import make_dataframe, record
from tests.test_plans import explain_plan
from tillhouse.plans.quality.profiling import profile_columns


def test_most_frequent_value_is_computed_without_sorting(spark):
    assert "Sort" not in explain_plan(
        profile_columns(make_dataframe(spark, [record()]))
    )
