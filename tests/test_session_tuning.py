"""Test that the library's performance tuning for wide rows also applies to a caller-provided SparkSession."""

import pytest

from flowsift.learning.examples import Examples
from flowsift.plans import preparation
from tests.helpers import make_dataframe

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
FLOWS = {
    "flow_id": [1, 2, 3, 4],
    "size": [1.0, 2.0, 3.0, 4.0],
    "label": ["a", "a", "b", "b"],
}


@pytest.mark.parametrize("chosen", [None, "20000"])
def test_training_sets_huge_method_limit_unless_overridden(spark, chosen):
    session = spark.newSession()
    if chosen:
        session.conf.set(HUGE_METHOD_LIMIT_KEY, chosen)
    Examples.from_flows(make_dataframe(session, **FLOWS))
    assert session.conf.get(HUGE_METHOD_LIMIT_KEY) == (chosen or "8000")
