import math

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from flowwarden.operators.quantiles import order_statistics
from flowwarden.sources.tables import create_local_df


def assert_order_statistics(spark, values, value_type):
    input_rows = [(0, value) for value in values] + [
        (1, values[0]),
        (1, None),
        (2, None),
    ]
    df = create_local_df(spark, input_rows, f"group int, value {value_type}")
    ranks = [1, (len(values) + 1) // 2, len(values)]
    assert order_statistics(df, "array(1, (group_size + 1) DIV 2, group_size, 0)") == {
        0: (
            len(values),
            [*ranks, 0],
            [*(sorted(values)[rank - 1] for rank in ranks), None],
        ),
        1: (1, [1, 1, 1, 0], [*values[:1] * 3, None]),
    }


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=80)
)
@example([1e9 + step * math.ulp(1e9) for step in range(300)])
@example([step * 5e-324 for step in range(-40, 60)])
@example([1.7e308 - step * 1e300 for step in range(50)] + [-1.7e308])
@example([0.0, -0.0] * 30 + [3.0] * 59)
def test_order_statistics_for_finite_doubles(spark, tiny_pieces, values):
    assert_order_statistics(spark, values, "double")


def test_only_with_nulls_skips_groups_without_nulls(spark):
    input_rows = [(0, 1.0), (0, 2.0), (1, 5.0), (1, None), (1, 3.0), (2, None)]
    df = create_local_df(spark, input_rows, "group int, value double")
    assert order_statistics(df, "array(1, group_size)", only_with_nulls=True) == {
        1: (2, [1, 2], [3.0, 5.0])
    }


@pytest.mark.parametrize(
    "values",
    [[2**63 - 1 - step for step in range(101)], [-(2**63), 0, 0, 2**53 + 1, 2**53]],
)
def test_order_statistics_for_longs_beyond_double_precision(spark, tiny_pieces, values):
    assert_order_statistics(spark, values, "bigint")
