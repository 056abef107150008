"""Test that the dense indicator array is built with Spark codegen, not interpreted lambdas."""

from pyspark.sql.functions import lit, struct

from railtide.operators.encoding import ONE_HOT_FEATURES, build_indicator_array
from railtide.sources.workspace import stage
from tests.support import make_df, collect_sorted_tuples


def test_indicator_array_skips_unseen_categories_without_lambda(spark, capsys):
    columns = [*ONE_HOT_FEATURES[:-1], "in_peak", "off_peak"]
    positions = [(0, 1, 4, 5, 7, 8, 9), (None, 2, None, None, 6, 9, 8), (None,) * 7]
    df = stage(
        make_df(spark, positions, ", ".join(f"{column} int" for column in columns))
    )
    df = df.select(
        struct(*columns).alias("category_positions"), lit(True).alias("is_peak")
    )
    result_df = df.select(build_indicator_array(10))
    result_df.explain()
    assert "lambda" not in capsys.readouterr().out
    active_indices = [(), (2, 6, 9), (0, 1, 4, 5, 7, 8)]
    assert collect_sorted_tuples(result_df) == [
        ([float(i in indices) for i in range(10)],) for indices in active_indices
    ]
