"""Feature vector assembly: the features that the regressors use, and their order."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit, struct

from railtide.functions.vectors import get_vector_size, with_vector_metadata
from railtide.model.trunks import Layout
from railtide.operators.encoding import (
    ONE_HOT_FEATURES,
    TARGET_FEATURES,
    OneHotEncoder,
    TargetEncoder,
    get_category_indices,
    build_indicator_array,
    build_one_hot_vector,
)
from railtide.operators.holidays import HOLIDAY_FLAGS
from railtide.operators.network import get_connection_flag_names
from railtide.sources.literals import literal_table

# delta_vs_yday is excluded to prevent target leakage: adding it to lag24_ridership
# gives the label.
NUMERIC_FEATURES = (
    "straight_line_distance_km",
    "year",
    "day_of_mon",
    "quarter",
    "week_of_yr",
    "time_diff_hours",
    "hour_sin",
    "hour_cos",
    "dow_sin",
    "dow_cos",
    "month_sin",
    "month_cos",
    "pair_freq",
    "days_to_next_holiday",
    "roll7_mean_od",
    "weekly_pattern_std",
    "avg_ridership_origin_hour",
    "lag1_ridership",
    "lag24_ridership",
    "hour_weekend",
    "dist_orig_center",
    "dist_dest_center",
    "orig_dist_to_interchange",
    "dest_dist_to_interchange",
    "orig_station_density",
    "dest_station_density",
    "bearing_sin",
    "bearing_cos",
)

# Sentinel for an undefined distance, e.g. in a network without interchanges.
MISSING_VALUE = -1.0


def get_flag_features(modes: Sequence[str]) -> list[str]:
    """Return the names of the features that are flags or small integer codes."""
    return [
        "is_first_record",
        "day_of_week",
        "month",
        *HOLIDAY_FLAGS,
        "is_origin_central",
        "is_dest_central",
        "origin_is_interch",
        "dest_is_interch",
        *get_connection_flag_names(modes),
        "same_state",
        "both_interch",
        "same_corridor",
        "holiday_window",
        "is_peak",
    ]


@dataclass(frozen=True)
class Encoders:
    """Fitted encoders that convert feature table rows to numeric model input."""

    targets: TargetEncoder
    one_hot: OneHotEncoder
    modes: list[str]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the encodings. They depend only on the OD pair, so apply this to pairs or series."""
        return self.targets.transform(self.one_hot.transform(df))

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add the sparse vector column ``features`` to encoded rows."""
        encoded_df = df.select("*", build_one_hot_vector(self.one_hot.width))
        return with_input_vector(encoded_df, self.modes).drop("one_hot")

    @cached_property
    def array(self) -> Column:
        """The feature vector as a dense array column named ``features``."""
        arrays = (
            build_numeric_array(),
            build_indicator_array(self.one_hot.width),
            _to_double_array(_get_encoded_feature_names(self.modes)),
        )
        return concat(*arrays).alias("features")

    @cached_property
    def entries(self) -> Column:
        """The features as a struct of scalar columns, which is cheaper to build, store and read.

        It holds the numeric values in order, followed by each one-hot feature's index, or null.
        """
        first_col, *other_cols = _get_numeric_columns()
        numeric_cols = zip(
            NUMERIC_FEATURES, [_wrap_in_array(first_col)[0], *other_cols], strict=True
        )
        category_indices = zip(ONE_HOT_FEATURES, get_category_indices(), strict=True)
        features_struct = struct(
            *(value.alias(name) for name, value in numeric_cols),
            *(
                expr(f"double(`{name}`) AS `{name}`")
                for name in _get_encoded_feature_names(self.modes)
            ),
            *(index.alias(name) for name, index in category_indices),
        )
        size, *one_hot = self.shape
        return with_vector_metadata(features_struct, "features", size, one_hot=one_hot)

    @cached_property
    def batched(self) -> Column:
        """The ``entries`` as a struct of arrays, for rows passed directly to a Python task.

        Spark recomputes the size of every column in a batch for each row it appends. With this
        many columns, that costs more than computing the values.
        """
        first_col, *other_cols = _get_numeric_columns()
        encoded_cols = (
            expr(f"double(`{name}`)") for name in _get_encoded_feature_names(self.modes)
        )
        features_struct = struct(
            _wrap_in_array(first_col).alias("first"),
            F.array(*other_cols, *encoded_cols).alias("others"),
            F.array(*get_category_indices()).alias("positions"),
        )
        size, *one_hot = self.shape
        return with_vector_metadata(features_struct, "features", size, one_hot=one_hot)

    @property
    def shape(self) -> Layout:
        one_hot_range = self.one_hot_positions
        size = one_hot_range.stop + len(_get_encoded_feature_names(self.modes))
        return Layout(
            size, one_hot_range.start, len(one_hot_range), len(ONE_HOT_FEATURES)
        )

    @property
    def features(self) -> list[str]:
        """The source feature names, in feature vector order."""
        return [
            *NUMERIC_FEATURES,
            *ONE_HOT_FEATURES,
            *TARGET_FEATURES,
            *get_flag_features(self.modes),
        ]

    @property
    def one_hot_positions(self) -> range:
        return range(len(NUMERIC_FEATURES), len(NUMERIC_FEATURES) + self.one_hot.width)

    def layout(self) -> DataFrame:
        """Return the ``position``, ``name`` and source ``feature`` of each vector element."""
        trailing_features = [
            (name, feature) for feature, name in TARGET_FEATURES.items()
        ]
        trailing_features += [(name, name) for name in get_flag_features(self.modes)]
        fixed_rows = [
            *((i, name, name) for i, name in enumerate(NUMERIC_FEATURES)),
            *(
                (i, *entry)
                for i, entry in enumerate(
                    trailing_features, self.one_hot_positions.stop
                )
            ),
        ]
        shifted_position = col("position") + len(NUMERIC_FEATURES)
        one_hot_df = self.one_hot.columns.table.withColumn("position", shifted_position)
        return literal_table(
            one_hot_df.sparkSession, fixed_rows, one_hot_df.schema
        ).union(one_hot_df)


def build_numeric_array() -> Column:
    """Return the ``NUMERIC_FEATURES`` as an array of non-null doubles."""
    first_col, *other_cols = _get_numeric_columns()
    return concat(_wrap_in_array(first_col), F.array(*other_cols))


def with_input_vector(df: DataFrame, modes: Sequence[str]) -> DataFrame:
    """Assemble ``features`` from the numeric features, ``one_hot``, target encodings and flags.

    The vector is sparse, so row size does not grow with the number of categories.
    """
    encoded_names = _get_encoded_feature_names(modes)
    vectors_df = df.select(
        "*",
        with_vector_metadata(
            array_to_vector(build_numeric_array()), "_measures", len(NUMERIC_FEATURES)
        ),
        with_vector_metadata(
            array_to_vector(_to_double_array(encoded_names)),
            "_codes",
            len(encoded_names),
        ),
    )
    assembler = VectorAssembler(
        inputCols=["_measures", "one_hot", "_codes"], outputCol="_vector"
    )
    # Replace the assembler's per-element schema metadata, which would bloat every task and file.
    one_hot_width = get_vector_size(df, "one_hot")
    size = len(NUMERIC_FEATURES) + one_hot_width + len(encoded_names)
    one_hot = [len(NUMERIC_FEATURES), one_hot_width, len(ONE_HOT_FEATURES)]
    vector = with_vector_metadata(col("_vector"), "features", size, one_hot=one_hot)
    return (
        assembler.transform(vectors_df)
        .select("*", vector)
        .drop("_measures", "_codes", "_vector")
    )


def _get_numeric_columns() -> list[Column]:
    return [
        coalesce(col(name).cast("double"), lit(MISSING_VALUE))
        for name in NUMERIC_FEATURES
    ]


def _wrap_in_array(value: Column) -> Column:
    """Wrap ``value`` in a single-element array."""
    # The identity lambda stops whole-stage codegen from fusing a wide projection and the preceding
    # joins into one method too large for the JVM to compile. Its input is evaluated in interpreted
    # mode, so it is given only one value.
    return F.transform(F.array(value), lambda x: x)


def _get_encoded_feature_names(modes: Sequence[str]) -> list[str]:
    return [*TARGET_FEATURES.values(), *get_flag_features(modes)]


def _to_double_array(names: Sequence[str]) -> Column:
    return expr("array({})".format(", ".join(f"double(`{name}`)" for name in names)))
