"""One-hot encoding for low-cardinality features and target encoding for high-cardinality ones."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    exp,
    explode,
    lit,
    size,
    struct,
    when,
)

from railtide.functions.text import line_peak_combo, pair_key
from railtide.functions.vectors import with_vector_metadata, sparse_vector
from railtide.operators.lookup import Lookup, join_lookups
from railtide.operators.ordering import number_rows
from railtide.sources.workspace import checkpoint

ONE_HOT_FEATURES = (
    "line",
    "origin_state",
    "destination_state",
    "origin_interch_type",
    "dest_interch_type",
    "line_peak_combo",
)

# Maps each target-encoded feature to its output column.
TARGET_FEATURES = {
    "origin": "origin_encoded",
    "destination": "destination_encoded",
    "orig_dest_pair": "pair_encoded",
}
MIDPOINT = 50
SMOOTHING = 10.0


def split_by_peak(aggregates: DataFrame) -> DataFrame:
    """Split aggregates with ``line``, ``rows`` and ``peak_rows`` columns by ``line_peak_combo``."""
    is_peak = col("is_peak")
    row_count = when(is_peak, col("peak_rows")).otherwise(
        col("rows") - col("peak_rows")
    )
    return (
        aggregates.withColumn("is_peak", explode(lit([True, False])))
        .withColumns({"rows": row_count, "line_peak_combo": line_peak_combo(is_peak)})
        .filter(col("rows") > 0)
    )


def count_categories(aggregates: DataFrame) -> DataFrame:
    """Count the rows in each one-hot category, returning ``feature, category, category_rows``.

    ``aggregates`` has the feature columns and ``rows``, the training row count for those values.
    """
    return (
        aggregates.unpivot("rows", list(ONE_HOT_FEATURES), "feature", "category")
        .groupBy("feature", "category")
        .agg(F.sum("rows").alias("category_rows"))
    )


def build_one_hot_vocabulary(category_counts: DataFrame) -> DataFrame:
    """Add each category's one-hot index, ``position``, to the output of ``count_categories``."""
    indexed_df = number_rows(
        checkpoint(category_counts), _get_column_order(), "position", start=0
    )
    return indexed_df.select(col("position").cast("int"), *category_counts.columns)


@dataclass(frozen=True)
class OneHotEncoder:
    """Encodes each category as a column. Null is its own category; unseen values have no column.

    The vocabulary stays in a DataFrame, so there is no limit on cardinality.
    """

    columns: Lookup
    width: int

    @classmethod
    def fit(cls, category_counts: DataFrame) -> OneHotEncoder:
        """Fit on ``count_categories`` output. ``columns`` holds ``position, name, feature``."""
        name_col = _build_column_name(col("feature"), col("category")).alias("name")
        vocabulary = build_one_hot_vocabulary(category_counts).select(
            "position", name_col, "feature"
        )
        return cls(Lookup.of(vocabulary, "name"), vocabulary.count())

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``category_positions`` column that ``get_active_indices`` reads.

        Only pair-level features are needed, so ``df`` may be at pair or series grain: both the
        peak and off-peak indices of the line are looked up.
        """
        slots = {feature: (feature, col(feature)) for feature in ONE_HOT_FEATURES[:-1]}
        for slot, is_peak in {"in_peak": True, "off_peak": False}.items():
            slots[slot] = (ONE_HOT_FEATURES[-1], line_peak_combo(lit(is_peak)))
        join_keys = {
            f"_name_{slot}": _build_column_name(lit(f), v)
            for slot, (f, v) in slots.items()
        }
        lookups = (
            self.columns.on(f"_name_{s}", **{f"_at_{s}": "position"}) for s in slots
        )
        indices = struct(*(col(f"_at_{slot}").alias(slot) for slot in slots))
        joined_df = join_lookups(df.withColumns(join_keys), *lookups)
        return joined_df.select(*df.columns, indices.alias("category_positions"))


def get_category_indices() -> list[Column]:
    """Return the category index of each one-hot feature, or null for an unseen category."""
    indices = col("category_positions")
    combo_index = when(col("is_peak"), indices["in_peak"]).otherwise(
        indices["off_peak"]
    )
    return [*(indices[feature] for feature in ONE_HOT_FEATURES[:-1]), combo_index]


def get_active_indices() -> Column:
    """Return the active one-hot indices, ascending, from ``category_positions`` and ``is_peak``."""
    return array_compact(array(*get_category_indices()))


def build_one_hot_vector(width: int) -> Column:
    """Build the sparse ``one_hot`` vector, with 1 at the active indices."""
    ones = array_repeat(lit(1.0), size(get_active_indices()))
    return with_vector_metadata(
        sparse_vector(width, get_active_indices(), ones), "one_hot", width
    )


def build_indicator_array(width: int) -> Column:
    """Build a dense array of length ``width``, with 1 at the active indices and 0 elsewhere."""
    # Avoid higher-order functions, which Spark runs without codegen, and copy each part only once.
    parts, offset = [], lit(0)
    for index in get_category_indices():
        parts.append(array_repeat(lit(0.0), coalesce(index - offset, lit(0))))
        parts.append(array_repeat(lit(1.0), index.isNotNull().cast("int")))
        offset = coalesce(index + 1, offset)
    return concat(*parts, array_repeat(lit(0.0), width - offset))


@dataclass(frozen=True)
class TargetEncoder:
    """Encodes a category as its mean ridership, shrunk toward the overall mean if it is rare.

    The weight of a category with ``n`` rows is ``1 / (1 + exp(-(n - midpoint) / smoothing))``
    (Micci-Barreca, 2001).
    """

    encodings: Lookup
    overall_mean: float | None

    @classmethod
    def fit(
        cls,
        aggregates: DataFrame,
        midpoint: int = MIDPOINT,
        smoothing: float = SMOOTHING,
    ) -> TargetEncoder:
        """Fit on ``rows`` and ``passengers`` totals at pair or series grain."""
        category_totals = checkpoint(
            aggregates.withColumn("orig_dest_pair", pair_key())
            .unpivot(
                ["rows", "passengers"], list(TARGET_FEATURES), "feature", "category"
            )
            .groupBy("feature", "category")
            .agg(
                F.sum("rows").alias("category_rows"),
                F.sum("passengers").alias("passengers"),
            )
        )
        origin_totals = category_totals.filter(col("feature") == "origin")
        overall_mean = origin_totals.agg(
            F.sum("passengers") / F.sum("category_rows")
        ).first()[0]
        mean = col("passengers") / col("category_rows")
        weight = 1 / (1 + exp((midpoint - col("category_rows")) / smoothing))
        smoothed_mean = weight * mean + (1 - weight) * lit(overall_mean).cast("double")
        encodings = category_totals.withColumns(
            {"category_mean": mean, "encoded": smoothed_mean}
        )
        return cls(
            Lookup.of(encodings.drop("passengers"), "feature", "category"), overall_mean
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the three encoded columns; null and unseen values fall back to the overall mean."""
        encoded_df = join_lookups(
            df.withColumn("orig_dest_pair", pair_key()), *self._lookups
        )
        fallback = lit(self.overall_mean).cast("double")
        return encoded_df.withColumns(
            {n: coalesce(n, fallback) for n in TARGET_FEATURES.values()}
        )

    @cached_property
    def _lookups(self) -> list[Lookup]:
        def build_lookup(feature: str) -> Lookup:
            feature_encodings = self.encodings.table.filter(col("feature") == feature)
            return self.encodings.reduced(feature_encodings, "category")

        return [
            build_lookup(f).on(f, **{name: "encoded"})
            for f, name in TARGET_FEATURES.items()
        ]


def _build_column_name(feature: Column, category: Column) -> Column:
    return concat(feature, coalesce(concat(lit("="), category), lit(" is null")))


def _get_column_order() -> list[Column]:
    """Return the sort order: by feature, then by category in code point order, nulls last."""
    features = lit(list(ONE_HOT_FEATURES))
    return [array_position(features, col("feature")), asc_nulls_last("category")]
