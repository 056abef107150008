"""Jobs that build the feature table, fit the encoders and assemble the model's input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from railtide.defaults import OD_PAIR_KEY, SLOT_KEY
from railtide.functions.calendar import is_peak
from railtide.functions.text import any_null, line_peak_combo
from railtide.model import inputs
from railtide.model.features import CountFeatures
from railtide.model.store import load_fitted, save_fitted
from railtide.model.training import TrainingSet
from railtide.operators import encoding, network
from railtide.operators.counts import (
    build_station_name_lookup,
    get_distinct_pairs,
    filter_usable_counts,
)
from railtide.operators.encoding import OneHotEncoder, TargetEncoder
from railtide.operators.lookup import Lookup, join_lookups
from railtide.operators.statistics import aggregate_pairs
from railtide.sources import schemas
from railtide.sources.published import publish
from railtide.sources.tables import Tables
from railtide.sources.workspace import checkpoint, resolve_output_dir


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar, network, spatial and history features for every usable count."""
    tables = Tables(spark, data_dir)
    features = CountFeatures.of(tables, tables.ridership)
    return features.table().select(
        *schemas.RIDERSHIP.names,
        "orig_dest_pair",
        *encoding.ONE_HOT_FEATURES,
        *inputs.NUMERIC_FEATURES,
        *inputs.get_flag_features(features.network.modes),
        "delta_vs_yday",
    )


def assemble_features(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Assemble the feature vector for every usable count and publish ``input_names``."""
    training_set = TrainingSet.of(Tables(spark, data_dir))
    publish(
        training_set.encoders.layout(),
        f"{resolve_output_dir(spark, output_dir)}/input_names",
    )
    label = col("ridership").cast("double").alias("label")
    return training_set.table().select("row_id", label, training_set.encoders.array)


def one_hot_vocabulary(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Assign a vector index to every one-hot category and publish the ``vocabulary``."""
    vocabulary = encoding.build_one_hot_vocabulary(
        _count_categories(Tables(spark, data_dir))
    )
    return publish(vocabulary, f"{resolve_output_dir(spark, output_dir)}/vocabulary")


def one_hot_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the fitted one-hot encoder to trip requests; unseen categories have no active index."""
    tables = Tables(spark, data_dir)
    encoder = OneHotEncoder.fit(_count_categories(tables))
    requests = tables.trip_requests.filter(~any_null(*SLOT_KEY)).withColumn(
        "is_peak", is_peak()
    )
    pair_lookup = Lookup.of(
        encoder.transform(_build_pair_categories(requests, tables)), *OD_PAIR_KEY
    )
    return join_lookups(requests, pair_lookup).select(
        "request_id",
        lit(encoder.width).alias("width"),
        encoding.get_active_indices().alias("hot_positions"),
    )


def target_encoding(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the ``target_encoder``: a smoothed mean per origin, destination and pair."""
    return _load_target_encoder(Tables(spark, data_dir), output_dir).encodings.table


def target_encode_requests(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload the target encoder, then apply it to trip requests."""
    tables = Tables(spark, data_dir)
    encoded = _load_target_encoder(tables, output_dir).transform(tables.trip_requests)
    return encoded.select("request_id", *encoding.TARGET_FEATURES.values())


def _load_training_rows(tables: Tables) -> DataFrame:
    return filter_usable_counts(
        tables.ridership, build_station_name_lookup(tables.stations)
    )


def _build_pair_categories(rows: DataFrame, tables: Tables) -> DataFrame:
    """Return the distinct pairs in ``rows`` with their line, states and interchange types."""
    pairs = network.join_endpoint_attributes(
        network.assign_line(
            get_distinct_pairs(rows), network.build_line_stop_lookup(tables.lines)
        ),
        network.build_station_state_lookup(tables.lines),
        Lookup.of(network.get_interchanges(tables.connections), "station"),
    )
    return checkpoint(pairs)


def _count_categories(tables: Tables) -> DataFrame:
    groups = _load_training_rows(tables).groupBy(
        *OD_PAIR_KEY, is_peak().alias("is_peak")
    )
    group_counts = checkpoint(groups.agg(count("*").alias("rows")))
    enriched = group_counts.join(
        _build_pair_categories(group_counts, tables), list(OD_PAIR_KEY)
    )
    line_peak = line_peak_combo(col("is_peak"))
    return encoding.count_categories(enriched.withColumn("line_peak_combo", line_peak))


def _load_target_encoder(tables: Tables, output_dir: str | None) -> TargetEncoder:
    path = f"{resolve_output_dir(tables.spark, output_dir)}/target_encoder"
    save_fitted(
        tables.spark,
        TargetEncoder.fit(aggregate_pairs(_load_training_rows(tables))),
        path,
    )
    return load_fitted(tables.spark, TargetEncoder, path)
