"""Type coercion, filtering and validation of hourly passenger counts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    raise_error,
    when,
    xxhash64,
)

from railtide.defaults import OD_PAIR_KEY, SLOT_KEY
from railtide.functions.text import any_null, first_failure_reason, parse_date
from railtide.operators.lookup import Lookup, join_lookups
from railtide.operators.membership import semi_join
from railtide.operators.skew import get_shuffle_partitions
from railtide.sources.workspace import checkpoint, stage

_COPIES_PER_BATCH = 10_000


def coerce_types(df: DataFrame) -> DataFrame:
    """Cast ``date`` to a date and ``hour`` to an integer from any type. Malformed values raise."""
    date_col = col("date").cast("date")
    if dict(df.dtypes)["date"] == "string":
        date_col = parse_date("date")
    typed_cols = {"date": date_col, "hour": col("hour").try_cast("int")}
    for name, value in typed_cols.items():
        error = raise_error(concat(lit(f"Malformed {name}: "), expr(f"string({name})")))
        typed_cols[name] = when(col(name).isNotNull(), coalesce(value, error))
    return df.withColumns(typed_cols)


def truncate_to_date(history: DataFrame) -> DataFrame:
    """Drop the time of day from ``date``; the ``hour`` column is authoritative."""
    return history.withColumn("date", col("date").cast("date"))


def filter_through_cutoff(counts: DataFrame, cutoff: date) -> DataFrame:
    """Keep rows up to and including the cutoff date."""
    return counts.filter(col("date") <= cutoff)


def filter_after_cutoff(counts: DataFrame, cutoff: date) -> DataFrame:
    return counts.filter(col("date") > cutoff)


def is_in_latest_fraction(counts: DataFrame, fraction: float) -> Column:
    """Return a predicate matching roughly the latest ``fraction`` of rows, but never all of them.

    Rows on the boundary date are split by ``row_id``.
    """
    daily_stats = (
        counts.groupBy("date")
        .agg(count("*"), F.min("row_id"), F.max("row_id"))
        .collect()
    )
    rows_to_skip = (1 - fraction) * sum(row_count for _, row_count, _, _ in daily_stats)
    for day, row_count, min_id, max_id in sorted(daily_stats):
        if rows_to_skip <= row_count:
            boundary = min(
                min_id + int((max_id - min_id) * rows_to_skip / row_count), max_id
            )
            return (col("date") > day) | (
                (col("date") == day) & (col("row_id") > boundary)
            )
        rows_to_skip -= row_count
    return lit(False)


def drop_null_keys(counts: DataFrame) -> DataFrame:
    """Drop rows with a null in any key column; ``ridership`` may still be null."""
    return counts.filter(~any_null(*SLOT_KEY))


def drop_incomplete_rows(counts: DataFrame) -> DataFrame:
    """Drop rows with a null key column or null ``ridership``."""
    return counts.filter(~any_null(*SLOT_KEY, "ridership"))


def with_row_id(counts: DataFrame) -> DataFrame:
    """Select the count columns and a ``row_id`` that breaks ties within a pair and time.

    If the input has no ``row_id``, it is a hash of the row's content and its index among its
    duplicates, so ids do not depend on input order. Duplicates are counted before the shuffle and
    expanded again in batches, so no single task receives them all.
    """
    content_cols = [*SLOT_KEY, "ridership"]
    if "row_id" in counts.columns:
        return counts.select("row_id", *content_cols)
    batch_offsets = expr(f"sequence(0, count - 1, {_COPIES_PER_BATCH})")
    duplicate_indices = expr(
        f"sequence(first, least(first + {_COPIES_PER_BATCH}, count) - 1)"
    )
    batches = (
        counts.groupBy(*content_cols)
        .count()
        .withColumn("first", explode(batch_offsets))
    )
    repartitioned_df = batches.repartition(
        get_shuffle_partitions(counts), *content_cols, "first"
    )
    expanded_df = repartitioned_df.withColumn("number", explode(duplicate_indices))
    return stage(
        expanded_df.select(
            xxhash64(*content_cols, "number").alias("row_id"), *content_cols
        )
    )


def build_station_name_lookup(stations: DataFrame) -> Lookup:
    return Lookup.of(
        stations.select(col("stop_name").alias("station")).distinct(), "station"
    )


def filter_known_stations(df: DataFrame, stations: Lookup) -> DataFrame:
    return join_lookups(
        df, stations.on("origin"), stations.on("destination"), how="left_semi"
    )


def filter_usable_counts(counts: DataFrame, stations: Lookup) -> DataFrame:
    """Keep rows usable for training: complete, with a known origin and destination."""
    return filter_known_stations(drop_incomplete_rows(counts), stations)


def stage_usable_counts(counts: DataFrame, stations: Lookup) -> DataFrame:
    """Apply ``filter_usable_counts``, staging the result for reuse if it requires shuffles."""
    usable_df = filter_usable_counts(counts, stations)
    return usable_df if stations.fits_broadcast else stage(usable_df)


def with_known_station_flags(df: DataFrame, stations: Lookup, suffix: str) -> DataFrame:
    """Add ``origin_<suffix>`` and ``destination_<suffix>``, true for stations in the lookup."""
    flag_names = {endpoint: f"{endpoint}_{suffix}" for endpoint in OD_PAIR_KEY}
    joined_df = join_lookups(
        df,
        *(
            stations.on(endpoint, **{name: "station"})
            for endpoint, name in flag_names.items()
        ),
    )
    return joined_df.withColumns(
        {name: col(name).isNotNull() for name in flag_names.values()}
    )


def validate_counts(counts: DataFrame, stations: Lookup) -> DataFrame:
    """Add ``reject_reason``, which is null if and only if the row is usable."""
    reason = first_failure_reason(
        missing_key=any_null(*SLOT_KEY),
        missing_label=any_null("ridership"),
        unknown_origin=~col("origin_known"),
        unknown_destination=~col("destination_known"),
    )
    flagged_df = with_known_station_flags(counts, stations, "known")
    return flagged_df.select(*counts.columns, reason.alias("reject_reason"))


def split_accepted_rejected(
    validated_df: DataFrame, stations: Lookup
) -> tuple[DataFrame, DataFrame]:
    """Split into accepted and rejected rows. Validation that shuffles is staged to run only once."""
    validated_df = validated_df if stations.fits_broadcast else stage(validated_df)
    return filter_accepted(validated_df), filter_rejected(validated_df)


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(col("reject_reason").isNull()).drop("reject_reason")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(col("reject_reason").isNotNull())


def get_distinct_pairs(counts: DataFrame) -> DataFrame:
    """Checkpoint and return the distinct pairs with a non-null origin and destination."""
    return checkpoint(
        counts.filter(~any_null(*OD_PAIR_KEY)).select(*OD_PAIR_KEY).distinct()
    )


def filter_by_pairs(counts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Semi-join ``counts`` to ``pairs`` on the directed pair; duplicate pairs add no rows."""
    return semi_join(
        counts, Lookup.of(pairs.select(*OD_PAIR_KEY).distinct(), *OD_PAIR_KEY)
    )


def get_distinct_origins(counts: DataFrame) -> DataFrame:
    """Return the distinct non-null origins in a ``station`` column."""
    return (
        counts.filter(~any_null("origin"))
        .select(col("origin").alias("station"))
        .distinct()
    )


def find_unknown_stations(counts: DataFrame, stations: Lookup) -> DataFrame:
    """Return names missing from ``stations``, with row counts per endpoint and a date range."""
    pair_stats = counts.groupBy(*OD_PAIR_KEY).agg(
        count("*").alias("rows"),
        F.min("date").alias("first"),
        F.max("date").alias("last"),
    )
    station_stats = (
        pair_stats.unpivot(
            ["rows", "first", "last"], list(OD_PAIR_KEY), "end", "station"
        )
        .filter(~any_null("station"))
        .groupBy("station")
        .agg(
            *(
                F.sum(when(col("end") == endpoint, col("rows")).otherwise(0)).alias(
                    f"{endpoint}_rows"
                )
                for endpoint in OD_PAIR_KEY
            ),
            F.min("first").alias("first_date"),
            F.max("last").alias("last_date"),
        )
    )
    return join_lookups(station_stats, stations, how="left_anti")
