"""Fuzzy-match misspelt station names against the station list without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lower, struct, trim

from railtide.operators.lookup import Lookup, join_lookups


def suggest_stations(unknown_names: DataFrame, known_names: DataFrame) -> DataFrame:
    """Add ``verdict`` and ``suggestion`` to distinct unknown names. Both inputs need ``station``.

    The verdict is ``same_letters`` if a known name matches after trimming and lowercasing,
    ``one_edit`` if the closest is then at edit distance 1, and ``no_match`` otherwise. If several
    names tie for the best match, it is ``ambiguous`` and the suggestion is null.
    """
    # The min and max name per pattern are enough to detect ambiguous matches.
    name_bounds = (F.min("station").alias("first"), F.max("station").alias("last"))
    pattern_keys = ("edits", "head", "tail")
    index = Lookup.of(
        _build_edit_patterns(known_names).groupBy(*pattern_keys).agg(*name_bounds),
        *pattern_keys
    )

    max_length = known_names.agg(F.max(length(lower("station")))).scalar()
    candidates = unknown_names.filter(length(trim("station")) <= max_length + 1)
    best_matches = (
        join_lookups(_build_edit_patterns(candidates), index, how="inner")
        .groupBy("station", "edits")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy("station")
        .agg(F.min(struct("edits", "first", "last")).alias("best"))
    )
    return unknown_names.join(best_matches, "station", "left").selectExpr(
        "* EXCEPT (best)",
        """CASE WHEN best IS NULL THEN 'no_match'
                WHEN best.first <> best.last THEN 'ambiguous'
                WHEN best.edits = 0 THEN 'same_letters'
                ELSE 'one_edit' END AS verdict""",
        "IF(best.first = best.last, best.first, NULL) AS suggestion",
    )


def _build_edit_patterns(names: DataFrame) -> DataFrame:
    """Return each normalized name and its splits at every position.

    Each split is emitted with and without the character at that position. Two names share a
    ``head`` and ``tail`` if and only if their edit distance is at most 1.
    """
    normalized = names.selectExpr("station", "lower(trim(station)) AS text")
    exact_patterns = normalized.selectExpr(
        "station", "0 AS edits", "text AS head", "'' AS tail"
    )
    splits = normalized.selectExpr(
        "*",
        "explode(sequence(0, length(text))) AS place",
        "explode(array(0, 1)) AS skipped",
    )
    split_exprs = ("left(text, place)", "substr(text, place + skipped + 1)")
    return exact_patterns.union(splits.selectExpr("station", "1", *split_exprs))
