"""SCD Type 2 change histories built from repeated observations of the same keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from chartmill.operators import windows
from chartmill.operators.cleaning import latest_by_key


def build_change_history(
    observations: DataFrame, key: str, timestamp_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which a key's tracked columns were unchanged.

    Returns the key, ``version_no``, the tracked columns, ``valid_from`` and ``valid_to``, which is null
    for the current version. Observations with the same key and timestamp are deduplicated by ``latest_by_key``.
    """
    keys, state = [key], struct(*tracked_cols)

    def build_versions(df: DataFrame) -> DataFrame:
        with_previous = windows.add_adjacent_value(
            df, keys, timestamp_col, state, "_before"
        )
        changes = with_previous.where(~state.eqNullSafe(col("_before"))).withColumn(
            "_one", lit(1)
        )
        versioned = windows.add_running_total(
            changes, keys, [timestamp_col], "_one", "version_no"
        )
        return windows.add_adjacent_value(
            versioned,
            keys,
            timestamp_col,
            col(timestamp_col),
            "valid_to",
            following=True,
        )

    deduplicated = latest_by_key(
        observations, [key, timestamp_col], timestamp_col
    ).select(key, timestamp_col, *tracked_cols)
    history = windows.apply_with_skew_handling(
        deduplicated, keys, [timestamp_col], build_versions, probe=observations
    )
    return history.select(
        key,
        "version_no",
        *tracked_cols,
        col(timestamp_col).alias("valid_from"),
        "valid_to"
    )
