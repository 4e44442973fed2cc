"""Dashboard labels for buckets and flags.

These are SQL expression strings so they can be used in view definitions. Use ``F.expr`` to get a column.
"""

# Playlist size labels mapped to their exclusive upper bound on track count.
SIZE_BUCKETS = {
    "micro (< 10)": 10,
    "small (10-49)": 50,
    "medium (50-199)": 200,
    "large (200-999)": 1000,
    "mega (1000+)": None,
}


def size_bucket(track_count: str) -> str:
    """Return SQL for a playlist's size label."""
    *bounded_buckets, (largest_label, _) = SIZE_BUCKETS.items()
    when_clauses = " ".join(
        f"WHEN {track_count} < {limit} THEN '{label}'"
        for label, limit in bounded_buckets
    )
    return f"CASE {when_clauses} ELSE '{largest_label}' END"


def rank_bucket(rank: str) -> str:
    """Return SQL for a chart position's tier. Null ranks fall into the last tier."""
    return (
        f"CASE WHEN {rank} = 1 THEN '#1' WHEN {rank} <= 3 THEN 'Top 3' WHEN {rank} <= 10 THEN 'Top 10' "
        f"WHEN {rank} <= 50 THEN 'Top 50' ELSE 'Top 200' END"
    )


def flag_label(condition: str, true_label: str, false_label: str) -> str:
    """Return SQL that maps a condition to one of two labels, treating null as false."""
    return f"CASE WHEN {condition} THEN '{true_label}' ELSE '{false_label}' END"
