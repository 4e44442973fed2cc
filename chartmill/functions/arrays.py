"""Column expressions for arrays that may be null or empty."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_size,
    coalesce,
    get,
    lit,
    struct,
    transform,
)


def first_element_field(array: Column | str, field: str) -> Column:
    """Return a field of the first struct in an array, or null if the array is null or empty."""
    return get(array, 0)[field]


def element_count(array: Column | str) -> Column:
    """Return the array length, treating a null array as empty."""
    return coalesce(array_size(array), lit(0)).cast("bigint")


def largest_image_url(images: Column | str) -> Column:
    """Return the URL of the tallest image. Null heights rank lowest, and the greatest URL breaks ties."""
    height_url_pairs = transform(
        images, lambda image: struct(image["height"], image["url"].alias("url"))
    )
    return array_max(height_url_pairs)["url"]
