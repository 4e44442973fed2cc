"""Extract records from saved catalog API responses into the bronze layer."""

import functools
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from chartmill.jobs.report import RunReport, noting_failure
from chartmill.jobs.tables import read_table
from chartmill.plans import extraction
from chartmill.schemas import RESOURCES
from chartmill.session import run_in_parallel, create_literal_df, materialize
from chartmill.sources import bronze
from chartmill.sources.api_pages import (
    FAN_OUT_RESOURCES,
    PROFILE_RESOURCE,
    SEARCH_PAGE_CAP,
    SEARCH_RESOURCES,
    parse_pages,
    select_page_metadata,
    build_page_ledger,
)
from chartmill.sources.staging import resolve_load_id
from chartmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CATALOG_RESOURCES = (*SEARCH_RESOURCES, *FAN_OUT_RESOURCES)

# Maps each resource fetched by ID to its extractor and the table that must contain its parent IDs.
_FAN_OUT_EXTRACTORS = {
    "artist_albums": (extraction.artist_album_records, "silver_artists"),
    "album_tracks": (extraction.album_track_records, "silver_albums"),
    PROFILE_RESOURCE: (extraction.artist_profile_records, "bronze_artists"),
}
_SUMMARY_SCHEMA = (
    "resource string, request_count bigint, broken_requests bigint, record_count bigint, "
    "parents_skipped bigint, success boolean"
)


class ResourceResult(NamedTuple):
    """Extraction metrics for one resource. A fan-out succeeds even if some parents are incomplete."""

    resource: str
    request_count: int
    broken_requests: int
    record_count: int
    parents_skipped: int
    success: bool

    def breakage(self) -> str:
        skipped_suffix = (
            f", cutting {self.parents_skipped} parents short"
            if self.parents_skipped
            else ""
        )
        return f"{self.resource}: {self.broken_requests} of {self.request_count} requests broke{skipped_suffix}"


class ExtractionRun:
    """An extraction that parses and validates saved responses once, then writes each resource independently.

    ``read`` loads the parent ID tables by name and defaults to reading from the warehouse. Reruns with
    the same ``load_id`` are idempotent.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        pages: DataFrame,
        upload_date: date,
        resources: Sequence[str] = CATALOG_RESOURCES,
        load_id: str | None = None,
        search_page_cap: int = SEARCH_PAGE_CAP,
        read: Callable[[str], DataFrame] | None = None,
    ):
        if unknown := sorted(set(resources) - set(RESOURCES)):
            raise ValueError(
                f"unknown resources {unknown}; choose from {', '.join(RESOURCES)}"
            )
        self.warehouse = warehouse
        self.upload_date = upload_date
        self.resources = tuple(dict.fromkeys(resources))
        self.load_id = resolve_load_id(load_id)
        self._read = read or functools.partial(read_table, warehouse)
        selected_pages = pages.where(col("resource").isin(*resources))
        self._pages = materialize(
            parse_pages(selected_pages, search_page_cap), partition_by=["resource"]
        )
        self._ledger = materialize(build_page_ledger(select_page_metadata(self._pages)))
        requests = self._ledger.select("resource", "request_id", "is_broken").distinct()
        counts = (
            requests.groupBy("resource")
            .agg(count("*"), count_if("is_broken"))
            .collect()
        )
        self._requests = dict.fromkeys(resources, (0, 0)) | {
            name: (total, failed) for name, total, failed in counts
        }

    def records(self, resource: str) -> DataFrame:
        """Return the records to write for a resource, each with its source page."""
        if resource in SEARCH_RESOURCES:
            return extraction.search_records(self._pages, self._ledger, [resource])
        extractor, parent_table = _FAN_OUT_EXTRACTORS[resource]
        return extractor(self._pages, self._ledger, self._read(parent_table))

    def search_records(self) -> DataFrame:
        """Return the combined ``records`` of all search resources."""
        return extraction.search_records(self._pages, self._ledger)

    def _parents_skipped(self, resource: str) -> int:
        failed_ids = (
            self._ledger.where(col("resource") == resource)
            .where("is_broken")
            .select("parent_id")
            .distinct()
        )
        return extraction.filter_known_parents(
            failed_ids, self._read(_FAN_OUT_EXTRACTORS[resource][1])
        ).count()

    def land(self, resource: str) -> ResourceResult:
        """Append a resource's records to its bronze folder for the upload date."""
        request_count, failed_count = self._requests[resource]
        record_count = bronze.land_lines(
            self.warehouse,
            resource,
            self.records(resource),
            self.upload_date,
            self.load_id,
        )
        if record_count:
            bronze.register_landed_table(self.warehouse, resource)
        is_fan_out = resource in FAN_OUT_RESOURCES
        skipped_count = (
            self._parents_skipped(resource) if is_fan_out and failed_count else 0
        )
        result = ResourceResult(
            resource,
            request_count,
            failed_count,
            record_count,
            skipped_count,
            success=is_fan_out or not failed_count,
        )
        log.info("landed %s", result)
        return result

    def land_all(
        self, resources: Sequence[str], errors: list[str] | None = None
    ) -> list[ResourceResult]:
        """Write resources to bronze in parallel. If ``errors`` is given, record failures there instead of raising."""

        def land_resource(resource: str) -> ResourceResult:
            with noting_failure(f"extracting {resource}", errors):
                return self.land(resource)
            return ResourceResult(
                resource, *self._requests[resource], 0, 0, success=False
            )

        return run_in_parallel(self.warehouse.spark, land_resource, resources)

    def run(self) -> RunReport:
        """Extract the selected resources against the current parent tables and report one row per resource."""
        spark, errors = self.warehouse.spark, []
        results = self.land_all(self.resources, errors)
        incomplete_results = [result for result in results if result.broken_requests]
        return RunReport(
            create_literal_df(spark, results, _SUMMARY_SCHEMA),
            failures=errors
            + [
                result.breakage() for result in incomplete_results if not result.success
            ],
            warnings=[
                result.breakage() for result in incomplete_results if result.success
            ],
        ).logged("extraction")
