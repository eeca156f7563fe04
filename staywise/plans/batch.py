"""The batch booking load: raw sheets in, modelled bookings, quarantine and
quality summary out.

Each stage is planned when it is first asked for, so cleaning a sheet never
validates the bookings. Validation itself stores two small tables (the repeated
booking ids and the listed property ids). The validated rows feed three
outputs, so they are stored once in the shared folder: the writes then
share the work and a lost executor cannot make two outputs disagree.
"""

from __future__ import annotations

from copy import copy
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from staywise import config
from staywise.operators import cleaning, enrich, quality, validation
from staywise.sources import csv_files
from staywise.sources.sheets import LandedTables, with_extract_order
from staywise.sources.storage import commit_version, pin


@dataclass
class BookingLoad:
    """The stages of one load, each planned on first use."""

    raw: LandedTables
    max_nights: int = config.MAX_NIGHTS
    max_guests: int = config.MAX_GUESTS

    @cached_property
    def cleaned(self) -> DataFrame:
        return with_extract_order(cleaning.clean_bookings(self.raw.bookings))

    @cached_property
    def properties(self) -> DataFrame:
        return cleaning.clean_properties(self.raw.properties)

    @cached_property
    def fx(self) -> DataFrame:
        return cleaning.clean_fx(self.raw.fx)

    @cached_property
    def property_ids(self) -> DataFrame:
        return quality.distinct_property_ids(self.properties)

    @cached_property
    def flagged(self) -> DataFrame:
        # The ids are stored, so that a property with very many bookings can be split in the join with them.
        return validation.validate(self.cleaned, pin(self.property_ids), self.max_nights, self.max_guests)

    @property
    def accepted(self) -> DataFrame:
        return validation.accepted_rows(self.flagged)

    @property
    def quarantine(self) -> DataFrame:
        return validation.quarantine_rows(self.flagged)

    @property
    def modelled(self) -> DataFrame:
        return enrich.transform_bookings(self.accepted, self.properties, self.fx)

    @cached_property
    def outcomes(self) -> DataFrame:
        """Counts per rejection reason, a handful of rows stored for the summary and the stage counts."""
        return pin(quality.outcome_counts(self.flagged, self.properties))

    @property
    def summary(self) -> DataFrame:
        return quality.dq_summary(self.outcomes)

    @property
    def stage_row_counts(self) -> DataFrame:
        raw = {"raw_bookings": self.raw.bookings, "raw_properties": self.raw.properties, "raw_fx": self.raw.fx}
        return quality.stage_row_counts(raw, self.outcomes)

    def rules(self) -> list[validation.Rule]:
        return validation.booking_rules(self.max_nights, self.max_guests)

    def pinned(self) -> "BookingLoad":
        """The same load with its validated rows materialised once.

        The per-rule flag columns are left out; the reason is kept.
        """
        kept = [c for c in self.flagged.columns if not c.startswith(validation.HIT_PREFIX)]
        load = copy(self)
        load.flagged = pin(self.flagged.select(*kept))
        return load


def plan_load(raw: LandedTables, max_nights: int = config.MAX_NIGHTS,
              max_guests: int = config.MAX_GUESTS) -> BookingLoad:
    """The load of ``raw``; nothing runs before a stage is used."""
    return BookingLoad(raw, max_nights, max_guests)


@dataclass
class LoadOutputs:
    modelled_folder: str
    quarantine_folder: str
    summary_folder: str


@dataclass
class StagedOutputs:
    """Outputs written as versions that readers do not see until published."""

    folders: LoadOutputs
    versions: dict[str, str]

    def publish(self, spark) -> LoadOutputs:
        for folder, version in self.versions.items():
            commit_version(spark, folder, version)
        return self.folders


def stage_outputs(load: BookingLoad, out_dir: str) -> StagedOutputs:
    """Write modelled bookings, quarantine and summary under ``out_dir`` without publishing."""
    out_dir = out_dir.rstrip("/")
    folders = LoadOutputs(f"{out_dir}/bookings_clean", f"{out_dir}/bookings_quarantine",
                          f"{out_dir}/data_quality_summary")
    return StagedOutputs(folders, {
        folders.modelled_folder: csv_files.write_modelled_csv(load.modelled, folders.modelled_folder, publish=False),
        folders.quarantine_folder: csv_files.write_quarantine_csv(
            load.quarantine, folders.quarantine_folder, publish=False),
        folders.summary_folder: csv_files.write_dq_summary_csv(load.summary, folders.summary_folder, publish=False),
    })


def write_outputs(load: BookingLoad, out_dir: str) -> LoadOutputs:
    """Write and publish modelled bookings, quarantine and summary under ``out_dir``."""
    return stage_outputs(load, out_dir).publish(load.cleaned.sparkSession)


def run_batch_load(raw: LandedTables, out_dir: str, max_nights: int = config.MAX_NIGHTS,
                   max_guests: int = config.MAX_GUESTS) -> tuple[BookingLoad, LoadOutputs]:
    """Clean, validate, transform and write one load; safe to rerun on the same input."""
    load = plan_load(raw, max_nights, max_guests).pinned()
    return load, write_outputs(load, out_dir)


def run_gated_load(raw: LandedTables, out_dir: str,
                   max_quarantine_rate: float = 0.05,
                   row_count_bounds: dict[str, tuple[int, int]] | None = None,
                   ) -> tuple[BookingLoad, DataFrame, bool]:
    """Load, evaluate the quality gates, and publish the outputs only if all pass.

    The outputs are written first as unpublished versions; readers keep
    seeing the previous published load when a gate fails. Returns the load,
    the gate table and whether the outputs were published.
    """
    load = plan_load(raw).pinned()
    staged = stage_outputs(load, out_dir)
    # The validated rows carry every cleaned column and are already materialised.
    audit = quality.audit_report(load.flagged, load.property_ids)
    gates = pin(quality.quality_gates(load.flagged, load.stage_row_counts, audit, max_quarantine_rate,
                                      row_count_bounds))
    try:
        quality.enforce_gates(gates)
    except quality.GateFailed:
        return load, gates, False
    staged.publish(load.cleaned.sparkSession)
    return load, gates, True
