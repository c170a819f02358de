"""Orchestration of the quarterly run as resumable stages."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from samefirm.operators import master_checks, propagation, relations
from samefirm.operators.attributes import ALL_ATTRIBUTES, Attribute
from samefirm.plans import outputs
from samefirm.plans.concurrency import Result, run_concurrently
from samefirm.plans.outputs import LOOKUP, MASTER, SOURCE_TABLES
from samefirm.plans.quarter import QuarterPipeline
from samefirm.plans.relations.jobs import (
    MASTER_RELATIONS,
    RELATIONSHIP_DELIVERY,
    SIBLING_RELATIONS,
)
from samefirm.sources.store import Store

log = logging.getLogger(__name__)

STAGES = ("master", "lookup", "deliveries")

DUPLICATE_MASTERS = "duplicate_masters"
CONTROL_TOTALS = "control_totals"


class QuarterlyRun:
    """Builds and saves the outputs that are missing or stale in a snapshot's store.

    An output is reused only if a run derived it from the current master table, which in turn must
    match this run's policy and sources. A restart therefore skips completed work, but overwrites
    outputs derived from an older master table or saved under the same name by another job.
    """

    def __init__(self, pipeline: QuarterPipeline, store: Store):
        self._quarter = pipeline
        self._store = store

    def execute(self, *, rebuild: bool = False, stop_after: str = STAGES[-1]) -> None:
        """Validate the sources and run `STAGES` through `stop_after`; `rebuild` disables reuse."""
        if stop_after not in STAGES:
            raise ValueError(f"A run has no stage {stop_after!r}")
        sources = self._quarter.sources
        self._side_by_side(*[partial(sources.table, table) for table in SOURCE_TABLES])
        self._master(rebuild)
        if stop_after == "lookup":
            self._lookup()
        elif stop_after == "deliveries":
            self._quarter.on_sibling_markets(self._relations, self._counted_outputs)

    def _side_by_side(self, *tasks: Callable[[], Result]) -> tuple[Result, ...]:
        return run_concurrently(self._store.spark, *tasks)

    def _is_done(self, name: str) -> bool:
        return self._store.is_made_from(name, MASTER)

    def _table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if self._is_done(name):
            log.info("Reusing %s", name)
            return self._store.load(name)
        return self._store.save(name, build(), made_from=MASTER)

    def _table_and_file(
        self, name: str, build: Callable[[], DataFrame], order: str = "domain"
    ) -> DataFrame:
        df = self._table(name, build)
        if not self._store.is_made_from(
            outputs.get_export_name(self._store, name), name
        ):
            outputs.export_delimited(self._store, name, df, order, made_from=name)
        return df

    def _master(self, rebuild: bool) -> None:
        pipeline, store = self._quarter, self._store
        get_master = outputs.save_master if rebuild else outputs.ensure_master
        master = get_master(pipeline, store)
        if "naics" not in master.columns:
            pipeline.master = store.save(MASTER, pipeline.with_codes(master))

    def _lookup(self) -> DataFrame:
        """Save or reuse the contact lookup, and return the people counts per company."""
        pipeline = self._quarter
        if self._is_done(LOOKUP):
            return self._store.load(LOOKUP).distinct()
        pipeline.people = pipeline.keep(pipeline.people)
        outputs.save_lookup(pipeline, self._store, made_from=MASTER)
        return pipeline.people

    def _corrections(self) -> DataFrame | None:
        if all(self._is_done(attribute.review_table) for attribute in ALL_ATTRIBUTES):
            return None
        return self._quarter.corrections(ALL_ATTRIBUTES)

    def _counted_outputs(self) -> None:
        people_counts, corrections = self._side_by_side(self._lookup, self._corrections)
        if corrections is not None:
            corrections = self._quarter.keep(
                propagation.with_people_counts(corrections, people_counts)
            )
        tasks = [
            partial(self._attribute, attribute, corrections)
            for attribute in ALL_ATTRIBUTES
        ]
        self._side_by_side(self._checks, *tasks)

    def _checks(self) -> None:
        master = self._quarter.master
        lookup = self._store.load(LOOKUP)
        list_duplicates = partial(master_checks.duplicate_masters, master.drop("naics"))
        self._table(DUPLICATE_MASTERS, list_duplicates)
        totals = self._table(
            CONTROL_TOTALS, partial(master_checks.control_totals, master, lookup)
        )
        log.info("Control totals: %s", dict(totals.collect()))

    def _attribute(self, attribute: Attribute, corrections: DataFrame | None) -> None:
        build_review = partial(propagation.review_table, corrections, attribute)
        review = self._table_and_file(
            attribute.review_table, build_review, order="primary_domain"
        )
        build_delivery = partial(propagation.delivery_from_review, review, attribute)
        self._table_and_file(attribute.delivery_table, build_delivery)

    def _relations(self) -> None:
        expected_edges, existing_edges = self._side_by_side(
            partial(self._table, MASTER_RELATIONS, self._quarter.master_relations),
            partial(self._table, SIBLING_RELATIONS, self._quarter.sibling_relations),
        )
        build_delivery = partial(
            relations.relationship_delivery, expected_edges, existing_edges
        )
        self._table_and_file(RELATIONSHIP_DELIVERY, build_delivery)
