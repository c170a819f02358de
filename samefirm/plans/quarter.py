"""The pipeline of intermediate tables that most jobs derive from a quarter's sources."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from samefirm.operators import (
    coverage,
    industry_codes,
    masters,
    propagation,
    relations,
    shortcuts,
)
from samefirm.operators.attributes import NAICS, Attribute
from samefirm.operators.industry_codes import fill_code_lists
from samefirm.operators.joins import bloom_prefilter
from samefirm.plans.concurrency import Result, run_concurrently
from samefirm.policy import DEFAULT_POLICY, Policy
from samefirm.sources.scratch import Materializer, materialize, temporary_tables
from samefirm.sources.tables import Source, Sources, open_sources


class QuarterPipeline:
    """Composes the operators into a pipeline. Shared tables are computed lazily, and only once.

    A job that saves `decisions`, `master` or `people` assigns the saved table back to the
    attribute, so that downstream tables are derived from it.
    """

    def __init__(
        self,
        sources: Sources,
        policy: Policy = DEFAULT_POLICY,
        keep: Materializer = materialize,
    ):
        self.sources = sources
        self.policy = policy
        self.keep = keep
        self._master = sources.derived.master

    @classmethod
    def open(
        cls, spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
    ) -> Self:
        """Create a pipeline whose shared tables persist until the application exits.

        Use this for jobs that return an unsaved result.
        """
        return cls(open_sources(spark, source), policy)

    @classmethod
    @contextmanager
    def temporary(
        cls, spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
    ) -> Iterator[Self]:
        """Yield a pipeline whose shared tables are dropped when the context exits.

        Use this for jobs that save their results.
        """
        with temporary_tables(spark) as materializer:
            yield cls(open_sources(spark, source), policy, materializer)

    def with_company(self, company: DataFrame) -> Self:
        """Return a new pipeline with the company table replaced and the other sources unchanged."""
        return type(self)(
            self.sources.replacing(company=company), self.policy, self.keep
        )

    def _side_by_side(self, *tasks: Callable[[], Result]) -> tuple[Result, ...]:
        return run_concurrently(self.sources.company.sparkSession, *tasks)

    @cached_property
    def null_domains(self) -> masters.NullDomainEffect:
        """The effect of null-domain rows on Rules 2 and 3."""
        return masters.get_null_domain_effect(self.sources.company, self.policy)

    @cached_property
    def decisions(self) -> DataFrame:
        """The domains covered by Rules 2 and 3, with their selected companies."""
        sources = self.sources
        if sources.derived.decisions is not None:
            return sources.derived.decisions
        return masters.decide_domains(
            sources.company,
            sources.contact,
            sources.person_position,
            self.policy,
            self.keep,
        )

    def master_plan(self) -> DataFrame:
        """Return the master table for one use, skipping materialization to allow column pruning."""
        if self._master is not None:
            return self._master
        company = self.sources.company
        decision_inputs = self._side_by_side(
            lambda: self.decisions, lambda: self.null_domains
        )
        return masters.master_rows(
            company,
            self.keep(masters.filter_effective_decisions(*decision_inputs)),
            self.policy,
        )

    @property
    def master(self) -> DataFrame:
        """The master table, materialized for reuse."""
        if self._master is None:
            self._master = self.keep(self.master_plan())
        return self._master

    @master.setter
    def master(self, saved_df: DataFrame) -> None:
        self._master = saved_df

    @cached_property
    def code_sets(self) -> DataFrame:
        """Each company's industry codes, used to build both the master and sibling code lists."""
        return self.keep(industry_codes.code_sets(self.sources.company_naics))

    def with_codes(self, master: DataFrame) -> DataFrame:
        """Add each company's industry code list to the master rows."""
        return fill_code_lists(
            master, self.code_sets, strip_blank=self.policy.strip_blank_codes
        )

    def master_with_codes(self) -> DataFrame:
        """Return the master table with its code lists for one use, skipping materialization."""
        master, _ = self._side_by_side(self.master_plan, lambda: self.code_sets)
        return master if "naics" in master.columns else self.with_codes(master)

    @cached_property
    def footprint(self) -> DataFrame:
        """The live companies whose domain has a master, with their domain and country."""
        return self.keep(coverage.footprint(self.sources.company, self.master_plan()))

    def footprint_and_sightings(self) -> tuple[DataFrame, coverage.ContactSummary]:
        """Return the footprint and contact summary needed to compute contact counts."""
        markets = self.footprint
        return markets, coverage.summarize_contacts(
            self.sources.contact, self.policy, self.keep, markets
        )

    @cached_property
    def people(self) -> DataFrame:
        """The contact and person counts for each company in the footprint."""
        if self.sources.derived.people is not None:
            return self.sources.derived.people
        inputs = *self.footprint_and_sightings(), self.sources.person_position
        return coverage.people_counts(*inputs, self.policy, self.keep)

    def beside_people(self, task: Callable[[], Result]) -> tuple[Result, DataFrame]:
        """Materialize the master table, then run `task` and compute `people` concurrently."""
        master = self.master
        return run_concurrently(master.sparkSession, task, lambda: self.people)

    def siblings(self, master: DataFrame) -> DataFrame:
        """Return the siblings of the given masters.

        If `sibling_markets` is already materialized, prefilter on it to reduce the shuffle.
        """
        company = self.sources.company
        if "sibling_markets" in vars(self):
            company = bloom_prefilter(
                company, self.sibling_markets, ["primary_domain", "company_country"]
            )
        return propagation.siblings(company, master)

    def records(self, attributes: Sequence[Attribute]) -> tuple[DataFrame, DataFrame]:
        """Return the sibling records and master records for the given attributes."""
        master = self.master_with_codes() if NAICS in attributes else self.master_plan()
        master_records = self.keep(propagation.build_master_records(master, attributes))
        siblings = self.siblings(master_records)
        if NAICS in attributes:
            siblings = fill_code_lists(siblings, self.code_sets, strip_blank=True)
        return (
            self.keep(propagation.build_sibling_records(siblings, attributes)),
            master_records,
        )

    def proposals(self, attributes: Sequence[Attribute]) -> DataFrame:
        """Return the siblings with their proposed new values."""
        return propagation.proposals(*self.records(attributes))

    def deciding_proposals(self, attributes: Sequence[Attribute]) -> DataFrame:
        """Return just enough proposals to distinguish conflicting from non-conflicting values."""
        return shortcuts.deciding_proposals(*self.records(attributes), self.keep)

    def corrections(self, attributes: Sequence[Attribute]) -> DataFrame:
        """Return the sibling-master pairs whose attribute values differ."""
        return propagation.corrections(*self.records(attributes))

    def corrections_for_review(self, attributes: Sequence[Attribute]) -> DataFrame:
        """Return the corrections with the number of people each one affects."""
        return propagation.with_people_counts(
            *self.beside_people(lambda: self.corrections(attributes))
        )

    @cached_property
    def sibling_markets(self) -> DataFrame:
        """The companies in each market (domain and country) that has a master in another country."""
        return self.keep(relations.sibling_markets(self.sources.company, self.master))

    def on_sibling_markets(self, *tasks: Callable[[], Result]) -> tuple[Result, ...]:
        """Materialize `sibling_markets`, then run the tasks that depend on it concurrently."""
        return run_concurrently(self.sibling_markets.sparkSession, *tasks)

    def master_relations(self) -> DataFrame:
        """Return the expected relation edges for each market."""
        edges = self.sources.company_relation
        return relations.master_relations(self.master, self.sibling_markets, edges)

    def sibling_relations(self) -> DataFrame:
        """Return the existing relation edges for each market."""
        return relations.sibling_relations(
            self.sibling_markets, self.sources.company_relation
        )

    def relationship_delivery(self) -> DataFrame:
        """Return all expected edges for the markets that are missing at least one."""
        expected_edges = self.keep(self.master_relations())
        return relations.relationship_delivery(expected_edges, self.sibling_relations())
