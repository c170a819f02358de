"""Materialized views maintained incrementally from a stream.

Updates can arrive weeks late and more than once, and none may be dropped, so no view uses a
watermark. State holds one small entry per company, update or contact, evenly partitioned by that
key. Start a new store with each quarterly snapshot to discard the old state.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from samefirm.functions.aggregates import unique_value_or_null
from samefirm.functions.values import is_live
from samefirm.operators import changes, coverage, masters, propagation
from samefirm.operators.attributes import ROW_ATTRIBUTES
from samefirm.operators.joins import semi_join, anti_join, union_by_name
from samefirm.operators.masters import DOMAIN_KEY
from samefirm.policy import DEFAULT_POLICY, Policy
from samefirm.session import RECOMMENDED_SETTINGS, STATE_STORE_PROVIDER_KEY, unless_set
from samefirm.sources.scratch import materialize, temporary_tables
from samefirm.sources.store import Store
from samefirm.streaming.tables import BucketedLookupTable, CountTable, UpsertTable

MICROSECONDS_PER_DAY = 24 * 60 * 60 * 1_000_000


class IncrementalView(ABC):
    """Base class for views that apply a change stream to a saved result exactly once."""

    def __init__(self, store: Store, name: str, stream_df: DataFrame):
        self._store = store
        self._name = name
        self._stream = stream_df

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query; `trigger` is passed to `DataStreamWriter.trigger`.

        State is unbounded, so it is kept in RocksDB unless the session sets another provider.
        """
        writer = (
            self._stream.writeStream.outputMode("update")
            .option(
                "checkpointLocation",
                f"{self._store.folder.path}/_progress/{self._name}",
            )
            .foreachBatch(self.apply)
        )
        with unless_set(
            self._store.spark,
            STATE_STORE_PROVIDER_KEY,
            RECOMMENDED_SETTINGS[STATE_STORE_PROVIDER_KEY],
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the saved result. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the view's current result."""


class CompanyState(IncrementalView):
    """The latest record per company. Deletes remain as tombstones so late updates cannot undo them."""

    def __init__(self, updates_df: DataFrame, store: Store):
        super().__init__(store, "company_state", changes.get_latest_edits(updates_df))
        self._table = UpsertTable(
            store, self._name, self._stream.schema, ["company_id"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._table.read()


class DistinctCounts(IncrementalView):
    """Exact counts, per `keys`, of distinct `id_column` values that have ever met each condition.

    An ID is counted in the first batch where it meets the condition, that is, when the current
    batch timestamp is its only matching timestamp. Unlike `dropDuplicates`, this aggregation
    combines duplicates before the shuffle, so a heavily duplicated row cannot overload one task.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        stream_df: DataFrame,
        id_column: str,
        keys: Sequence[str],
        conditions: Mapping[str, Column],
    ):
        batch_time = F.current_timestamp()
        first_seen_df = (
            stream_df.withColumns(
                {
                    metric: F.when(condition, batch_time)
                    for metric, condition in conditions.items()
                }
            )
            .groupBy(id_column, *keys)
            .agg(*[unique_value_or_null(metric).alias(metric) for metric in conditions])
            .withColumns({metric: F.col(metric) == batch_time for metric in conditions})
        )
        super().__init__(store, name, first_seen_df)
        self._keys, self._tests = keys, list(conditions)
        self._table = CountTable(store, name, self._increase(self._stream).schema, keys)

    def _increase(self, first_seen_df: DataFrame) -> DataFrame:
        count_exprs = [F.count_if(metric).alias(metric) for metric in self._tests]
        return first_seen_df.groupBy(*self._keys).agg(*count_exprs)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.add(self._increase(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self._table.read()


class MarketContacts(DistinctCounts):
    """Distinct counts of valid contacts, total and senior, per domain and country."""

    def __init__(
        self, contact: DataFrame, store: Store, policy: Policy = DEFAULT_POLICY
    ):
        valid_df = coverage.valid_contacts(contact, policy).filter(
            F.isnotnull("domain")
        )
        conditions = {"contacts": F.lit(True), "senior_contacts": F.col("senior")}
        super().__init__(
            store,
            "market_contacts",
            valid_df,
            "contactid",
            coverage.MARKET_KEYS,
            conditions,
        )


class DailyUpdates(DistinctCounts):
    """Counts of updates, deletes and updates more than a day late, per UTC date and country."""

    def __init__(self, updates_df: DataFrame, store: Store):
        changed_micros = F.unix_micros("changed_at")
        received_micros = F.unix_micros("received_at")
        utc_date = F.date_from_unix_date(
            F.floor(changed_micros / MICROSECONDS_PER_DAY).cast("int")
        )
        conditions = {
            "updates": F.lit(True),
            "deletes": changes.is_deletion(),
            "late_updates": received_micros - changed_micros > MICROSECONDS_PER_DAY,
        }
        dated_df = updates_df.withColumn("change_date", utc_date)
        group_keys = ["change_date", "company_country"]
        super().__init__(
            store, "daily_updates", dated_df, "update_id", group_keys, conditions
        )


class DriftAlerts(IncrementalView):
    """Appends an alert for each value in a static master table that an update conflicts with."""

    _SALTS = 256

    def __init__(self, updates_df: DataFrame, store: Store, master: DataFrame):
        # Deduplicate on a salted key first so a heavily duplicated update cannot overload one task.
        deduplicated_df = (
            updates_df.filter(~changes.is_deletion() & is_live())
            .withColumn("salt", F.spark_partition_id() % self._SALTS)
            .dropDuplicates(["update_id", "salt"])
            .dropDuplicates(["update_id"])
        )
        super().__init__(store, "drift_alerts", deduplicated_df)
        self._offered = materialize(
            propagation.build_master_records(master, ROW_ATTRIBUTES)
        )

    def _alerts(self, updates_df: DataFrame) -> DataFrame:
        id_columns = ["update_id", "company_id", "company_country", "changed_at"]
        siblings_df = propagation.siblings(updates_df, self._offered)
        sibling_records_df = propagation.build_sibling_records(
            siblings_df, ROW_ATTRIBUTES, id_columns
        )
        proposals_df = propagation.proposals(sibling_records_df, self._offered)
        return proposals_df.select(
            "update_id",
            "attribute",
            F.col("new_value").alias("master_value"),
            "company_id",
            "primary_domain",
            "company_country",
            "changed_at",
        ).distinct()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so its joins use adaptive query execution, which streaming lacks.
        with temporary_tables(self._store.spark) as materialize_temp:
            self._store.save(
                self._name, self._alerts(materialize_temp(batch_df)), version=batch_id
            )

    def read(self) -> DataFrame:
        batch_paths = self._store.versions(self._name).values()
        if not batch_paths:
            return self._alerts(self._store.read(self._stream.schema, []))
        return self._store.spark.read.parquet(*batch_paths)


class DomainOutcomes(IncrementalView):
    """Maintains each domain's rule outcome, recomputing only the domains affected by a batch.

    The snapshot is bucketed by company and by domain, so a batch reads only the buckets it needs.
    """

    _MEMBER = ("company_id", "primary_domain", "company_country", "company_status")

    def __init__(
        self,
        updates_df: DataFrame,
        store: Store,
        company: DataFrame,
        policy: Policy = DEFAULT_POLICY,
    ):
        latest_updates_df = changes.get_latest_edits(updates_df).select(
            *self._MEMBER, "deleted"
        )
        super().__init__(store, "domain_outcomes", latest_updates_df)
        self._policy = policy
        snapshot_df = company.select(*self._MEMBER).dropna(subset=DOMAIN_KEY).distinct()
        self._by_company = BucketedLookupTable(
            store, "snapshot_by_company", snapshot_df, "company_id"
        )
        self._by_domain = BucketedLookupTable(
            store, "snapshot_by_domain", snapshot_df, "primary_domain"
        )
        self._edits = UpsertTable(
            store, "domain_members", latest_updates_df.schema, ["company_id"]
        )
        initial_df = masters.domain_outcomes(snapshot_df, policy)
        self._outcomes = UpsertTable(store, self._name, initial_df.schema, DOMAIN_KEY)
        self._outcomes.start_from(initial_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        saved_batch_df = self._edits.upsert(batch_df, batch_id)
        previous_df = union_by_name(
            [
                self._by_company.look_up(saved_batch_df),
                self._edits.read(before_batch=batch_id),
            ]
        )
        latest_updates_df = self._edits.read()
        with temporary_tables(self._store.spark) as materialize_temp:
            affected_domains_df = materialize_temp(
                changes.affected_domains(previous_df, saved_batch_df).dropna()
            )
            unchanged_df = anti_join(
                self._by_domain.look_up(affected_domains_df),
                latest_updates_df,
                ["company_id"],
            )
            members_df = union_by_name(
                [
                    unchanged_df,
                    semi_join(
                        latest_updates_df.filter(~F.col("deleted")),
                        affected_domains_df,
                        DOMAIN_KEY,
                    ),
                ]
            )
            outcomes_df = masters.domain_outcomes(members_df, self._policy)
            outcome_changes_df = affected_domains_df.join(
                outcomes_df, DOMAIN_KEY, "left"
            )
            self._outcomes.upsert(
                outcome_changes_df, batch_id, delete=F.isnull("outcome")
            )

    def read(self) -> DataFrame:
        return self._outcomes.read()
