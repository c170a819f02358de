"""Entity resolution: find and merge company ids that refer to the same legal entity.

A legal entity belongs to one country, so companies in different countries are never merged. Within
a country, companies are blocked on name, on host and person, or on host and similar name. `linkage`
scores the candidate pairs, and the connected components of the matches become entities.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samefirm.functions import values
from samefirm.functions.text import canonical_domain, comparable_name
from samefirm.models.linkage import EQUAL, with_match_probability
from samefirm.operators.graph import connected_components
from samefirm.operators.joins import (
    fan_out_join,
    semi_join,
    bloom_split,
    bloom_prefilter,
    sparse_join,
    skew_join,
    union_by_name,
)
from samefirm.operators.ordering import first_row_per_group
from samefirm.operators.similarity import edit_distance_self_join
from samefirm.sources.schemas import COMPANY_ATTRIBUTES
from samefirm.sources.scratch import Materializer, materialize
from samefirm.sources.tables import Sources

# Maximum Levenshtein distance for two names to have the agreement level "near".
MAX_NAME_EDIT_DISTANCE = 2

# Source table and column for each kind of association that companies can share.
ASSOCIATION_SOURCES = {
    "codes": ("company_naics", "naics"),
    "persons": ("person_position", "person_id"),
    "relations": ("company_relation", "relationship_company_domain"),
}

_TEXT_FIELDS = ("name", "host")
_MEMBER = ("block", "shape", "lot", "company_id")
_PAIR_COLUMNS = ["a", "b"]


def _select_best_records(company: DataFrame) -> DataFrame:
    """Select each company's best row, with its `standing` (0 is best) and normalised `host` and `name`."""
    status_rank = (
        F.when(values.is_whitelisted(), 0).when(values.is_active(), 1).otherwise(2)
    )
    records = company.select(
        "company_id", *COMPANY_ATTRIBUTES, status_rank.alias("standing")
    )
    order_by = [
        "standing",
        *[F.asc_nulls_last(column) for column in COMPANY_ATTRIBUTES],
    ]
    normalised = {
        "country": F.col("company_country"),
        "host": canonical_domain("primary_domain"),
        "name": comparable_name("primary_name"),
    }
    best_records = first_row_per_group(records, ["company_id"], order_by)
    return best_records.withColumns(
        {key: F.nullif(text, F.lit("")) for key, text in normalised.items()}
    )


def _get_associations(sources: Sources) -> DataFrame:
    """Return each company's distinct associations, with the type in `kind` and the value in `tie`."""
    associations = union_by_name(
        sources.table(table).select(
            "company_id",
            F.lit(kind).alias("kind"),
            F.col(column).cast("string").alias("tie"),
        )
        for kind, (table, column) in ASSOCIATION_SOURCES.items()
    )
    return associations.filter(F.col("tie") != "").distinct()


def _build_match_profiles(records: DataFrame, associations: DataFrame) -> DataFrame:
    """Build the comparison profile of each company that has a country.

    A profile holds the name and host, their frequencies, and the association count per kind. `shape`
    is a hash of which fields are populated. `lot` is a hash of their values, used instead of the id
    as the sort key wherever companies need a deterministic order.
    """
    profiles = records.select("company_id", "country", "name", "host").dropna(
        subset=["country"]
    )
    for field in _TEXT_FIELDS:
        value_counts = records.groupBy("country", field).agg(
            F.count("*").alias(f"{field}_bearers")
        )
        profiles = skew_join(profiles, value_counts, ["country", field], "left")
    kind_counts = [
        F.count_if(F.col("kind") == kind).alias(kind) for kind in ASSOCIATION_SOURCES
    ]
    association_stats = associations.groupBy("company_id").agg(
        F.count("*").alias("ties"),
        F.bit_xor(F.xxhash64("kind", "tie")).alias("lot"),
        *kind_counts,
    )
    presence_flags = [
        *map(F.isnotnull, _TEXT_FIELDS),
        *[F.col(kind) > 0 for kind in ASSOCIATION_SOURCES],
    ]
    hashes = {
        "shape": F.xxhash64(*presence_flags),
        "lot": F.xxhash64("country", *_TEXT_FIELDS, *presence_flags, "lot"),
    }
    return (
        profiles.join(association_stats, "company_id", "left")
        .fillna(0)
        .withColumns(hashes)
    )


def _find_similar_names(profiles: DataFrame, materializer: Materializer) -> DataFrame:
    """Find similar name pairs (`spellings`) per country and host, and return profiles with either name."""
    market_keys = ["country", "host"]
    names = (
        profiles.select(*market_keys, F.col("name").alias("text")).dropna().distinct()
    )
    multi_name_markets = names.groupBy(*market_keys).count().filter(F.col("count") > 1)
    name_pairs = edit_distance_self_join(
        semi_join(names, multi_name_markets, market_keys),
        market_keys,
        MAX_NAME_EDIT_DISTANCE,
        keep=materializer,
    )
    spellings = F.array("text_a", "text_b")
    variants = materializer(
        name_pairs.select(
            *market_keys,
            spellings.alias("spellings"),
            F.explode(spellings).alias("name"),
        )
    )
    join_keys = [*market_keys, "name"]
    return fan_out_join(
        bloom_prefilter(profiles, variants, join_keys), variants, join_keys
    )


def _build_blocks(
    profiles: DataFrame, associations: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return the members of each `block`, a blocking key shared by two or more companies.

    The coarsest blocks share a name, a host and a similar name, or a host and a person. Each is
    subdivided by every association kind in turn. Any two companies that share a block therefore
    also share one whose members all agree on every field that those two agree on.
    """

    def assign_blocks(
        df: DataFrame, keys: list[str], shape: Column | str = "shape"
    ) -> DataFrame:
        block_id = F.xxhash64(F.lit(" ".join(keys)), *keys)
        return (
            df.dropna(subset=keys)
            .select(block_id, shape, "lot", "company_id")
            .toDF(*_MEMBER)
        )

    def deduplicate_blocks(df: DataFrame) -> DataFrame:
        """Drop singleton blocks and keep one block per distinct set of members."""
        df = materializer(df)
        members_hash = F.bit_xor(F.xxhash64("company_id")).alias("crew")
        block_stats = df.groupBy("block").agg(F.count("*").alias("size"), members_hash)
        by_membership = block_stats.filter("size > 1").groupBy("size", "crew")
        unique_blocks = materializer(
            by_membership.agg(F.min("block").alias("block")).drop("crew")
        )
        return materializer(
            skew_join(
                bloom_prefilter(df, unique_blocks, ["block"]), unique_blocks, ["block"]
            )
        )

    def join_associations(df: DataFrame, kind: str) -> DataFrame:
        prefiltered = bloom_prefilter(
            associations.filter(F.col("kind") == kind), df, ["company_id"]
        )
        return fan_out_join(prefiltered, df, ["company_id"])

    shape_name_hash = F.xxhash64("shape", "name")
    coarse_blocks = [
        assign_blocks(profiles, ["country", "name"]),
        assign_blocks(profiles, ["country", "name", "host"]),
        assign_blocks(
            _find_similar_names(profiles, materializer),
            ["country", "host", "spellings"],
            shape_name_hash,
        ),
        assign_blocks(
            join_associations(profiles, "persons"), ["country", "host", "tie"]
        ),
    ]
    blocks = deduplicate_blocks(union_by_name(coarse_blocks))
    for kind in ASSOCIATION_SOURCES:
        sub_blocks = assign_blocks(
            join_associations(blocks.filter("size > 2"), kind), ["block", "kind", "tie"]
        )
        blocks = deduplicate_blocks(blocks.select(*_MEMBER).union(sub_blocks))
    return blocks


def _generate_candidate_pairs(
    profiles: DataFrame, associations: DataFrame, materializer: Materializer
) -> DataFrame:
    """Pair each block member with the block's representative (first member) of every `shape`.

    Consider two matching companies and the block for all fields they agree on. Each matches the
    representative of the other's shape at least as well, as do the two representatives. They thus
    resolve to the same entity, even though a block of any size has at most 32 pairs per member.
    """
    blocks = _build_blocks(profiles, associations, materializer)
    representative = F.min(F.struct("lot", "company_id"))["company_id"].alias("first")
    pairs = skew_join(
        blocks, blocks.groupBy("block", "shape").agg(representative), ["block"]
    )
    ordered_ids = F.least("first", "company_id"), F.greatest("first", "company_id")
    return (
        pairs.select(*ordered_ids)
        .toDF(*_PAIR_COLUMNS)
        .filter(F.col("a") < F.col("b"))
        .distinct()
    )


def _sample_random_pairs(profiles: DataFrame, country_sizes: DataFrame) -> DataFrame:
    """Sample same-country pairs by bucketing on the `lot` hash, averaging two companies per bucket."""
    with_country_size = skew_join(profiles, country_sizes, ["country"])
    pair_ids = [
        F.min_by("company_id", "lot").alias("a"),
        F.max_by("company_id", "lot").alias("b"),
    ]
    buckets = with_country_size.groupBy(
        "country", F.pmod("lot", F.ceil(F.col("count") / 2))
    )
    return (
        buckets.agg(*pair_ids, (F.min("lot") < F.max("lot")).alias("two"))
        .filter("two")
        .drop("two")
    )


def _find_shared_association_kinds(
    pairs: DataFrame, associations: DataFrame
) -> DataFrame:
    """Find the association kinds `shared` by each pair, probing from the side with fewer associations."""
    sides = F.array(
        *[
            F.struct(f"of_{side}.ties", F.col(side).alias("id"))
            for side in _PAIR_COLUMNS
        ]
    )
    ordered_pairs = pairs.select(
        *_PAIR_COLUMNS,
        F.array_min(sides)["id"].alias("fewer"),
        F.array_max(sides)["id"].alias("company_id"),
    )
    smaller_side = bloom_prefilter(
        associations.withColumnRenamed("company_id", "fewer"), ordered_pairs, ["fewer"]
    )
    probes = fan_out_join(smaller_side, ordered_pairs, ["fewer"])
    matches = semi_join(
        probes,
        bloom_prefilter(associations, ordered_pairs, ["company_id"]),
        associations.columns,
    )
    return matches.groupBy(*_PAIR_COLUMNS).agg(F.collect_set("kind").alias("shared"))


def _text_agreement_level(field: str, mismatch_level: Column) -> Column:
    a, b = F.col("of_a"), F.col("of_b")
    return F.when(a[field] == b[field], EQUAL).when(
        a[field] != b[field], mismatch_level
    )


def _association_agreement_level(kind: str) -> Column:
    both_present = F.least(f"of_a.{kind}", f"of_b.{kind}") > 0
    return F.when(F.array_contains("shared", kind), "same").when(
        both_present, "different"
    )


def _compare_pairs(
    pairs: DataFrame,
    profiles: DataFrame,
    associations: DataFrame,
    materializer: Materializer,
) -> DataFrame:
    """Add each pair's agreement level for `name`, `host` and each association kind."""
    with_profiles = pairs
    for side in _PAIR_COLUMNS:
        side_profiles = profiles.select("company_id", F.struct("*")).toDF(
            side, f"of_{side}"
        )
        with_profiles = skew_join(with_profiles, side_profiles, [side])
    with_profiles = materializer(with_profiles)
    is_near_match = F.levenshtein("of_a.name", "of_b.name", MAX_NAME_EDIT_DISTANCE) >= 0
    levels = {
        "name": _text_agreement_level(
            "name", F.when(is_near_match, "near").otherwise("different")
        ),
        "host": _text_agreement_level("host", F.lit("different")),
        **{kind: _association_agreement_level(kind) for kind in ASSOCIATION_SOURCES},
    }
    comparisons = with_profiles.join(
        _find_shared_association_kinds(with_profiles, associations),
        _PAIR_COLUMNS,
        "left",
    ).withColumns(levels)
    return comparisons.select(
        *pairs.columns, *levels, "of_a.name_bearers", "of_a.host_bearers"
    )


def score_pairs(
    sources: Sources, materializer: Materializer = materialize
) -> DataFrame:
    """Return the candidate pairs (`a`, `b`) with their agreement levels and `match_probability`."""
    associations = materializer(_get_associations(sources))
    profiles = materializer(
        _build_match_profiles(
            materializer(_select_best_records(sources.company)), associations
        )
    )
    country_sizes = profiles.groupBy("country").count()
    size = F.col("count").cast("double")
    totals = country_sizes.agg(F.sum(size), F.sum(size * (size - 1) / 2)).first()
    company_count, possible_pairs = (total or 1 for total in totals)
    pairs = union_by_name(
        [
            _generate_candidate_pairs(profiles, associations, materializer).withColumn(
                "candidate", F.lit(True)
            ),
            _sample_random_pairs(profiles, country_sizes).withColumn(
                "candidate", F.lit(False)
            ),
        ]
    )
    comparisons = materializer(
        _compare_pairs(pairs, profiles, associations, materializer)
    )

    avg_country_peers = 2 * possible_pairs / company_count
    name_frequency, host_frequency = (
        F.when(
            F.col(field) == EQUAL, (F.col(f"{field}_bearers") - 1) / avg_country_peers
        )
        for field in _TEXT_FIELDS
    )
    joint_frequency = F.least(name_frequency, F.lit(1.0)) * F.least(
        host_frequency, F.lit(1.0)
    )
    candidates = comparisons.filter("candidate").withColumn(
        "frequency", joint_frequency
    )
    random_pairs = comparisons.filter("NOT candidate")
    return with_match_probability(
        candidates, random_pairs, [*_TEXT_FIELDS, *ASSOCIATION_SOURCES], possible_pairs
    )


def resolve_entities(
    sources: Sources, min_probability: float, materializer: Materializer = materialize
) -> DataFrame:
    """Return each company's `entity_id`, entity size and highest accepted match probability.

    The entity id is the lowest company id in the entity.
    """
    companies = sources.company.select("company_id").distinct()
    links = materializer(
        score_pairs(sources, materializer).filter(
            F.col("match_probability") >= min_probability
        )
    )
    best_links = (
        links.select(
            F.explode(F.array(*_PAIR_COLUMNS)).alias("company_id"), "match_probability"
        )
        .groupBy("company_id")
        .agg(F.max("match_probability").alias("match_probability"))
    )
    entities = connected_components(links.select(*_PAIR_COLUMNS)).withColumnRenamed(
        "node", "company_id"
    )
    return companies.join(
        entities.join(best_links, "company_id"), "company_id", "left"
    ).select(
        "company_id",
        F.coalesce("component", "company_id").alias("entity_id"),
        F.coalesce("size", F.lit(1)).alias("entity_size"),
        "match_probability",
    )


def evaluate_against_reviews(entities: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one row with the `precision` and `recall` of the entities on manually reviewed pairs.

    Each pair counts once and is labelled by majority vote. Pairs with tied or undecided reviews,
    self-pairs and pairs with an unknown company are excluded.
    """
    id_cols = ["company_id_a", "company_id_b"]
    net_votes = F.sum(
        F.when(F.col("same_entity"), 1).when(~F.col("same_entity"), -1)
    ).alias("votes")
    labelled_pairs = reviews.distinct().groupBy(
        F.least(*id_cols).alias("a"), F.greatest(*id_cols).alias("b")
    )
    labelled_pairs = labelled_pairs.agg(net_votes).filter("a < b AND votes != 0")
    for side in _PAIR_COLUMNS:
        entity_lookup = entities.select("company_id", "entity_id").toDF(
            side, f"entity_{side}"
        )
        labelled_pairs = skew_join(labelled_pairs, entity_lookup, [side])
    predicted_match = F.col("entity_a") == F.col("entity_b")
    actual_match = F.col("votes") > 0
    return labelled_pairs.agg(
        F.count("*").alias("reviewed_pairs"),
        F.try_divide(
            F.count_if(predicted_match & actual_match), F.count_if(predicted_match)
        ).alias("precision"),
        F.try_divide(
            F.count_if(predicted_match & actual_match), F.count_if(actual_match)
        ).alias("recall"),
    )


def _build_golden_records(members: DataFrame) -> DataFrame:
    """Build each entity's golden record, taking each attribute from the best-ranked usable value."""
    validity_checks = {
        "primary_domain": F.col("primary_domain") == F.col("host"),
        "primary_name": F.isnotnull("name"),
        "employee_count": values.usable_employee_count().isNotNull(),
        "actual_revenue": values.revenue_millions().isNotNull(),
        "logo_url": values.usable_logo().isNotNull(),
    }

    def select_best_value(column: str) -> Column:
        is_invalid = ~validity_checks.get(column, F.lit(True)).eqNullSafe(True)
        sort_key = F.struct(is_invalid, F.isnull(column), "standing", "company_id")
        return F.min_by(column, sort_key).alias(column)

    golden_record = F.struct(*map(select_best_value, COMPANY_ATTRIBUTES))
    return members.groupBy("entity_id").agg(golden_record.alias("golden"))


def _remap_company_ids(df: DataFrame, id_mapping: DataFrame) -> DataFrame:
    joined = sparse_join(df, id_mapping, ["company_id"])
    remapped = joined.withColumn("company_id", F.coalesce("entity_id", "company_id"))
    return remapped.select(*df.columns)


def merge_entities(sources: Sources, entities: DataFrame) -> dict[str, DataFrame]:
    """Return the four tables that contain company ids, with each id remapped to its entity id.

    All location rows are retained. Those with the domain and country a company was matched on take
    the entity's golden record values, so merged duplicates can no longer be conflicting masters.
    """
    id_mapping = entities.filter(F.col("entity_size") > 1).select(
        "company_id", "entity_id"
    )
    location_keys = ["company_id", "primary_domain", "company_country"]
    maybe_affected, unaffected = bloom_split(
        sources.company, id_mapping, ["company_id"]
    )
    members = _select_best_records(maybe_affected).join(id_mapping, "company_id")
    golden_records = skew_join(
        members, _build_golden_records(members), ["entity_id"]
    ).select(*location_keys, "golden")
    merged_attributes = {
        column: F.when(F.isnull("golden"), F.col(column)).otherwise(
            F.col("golden")[column]
        )
        for column in COMPANY_ATTRIBUTES
    }
    company = skew_join(
        maybe_affected, golden_records, location_keys, "left", nulls_match=True
    ).withColumns(merged_attributes)
    company = skew_join(company.drop("golden"), id_mapping, ["company_id"], "left")
    company = company.withColumn("company_id", F.coalesce("entity_id", "company_id"))
    return {
        "company": unaffected.unionByName(company.drop("entity_id")),
        **{
            name: _remap_company_ids(sources.table(name), id_mapping)
            for name, _ in ASSOCIATION_SOURCES.values()
        },
    }
