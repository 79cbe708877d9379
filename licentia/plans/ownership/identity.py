"""Entity resolution for owners. The export has no person ids, and names can be misspelled or shared.

A mention is a full name on an account. Mentions resolve to the same person if their names match and
they share a context in which a name collision (another person with the same name) is unlikely:

    collision probability = expected collisions in the registry * the context's share of all accounts

A context is the whole registry, an address, a co-owner or a single account. A rare name therefore needs
no further evidence, a common one needs a shared address or co-owner, and an address used by many
accounts is weak evidence. A name one edit away from a more frequent name can match it, with a higher
collision probability. Mentions with different middle initials are always different people.

Mentions are never compared pairwise: those with the same name and context are linked in a star graph.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    greatest,
    inline,
    least,
    length,
    lit,
    md5,
    nullif,
    struct,
    substring,
    to_json,
    upper,
    when,
)

from licentia.functions.text import name_skeleton, without_accents
from licentia.model import ACCOUNT, NAME_PARTS
from licentia.operators.graph import connected_components, star_edges
from licentia.operators.joins import fan_out_join, skew_join, union_by_name
from licentia.operators.similarity import find_single_edit_pairs
from licentia.session import run_concurrently
from licentia.sources.scratch import materialize

# How much more likely another person is to have any name one edit away than exactly the same name.
_VARIANT_PENALTY = 20.0


def resolve_people(
    owners: DataFrame, licenses: DataFrame, max_collision_prob: float = 0.05
) -> DataFrame:
    """Return one row per account and person name, with its resolved ``person_id``.

    ``person_name`` is the person's most frequent spelling and ``person_accounts`` is their account count.
    """
    mentions = materialize(_extract_mentions(owners), "mentions")
    steps = [
        lambda: _generate_aliases(mentions),
        lambda: _build_account_contexts(mentions, owners, licenses),
    ]
    mention_aliases, (contexts, total_accounts) = run_concurrently(
        owners.sparkSession, lambda step: step(), steps
    )
    collision_prob = (col("namesakes") * col("accounts") / total_accounts).alias(
        "chance"
    )
    candidates = materialize(
        _build_match_candidates(
            mention_aliases, contexts, total_accounts, max_collision_prob
        )
        .filter(col("context") != concat(lit("person:"), "name"))
        .select("mention", "alias", "context", "initial", collision_prob)
        .filter(col("chance") <= max_collision_prob),
        "sightings",
    )
    components = connected_components(
        star_edges(_impute_middle_initials(candidates), "mention")
    )
    resolved = materialize(
        mentions.join(
            components.withColumnRenamed("node", "mention"), "mention", "left"
        ).select(
            ACCOUNT, "full_name", coalesce("component", "mention").alias("person_id")
        ),
        "people",
    )
    spelling_counts = resolved.groupBy("person_id", "full_name").count()
    sort_key = when(
        col("count").isNotNull(),
        struct(-col("count"), -length("full_name"), "full_name"),
    )
    persons = (
        union_by_name(spelling_counts, resolved.select("person_id", ACCOUNT).distinct())
        .groupBy("person_id")
        .agg(
            F.min(sort_key)["full_name"].alias("person_name"),
            count(ACCOUNT).alias("person_accounts"),
        )
    )
    return skew_join(resolved, persons, ["person_id"])


def _extract_mentions(owners: DataFrame) -> DataFrame:
    """Return one row per account and person name, with name parts normalized for case, accents and punctuation."""
    last, first, middle = (
        without_accents(name_skeleton(coalesce(col("parts")[part], lit(""))))
        for part in NAME_PARTS
    )
    return (
        owners.filter((col(ACCOUNT) != "") & col("full_name").rlike(r"[\p{L}\p{Nd}]"))
        .groupBy(ACCOUNT, "full_name")
        .agg(F.max(struct(*NAME_PARTS)).alias("parts"))
        .select(
            ACCOUNT,
            "full_name",
            md5(to_json(array(ACCOUNT, "full_name"))).alias("mention"),
            last.alias("last"),
            first.alias("first"),
            nullif(substring(middle, 1, 1), lit("")).alias("initial"),
        )
        .withColumn("name", concat_ws(",", "last", "first"))
    )


def _generate_aliases(mentions: DataFrame) -> DataFrame:
    """Return one row per mention and ``alias`` it can match on, with the expected collisions (``namesakes``).

    Collisions are estimated from how many other distinct names share the last name and the first name,
    so a person with many accounts doesn't inflate their own name's frequency. Each additional middle
    initial seen with the name adds one confirmed collision. A missing name part acts as a wildcard.
    """
    names = materialize(
        mentions.groupBy("name", "last", "first").agg(
            count("*").alias("uses"),
            greatest(count_distinct("initial") - 1, lit(0)).alias("proven"),
        ),
        "names",
    )
    total_names = names.count() or 1
    scored = names
    expected_collisions = lit(float(total_names))
    for part in ("last", "first"):
        scored = skew_join(
            scored, names.groupBy(part).agg(count("*").alias(f"with_{part}")), [part]
        )
        expected_collisions *= when(col(part) == "", 1.0).otherwise(
            (col(f"with_{part}") - 0.5) / total_names
        )
    scored = materialize(
        scored.select(
            "name", "uses", (expected_collisions + col("proven")).alias("namesakes")
        ),
        "rated-names",
    )

    pairs = find_single_edit_pairs(names.select("name"))
    for side in ("a", "b"):
        name_stats = scored.select(
            col("name").alias(f"name_{side}"),
            struct("uses", "name", "namesakes").alias(side),
        )
        pairs = skew_join(pairs, name_stats, [f"name_{side}"])
    variants = (
        pairs.groupBy(least("a", "b").alias("slip"))
        .agg(F.max(greatest("a", "b")).alias("meant"))
        .select(
            "slip.name",
            col("meant.name").alias("alias"),
            (greatest("slip.namesakes", "meant.namesakes") * _VARIANT_PENALTY).alias(
                "namesakes"
            ),
        )
    )
    aliases = scored.select(
        "name", col("name").alias("alias"), "namesakes"
    ).unionByName(variants)
    return materialize(
        skew_join(
            mentions.select(ACCOUNT, "mention", "name", "initial"), aliases, ["name"]
        ),
        "claims",
    )


def _build_account_contexts(
    mentions: DataFrame, owners: DataFrame, licenses: DataFrame
) -> tuple[DataFrame, int]:
    """Return each account's shared addresses and owners, and the total number of accounts with a mention.

    The ``accounts`` column holds the number of accounts that share the context.
    """

    def extract_contexts(df: DataFrame, context_type: str, value: Column) -> DataFrame:
        return df.filter(value != "").select(
            ACCOUNT, concat(lit(f"{context_type}:"), value).alias("context")
        )

    all_contexts = union_by_name(
        extract_contexts(licenses, "address", upper("address")),
        extract_contexts(mentions, "person", col("name")),
        extract_contexts(owners, "company", upper("legal_entity_owner")),
    ).distinct()
    shared_contexts = (
        all_contexts.groupBy("context")
        .agg(count("*").alias("accounts"))
        .filter(col("accounts") > 1)
    )
    return (
        materialize(skew_join(all_contexts, shared_contexts, ["context"]), "contexts"),
        mentions.select(ACCOUNT).distinct().count(),
    )


def _build_match_candidates(
    mention_aliases: DataFrame,
    contexts: DataFrame,
    total_accounts: int,
    max_collision_prob: float,
) -> DataFrame:
    """Pair each mention alias with every context in which it could match another mention with that alias.

    An alias that is rare across the registry needs no other context. For the rest, the account with the
    most contexts (the hub) is joined only to the contexts of the alias's other accounts (the spokes).
    This avoids replicating a very large account's contexts for each of its owners.
    """
    default_contexts = [
        (lit("registry"), total_accounts),
        (concat(lit("account:"), ACCOUNT), 1),
    ]
    default_structs = (
        struct(context.alias("context"), lit(size).alias("accounts"))
        for context, size in default_contexts
    )
    with_context_counts = skew_join(
        mention_aliases, contexts.groupBy(ACCOUNT).count(), [ACCOUNT]
    )
    hubs = (
        with_context_counts.groupBy("alias")
        .agg(
            F.max(struct("count", ACCOUNT))[ACCOUNT].alias("hub"),
            F.max("namesakes").alias("most"),
        )
        .filter(col("most") > max_collision_prob)
    )
    spokes = materialize(
        skew_join(mention_aliases, hubs, ["alias"]).filter(col(ACCOUNT) != col("hub")),
        "spokes",
    )
    spoke_candidates = fan_out_join(spokes, contexts, [ACCOUNT])
    hub_keys = spoke_candidates.select(
        col("hub").alias(ACCOUNT), "alias", "context"
    ).distinct()
    hub_candidates = skew_join(
        skew_join(hub_keys, contexts, [ACCOUNT, "context"]),
        mention_aliases,
        [ACCOUNT, "alias"],
    )
    return union_by_name(
        mention_aliases.select("*", inline(array(*default_structs))),
        spoke_candidates,
        hub_candidates,
    )


def _impute_middle_initials(candidates: DataFrame) -> DataFrame:
    """Fill in missing middle initials so that a mention without one can't link two different people.

    Among the mention's contexts with exactly one distinct initial, use the one with the lowest collision probability.
    """
    blocking_keys = ["alias", "context"]
    unambiguous_initials = (
        candidates.groupBy(*blocking_keys)
        .agg(
            when(F.min("initial") == F.max("initial"), F.min("initial")).alias(
                "offered"
            )
        )
        .dropna()
    )
    imputed_initials = (
        skew_join(
            candidates.filter(col("initial").isNull()),
            unambiguous_initials,
            blocking_keys,
        )
        .groupBy("mention")
        .agg(F.min(struct("chance", "offered"))["offered"].alias("adopted"))
    )
    return candidates.join(imputed_initials, "mention", "left").select(
        "mention", *blocking_keys, coalesce("initial", "adopted").alias("initial")
    )
