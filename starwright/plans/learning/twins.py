"""Detect duplicate accounts with a record linkage model trained on manually confirmed merges."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.text import (
    PLACEHOLDERS,
    match_form,
    null_if_in,
    normalize_email,
    usable_phone,
)
from starwright.models.record_linkage import (
    ComparisonField,
    exact_match_pairs,
    compare_pairs,
    find_best_matches,
    fuzzy_match_pairs,
    sorted_neighbourhood_pairs,
)
from starwright.operators.graphs import label_components, parent_links
from starwright.operators.relational import union_by_name
from starwright.sources.scratch import materialize
from starwright.sources.store import Store
from starwright.sources.tables import ACCOUNTS

MIN_MATCH_SCORE = 0.3
MAX_EDIT_DISTANCE = 2


def _drop_last_word(text: Column) -> Column:
    """Drop the last word, such as a company's legal suffix or a street type."""
    return F.regexp_replace(text, r" [^ ]*+\z", "")


def _is_within_edit_distance(left: Column, right: Column) -> Column:
    return F.levenshtein(left, right, MAX_EDIT_DISTANCE) >= 0


def _is_similar_name(left: Column, right: Column) -> Column:
    return _is_within_edit_distance(left, right) | (
        F.substring_index(left, " ", 2) == F.substring_index(right, " ", 2)
    )


def _is_same_domain(left: Column, right: Column) -> Column:
    return F.substring_index(left, "@", -1) == F.substring_index(right, "@", -1)


MATCH_FIELDS = (
    ComparisonField("name", _is_similar_name),
    ComparisonField("email", _is_same_domain),
    ComparisonField("phone", _is_within_edit_distance),
    ComparisonField(
        "street", lambda left, right: _drop_last_word(left) == _drop_last_word(right)
    ),
    ComparisonField("city"),
)


def match_duplicate_accounts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Propose each account's most likely duplicate, if it scores at least ``MIN_MATCH_SCORE``.

    An account with a confirmed merge is scored by a model trained without its group's merges. Writes
    ``proposals``; ``quality``, with metrics on those held-out merges; and ``review``, with the proposals
    that are still unconfirmed.
    """
    records = materialize(_normalize_accounts(ACCOUNTS.read(spark, source)), "records")
    comparisons = materialize(
        compare_pairs(
            _generate_candidate_pairs(records), records, "account_id", MATCH_FIELDS
        ),
        "comparisons",
    )
    matches = find_best_matches(comparisons, MATCH_FIELDS)
    matches = matches.where(F.col("score") >= MIN_MATCH_SCORE).withColumnsRenamed(
        {"id": "account_id", "other_id": "match_id"}
    )
    match_groups = records.select(
        F.col("account_id").alias("match_id"), F.col("known_group").alias("match_group")
    )
    proposals = records.join(
        matches.join(match_groups, "match_id"), "account_id", "left"
    ).select(
        "account_id",
        "is_labelled",
        "match_id",
        "score",
        F.isnotnull("known_group").alias("in_known_group"),
        F.coalesce(F.col("known_group") == F.col("match_group"), F.lit(False)).alias(
            "is_confirmed"
        ),
    )
    with Store(spark, output).commit() as commit:
        proposals = commit.replace("proposals", proposals)
        unconfirmed = proposals.where(F.isnotnull("match_id") & ~F.col("is_confirmed"))
        commit.replace("review", unconfirmed.select("account_id", "match_id", "score"))
        commit.replace("quality", _compute_match_metrics(proposals))
    return proposals.select("account_id", "is_labelled", "match_id", "score")


def _normalize_accounts(accounts: DataFrame) -> DataFrame:
    """Normalize the match fields and add ``known_group``, each account's connected component of confirmed merges."""
    merges = parent_links(accounts, "account_id", "merged_into").where(
        F.col("node") != F.col("parent")
    )
    endpoints = merges.select(
        F.posexplode(F.array("parent", "node")).alias("end", "account_id")
    )
    nodes = endpoints.groupBy("account_id").agg(
        (F.max("end") == 1).alias("is_labelled")
    )
    groups = label_components(nodes, "account_id", merges, "known_group")
    return accounts.join(groups, "account_id", "left").select(
        "account_id",
        F.coalesce("is_labelled", F.lit(False)).alias("is_labelled"),
        "known_group",
        normalize_email("email").alias("email"),
        usable_phone("phone").alias("phone"),
        *(
            null_if_in(match_form(name), *PLACEHOLDERS).alias(name)
            for name in ("name", "street", "city")
        ),
    )


def _generate_candidate_pairs(records: DataFrame) -> DataFrame:
    """Generate candidate pairs. Only sorted neighbourhood blocking depends on how far apart two duplicates sort."""
    blocking_keys = [
        ("email",),
        ("phone",),
        ("name",),
        *combinations([field.name for field in MATCH_FIELDS], 2),
    ]
    return union_by_name(
        [
            sorted_neighbourhood_pairs(records, "account_id", _sort_keys()),
            exact_match_pairs(records, "account_id", blocking_keys),
            fuzzy_match_pairs(records, "account_id", "name", MAX_EDIT_DISTANCE),
        ]
    )


def _sort_keys() -> dict[str, Column]:
    """Return sort keys that each make different kinds of duplicate adjacent; the other fields break ties."""
    name, email = F.col("name"), F.col("email")
    leading_keys = {
        "name": name,
        "name_backwards": F.reverse(name),
        "email_domain": F.reverse(email),
        "phone": F.col("phone"),
        "street": _drop_last_word(F.col("street")),
        "city": F.col("city"),
    }
    tiebreak = F.concat_ws("\t", name, email, "phone", "street")
    return {
        key_name: F.concat(value, F.lit("\t"), tiebreak)
        for key_name, value in leading_keys.items()
    }


def _compute_match_metrics(proposals: DataFrame) -> DataFrame:
    is_labelled = F.col("is_labelled")
    is_ungrouped = ~F.col("in_known_group")
    return proposals.agg(
        F.count_if(is_labelled).alias("labelled_accounts"),
        F.avg(F.when(is_labelled, F.col("is_confirmed").cast("int"))).alias(
            "share_found"
        ),
        F.count_if(is_ungrouped).alias("ungrouped_accounts"),
        F.avg(F.when(is_ungrouped, F.isnotnull("match_id").cast("int"))).alias(
            "share_proposed"
        ),
    )
