"""Detect duplicate member records through identity resolution and fuzzy name matching."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubstats.functions.numbers import null_to_zero
from clubstats.functions.text import normalize_name, digits, folded
from clubstats.operators.graphs import connected_components
from clubstats.operators.ordered import lead_value, group_and_sort, position
from clubstats.operators.skew import explode_range, lookup
from clubstats.plans.lineage import materialize

# An identifier shared by more records than this is treated as a placeholder, such as a dummy phone number.
MAX_RECORDS_PER_IDENTIFIER = 20

# Entered by the front desk when the birth date is unknown.
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)


def resolve_identities(
    members: DataFrame, max_records_per_identifier: int = MAX_RECORDS_PER_IDENTIFIER
) -> DataFrame:
    """Assign each member a ``person_id``, grouping records connected by email, national id or phone number.

    Records that share an identifier are linked to the lowest member id among them, rather than pairwise.
    """
    normalized = F.array(folded("email"), folded("national_id"), digits("phone"))
    identifiers = members.select(
        "member_id", F.posexplode(normalized).alias("kind", "value")
    ).dropna()
    shared_identifiers = (
        identifiers.groupBy("kind", "value")
        .agg(F.min("member_id").alias("first_sharer"), F.count("*").alias("n_sharers"))
        .where(F.col("n_sharers").between(2, max_records_per_identifier))
    )
    edges = lookup(identifiers, shared_identifiers, ["kind", "value"], "inner").select(
        "member_id", "first_sharer"
    )
    duplicate_records = connected_components(edges).toDF("member_id", "person_id")
    duplicate_counts = duplicate_records.groupBy("person_id").count()
    resolved = members.join(duplicate_records, "member_id", "left").select(
        "member_id", F.coalesce("person_id", "member_id").alias("person_id")
    )
    return lookup(resolved, duplicate_counts, ["person_id"]).select(
        "member_id", "person_id", (null_to_zero("count") + 1).alias("n_records")
    )


def find_similar_names(members: DataFrame) -> DataFrame:
    """Return member pairs with the same birth date and normalized names within edit distance 1.

    Distinct spellings are matched first. Members are numbered within each spelling, so a member's
    matches form a range of row numbers. This generates only pairs that belong in the result, and
    distributes a common spelling across tasks to avoid skew.
    """
    spelling_keys = ["birth_date", "name"]
    normalized = members.where(F.col("birth_date") != PLACEHOLDER_BIRTH_DATE).select(
        "member_id", "birth_date", normalize_name("member_name").alias("name")
    )
    numbered = materialize(
        group_and_sort(
            materialize(normalized).where(F.col("name") != ""),
            spelling_keys,
            ["member_id"],
        )
        .with_running(number=position(), next_member=lead_value("member_id"))
        .rows
    )
    spellings = numbered.where(F.isnull("next_member")).select(
        *spelling_keys,
        F.col("member_id").alias("spelling_id"),
        F.col("number").alias("n_members")
    )
    exact_matches = spellings.where(F.col("n_members") > 1).select(
        *spelling_keys,
        F.col("name").alias("other_name"),
        F.col("n_members").alias("n_others")
    )
    matched = numbered.join(
        exact_matches.unionByName(_find_single_edit_pairs(spellings)), spelling_keys
    )
    names_differ = F.col("name") != F.col("other_name")
    first_match_number = F.when(names_differ, 1).otherwise(F.col("number") + 1)
    other_members = numbered.select("birth_date", "name", "number", "member_id").toDF(
        "birth_date", "other_name", "other_number", "other_id"
    )
    return (
        explode_range(matched, first_match_number, F.col("n_others"), "other_number")
        .join(other_members, ["birth_date", "other_name", "other_number"], "left")
        .select(
            F.least("member_id", "other_id").alias("member_a"),
            F.greatest("member_id", "other_id").alias("member_b"),
            "birth_date",
            names_differ.cast("int").alias("distance"),
        )
    )


def _delete_char_at(col_name: str, pos: Column) -> Column:
    return F.concat(F.left(col_name, pos - 1), F.substr(col_name, pos + 1))


def _find_single_edit_pairs(spellings: DataFrame) -> DataFrame:
    """Return spelling pairs at edit distance 1, as ``birth_date``, ``name``, ``other_name``, ``n_others``.

    Each spelling is hashed unchanged (``place`` 0) and with each character deleted in turn. A substitution
    gives equal hashes at the same position; an insertion gives a hash equal to an unchanged spelling's.
    """
    variant_hash = F.xxhash64("birth_date", _delete_char_at("name", F.col("place")))
    # A variant is shared only by spellings within one insertion of it, so window partitions stay small.
    variant_count = F.count("*").over(Window.partitionBy("variant"))
    variants = materialize(
        spellings.withColumn("place", F.explode(F.sequence(F.lit(0), F.length("name"))))
        .select(variant_hash.alias("variant"), "place", "spelling_id")
        .withColumn("n_sharers", variant_count)
        .where(F.col("n_sharers") > 1)
    )
    # Force a sort-merge join: Spark estimates as few variants as spellings, and might broadcast them.
    other_variants = variants.withColumnRenamed("spelling_id", "other_id").hint("merge")
    deletion_variants = variants.where(F.col("place") > 0)
    substitutions = deletion_variants.join(other_variants, ["variant", "place"]).where(
        F.col("spelling_id") < F.col("other_id")
    )
    insertions = deletion_variants.join(
        other_variants.where(F.col("place") == 0), "variant"
    )
    pair_cols = ["spelling_id", "other_id"]
    other_spellings = spellings.withColumnsRenamed(
        {"spelling_id": "other_id", "name": "other_name", "n_members": "n_others"}
    )
    return (
        substitutions.select(*pair_cols)
        .unionByName(insertions.select(*pair_cols))
        .distinct()
        .join(spellings, "spelling_id")
        .join(other_spellings, ["other_id", "birth_date"])
        .where(F.levenshtein("name", "other_name", 1) == 1)
        .select("birth_date", "name", "other_name", "n_others")
    )
