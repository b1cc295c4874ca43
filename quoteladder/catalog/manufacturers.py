"""Entity resolution for manufacturer names.

Spellings that differ only in case, punctuation or legal suffix normalize to the same name. A likely
typo or truncation of a more common name is merged with it only if the two also share part numbers,
since different companies can have very similar names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteladder.functions.text import normalize_part_number
from quoteladder.operators.columns import with_columns_evaluated_once
from quoteladder.operators.graphs import connected_components
from quoteladder.operators.joins import skew_join
from quoteladder.operators.staging import stage

# Optional legal suffixes of a company name.
LEGAL_FORMS = (
    "ag",
    "co",
    "corp",
    "corporation",
    "gmbh",
    "inc",
    "limited",
    "llc",
    "ltd",
    "plc",
)

# In shorter names, a one-character difference is more likely a different company than a typo.
_MIN_FUZZY_MATCH_LENGTH = 5


def normalize_company_name(name: Column | str) -> Column:
    """Lowercase a company name and strip punctuation and legal suffixes; return null if empty."""
    cleaned = F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{M}\p{N}]+", " "))
    return F.nullif(
        F.regexp_replace(cleaned, f"( ({'|'.join(LEGAL_FORMS)}))+$", ""), F.lit("")
    )


def resolve_names(mentions: DataFrame, min_overlap: float = 0.1) -> DataFrame:
    """Map each spelling in (part number, manufacturer) rows to its ``canonical_manufacturer``.

    The canonical name is the most frequent spelling in its cluster. Two similar names are merged
    if they share at least the fraction ``min_overlap`` of the rarer name's part numbers.
    """
    mention_counts = stage(
        mentions.groupBy(
            "manufacturer", normalize_part_number("part_no").alias("part_no")
        ).count()
    )
    spelling_counts = mention_counts.groupBy("manufacturer").agg(
        F.sum("count").alias("n_rows")
    )
    spellings = stage(
        with_columns_evaluated_once(
            spelling_counts, name=normalize_company_name("manufacturer")
        ).dropna(subset="name")
    )
    normalized_mentions = skew_join(mention_counts, spellings, ["manufacturer"])
    catalogs = stage(normalized_mentions.select("name", "part_no").dropna().distinct())

    edges = _links(stage(_find_match_candidates(spellings)), catalogs, min_overlap)
    clusters = connected_components(edges.toDF("a", "b")).toDF("name", "group")
    clustered = skew_join(spellings, clusters, ["name"], "left")
    clustered = clustered.withColumn("group", F.coalesce("group", "name"))
    canonical_names = clustered.groupBy("group").agg(
        F.expr(
            "min(struct(-n_rows, manufacturer)).manufacturer AS canonical_manufacturer"
        ),
        F.count("*").alias("n_spellings"),
    )
    return skew_join(clustered, canonical_names, ["group"]).select(
        "manufacturer", "canonical_manufacturer", "n_rows", "n_spellings"
    )


def with_canonical_names(df: DataFrame, resolved_names: DataFrame) -> DataFrame:
    """Replace each manufacturer in quotes or clicks with its canonical name."""
    name_mapping = resolved_names.select("manufacturer", "canonical_manufacturer")
    return (
        skew_join(df, name_mapping, ["manufacturer"], "left")
        .withColumn(
            "manufacturer", F.coalesce("canonical_manufacturer", "manufacturer")
        )
        .drop("canonical_manufacturer")
    )


def _links(candidates: DataFrame, catalogs: DataFrame, min_overlap: float) -> DataFrame:
    """Build edges that yield the same clusters as an all-pairs comparison per blocking key.

    Names that match the block's most frequent name (``leader``) are connected through it. Each
    remaining name is compared with every other name in the block that shares a part number with it.
    """
    leader_pairs = candidates.withColumnRenamed("leader", "partner")
    matched = stage(_filter_by_part_overlap(leader_pairs, catalogs, min_overlap))
    unmatched = stage(skew_join(leader_pairs, matched, ["name", "partner"], "anti"))
    block_members = skew_join(
        candidates, unmatched.select("form").distinct(), ["form"], "semi"
    )

    def join_part_numbers(names: DataFrame, alias: str) -> DataFrame:
        parts = skew_join(catalogs, names, ["name"])
        return parts.selectExpr(
            "form", "part_no", f"struct(-uses AS rarity, name) AS {alias}"
        )

    pairs = (
        skew_join(
            join_part_numbers(unmatched, "a"),
            join_part_numbers(block_members, "b"),
            ["form", "part_no"],
        )
        .filter("a.name <> b.name")
        .selectExpr("greatest(a, b).name AS name", "least(a, b).name AS partner")
    )
    return matched.union(_filter_by_part_overlap(pairs, catalogs, min_overlap))


def _find_match_candidates(spellings: DataFrame) -> DataFrame:
    """Pair each name with the most frequent name (``leader``) per blocking key, except itself.

    The blocking keys (``form``) are hashes of the name's word prefixes and one-character deletions.
    """
    blocking_keys = F.expr(
        f"""explode(concat(
            transform(split(name, ' '), (word, i) -> xxhash64(substring_index(name, ' ', i + 1))),
            if(length(name) < {_MIN_FUZZY_MATCH_LENGTH}, array(),
               transform(sequence(1, length(name)), i -> xxhash64(overlay(name, '', i, 1))))))"""
    )
    names = (
        spellings.groupBy("name")
        .agg(F.sum("n_rows").alias("uses"))
        .withColumn("form", blocking_keys)
    )
    leaders = names.groupBy("form").agg(
        F.expr("min(struct(-uses, name)).name AS leader")
    )
    return skew_join(names, leaders, ["form"]).filter("name <> leader")


def _filter_by_part_overlap(
    pairs: DataFrame, catalogs: DataFrame, min_overlap: float
) -> DataFrame:
    """Keep pairs where ``name`` shares at least ``min_overlap`` of its parts with ``partner``."""
    partner_parts = catalogs.selectExpr("name AS partner", "part_no", "true AS shared")
    name_parts = skew_join(
        catalogs, pairs.select("name", "partner").distinct(), ["name"]
    )
    return (
        skew_join(name_parts, partner_parts, ["partner", "part_no"], "left")
        .groupBy("name", "partner")
        .agg((F.count("shared") / F.count("*")).alias("overlap"))
        .filter(F.col("overlap") >= min_overlap)
        .drop("overlap")
    )
