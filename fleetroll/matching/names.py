"""Fuzzy matching and clustering of company name variants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    md5,
    min_by,
    struct,
    unhex,
)

from fleetroll.functions.text import blank_to_null, normalize_name
from fleetroll.operators.aggregates import distinct_keys, group_count
from fleetroll.operators.graphs import connected_components
from fleetroll.operators.joins import join_on
from fleetroll.operators.similarity import one_edit_groups, similarity_join
from fleetroll.workspace import materialize

# In shorter names, a one-character difference is more likely to be a different company than a typo.
MIN_FUZZY_NAME_LENGTH = 8


def manager_name_clusters(register: DataFrame) -> DataFrame:
    """Cluster manager names that differ by case, punctuation or typos, and map each to the most frequent variant."""
    names = _count_names(register)
    typo_groups = _find_typo_groups(names, "spelling")
    edges = typo_groups.withColumn("other", array_min("members")).select(
        explode("members").alias("node"), "other"
    )
    return _assign_clusters(names, edges)


def resolve_manager_companies(detail: DataFrame) -> DataFrame:
    """Map each manager name to its ``company_name``, the most frequent of the company's ``spellings``.

    Unlike in :func:`manager_name_clusters`, a typo links two names only if they also share a ship or a country.
    """
    names = _count_names(detail)
    spelling_counts = names.groupBy("folded", "spelling").agg(
        struct(F.sum("name_rows"), "spelling").alias("use")
    )
    # The alphabet size bounds the pairs per group. The rarer name goes first because its rows fan out in the join.
    all_pairs = _find_typo_groups(spelling_counts, "use").selectExpr(
        "explode(members) AS rare", "explode(members) AS common"
    )
    pairs = (
        all_pairs.where("rare < common")
        .selectExpr("rare.spelling AS node", "common.spelling AS other")
        .distinct()
    )

    attribute = explode(
        array(
            concat(lit("ship "), "imo_no"), concat(lit("country "), "manager_country")
        )
    )
    attributes = materialize(
        detail.select(_spelling_key().alias("node"), attribute.alias("clue"))
        .dropna()
        .distinct()
    )
    matches = join_on(
        join_on(attributes, pairs, ["node"]),
        attributes.toDF("other", "clue"),
        ["other", "clue"],
    )
    clusters = _assign_clusters(names, matches.select("node", "other"))
    return clusters.selectExpr(
        "manager_name", "canonical_name AS company_name", "cluster_names AS spellings"
    )


def match_clients_to_managers(fleet: DataFrame, register: DataFrame) -> DataFrame:
    """Fuzzy-match manually entered client names to register managers and return each pair with its similarity."""
    clients = distinct_keys(fleet, "client_name").withColumn(
        "client", normalize_name("client_name")
    )
    managers = distinct_keys(register, "manager_name").withColumn(
        "manager", normalize_name("manager_name")
    )
    pairs = similarity_join(clients.select("client"), managers.select("manager"))
    named_pairs = join_on(join_on(pairs, clients, ["client"]), managers, ["manager"])
    return named_pairs.select("client_name", "manager_name", "similarity")


def _spelling_key() -> Column:
    """Hash the normalized manager name. A name with no letters or digits is hashed as is, so it matches only itself."""
    return unhex(
        md5(coalesce(blank_to_null(normalize_name("manager_name")), "manager_name"))
    )


def _count_names(df: DataFrame) -> DataFrame:
    name_counts = group_count(df, ["manager_name"], "name_rows")
    return materialize(
        name_counts.withColumns(
            {"folded": normalize_name("manager_name"), "spelling": _spelling_key()}
        )
    )


def _find_typo_groups(names: DataFrame, member_col: str) -> DataFrame:
    return one_edit_groups(
        names.where(length("folded") >= MIN_FUZZY_NAME_LENGTH), "folded", member_col
    )


def _assign_clusters(names: DataFrame, edges: DataFrame) -> DataFrame:
    members = materialize(connected_components(names, "spelling", edges))
    clusters = members.groupBy("component").agg(
        min_by("manager_name", struct(-col("name_rows"), "manager_name")).alias(
            "canonical_name"
        ),
        count("*").alias("cluster_names"),
        F.sum("name_rows").alias("cluster_rows"),
    )
    return join_on(members, clusters, ["component"]).drop(
        "folded", "spelling", "component"
    )
