"""Entity resolution for companies that appear in any source as a manager, owner or client.

Names that differ only in case, spacing or punctuation normalize to the same spelling. Spellings that differ
by a typo or by legal form are merged if their match score reaches the threshold below.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    isnotnull,
    least,
    length,
    lit,
    max_by,
    md5,
    min_by,
    regexp_replace,
    struct,
    substr,
    when,
    zeroifnull,
)

from fleetroll.functions.numbers import vessel_number
from fleetroll.functions.text import blank_to_null, normalize_name
from fleetroll.matching.accounts import known_owner
from fleetroll.matching.names import MIN_FUZZY_NAME_LENGTH
from fleetroll.operators.aggregates import count_occurrences, group_sum
from fleetroll.operators.graphs import connected_components
from fleetroll.operators.joins import join_on, with_membership_flag, semi_join
from fleetroll.operators.similarity import one_edit_groups
from fleetroll.workspace import materialize

# Legal form suffixes, which are often omitted from company names.
LEGAL_FORMS = (
    "ag",
    "as",
    "bv",
    "co",
    "corp",
    "gmbh",
    "inc",
    "limited",
    "llc",
    "ltd",
    "nv",
    "plc",
    "pte",
    "sa",
    "spa",
)

# Match score weights for deciding whether two spellings refer to the same company.
SAME_STEM_SCORE = 60
ONE_TYPO_SCORE = 45
LEGAL_FORM_MISMATCH_SCORE = -30
SAME_COUNTRY_SCORE = 25
COUNTRY_MISMATCH_SCORE = -15
SHARED_SHIP_SCORE = 45
MATCH_THRESHOLD = 60


def resolve_companies(
    register: DataFrame, fleet: DataFrame, sheet_rows: DataFrame, detail: DataFrame
) -> DataFrame:
    """Return one row per source and name, with its company's id, most frequent name and number of spellings.

    Names with no letters or digits do not identify a company and are dropped.
    """
    mentions = _extract_mentions(register, fleet, sheet_rows, detail)
    normalized_columns = {
        "spelling": blank_to_null(normalize_name("name")),
        "country": blank_to_null(normalize_name("country")),
    }
    mention_counts = count_occurrences(mentions.drop("imo_no"), "mentions").withColumns(
        normalized_columns
    )
    mention_counts = materialize(mention_counts).dropna(subset="spelling")
    names = group_sum(
        mention_counts, ["source", "name", "spelling"], "mentions", "mentions"
    )
    members = materialize(
        connected_components(
            names, "spelling", _build_match_edges(mention_counts, mentions)
        )
    )

    name_counts = members.groupBy("component", "name").agg(
        F.sum("mentions").alias("mentions")
    )
    companies = name_counts.groupBy("component").agg(
        min_by("name", struct(-col("mentions"), "name")).alias("company_name"),
        count("*").alias("company_spellings"),
    )
    company_id = md5(normalize_name("company_name")).alias("company_id")
    resolved = join_on(members, companies, ["component"])
    return resolved.select(
        "source", "name", "mentions", company_id, "company_name", "company_spellings"
    )


def _extract_mentions(
    register: DataFrame, fleet: DataFrame, sheet_rows: DataFrame, detail: DataFrame
) -> DataFrame:
    """Union the company name mentions from all sources, each with its country and vessel number."""
    owner = when(known_owner().isNotNull(), col("gb_owner"))
    sources = {
        "register_manager": register.select(
            "manager_name", "manager_country", "imo_no"
        ),
        "register_owner": register.select(owner, "gbo_country", "imo_no"),
        "fleet_client": fleet.select("client_name", "country", "lr_no"),
        "sheet_manager": sheet_rows.select(
            "technical_manager", "tech_manager_domicile", vessel_number("imo_no")
        ),
        "office_manager": detail.select("manager_name", "manager_country", "imo_no"),
        "office_client": detail.select(
            "client_name", lit(None).cast("string"), "imo_no"
        ),
    }
    labelled = (df.select(lit(source), "*") for source, df in sources.items())
    return reduce(DataFrame.union, labelled).toDF("source", "name", "country", "imo_no")


def _build_spelling_profiles(mention_counts: DataFrame) -> DataFrame:
    """Compute each spelling's mention count, most frequent country and stem (the name without its legal form)."""
    form_pattern = "|".join(r"\W?".join(form) for form in LEGAL_FORMS)
    stem = normalize_name(
        regexp_replace(
            "name", rf"(?iU)(?<=\w)(?:\W++(?:{form_pattern})\b){{1,2}}\W*+\z", ""
        )
    )
    per_country = mention_counts.groupBy("spelling", "country").agg(
        F.sum("mentions").alias("uses"), F.min(stem).alias("stem")
    )
    return per_country.groupBy("spelling").agg(
        F.sum("uses").alias("uses"),
        max_by("country", when(isnotnull("country"), struct("uses", "country"))).alias(
            "country"
        ),
        F.min("stem").alias("stem"),
    )


def _find_candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Pair each spelling with every more frequent one whose spelling or stem is within edit distance 1.

    The alphabet size and the number of legal forms bound each group's size, and therefore its number of pairs.
    """
    profile = struct("uses", "spelling", "stem", "country").alias("profile")
    texts = profiles.select(
        profile, explode(array_distinct(array("spelling", "stem"))).alias("text")
    )
    groups = one_edit_groups(texts, "text", "profile")
    all_pairs = groups.select(
        explode("members").alias("anchor"), explode("members").alias("variant")
    )
    pairs = all_pairs.where("variant < anchor").distinct()
    return pairs.withColumns(
        {"node": col("variant.spelling"), "other": col("anchor.spelling")}
    )


def _build_match_edges(mention_counts: DataFrame, mentions: DataFrame) -> DataFrame:
    """Build edges from each spelling to more frequent spellings of the same company."""
    pairs = materialize(
        _find_candidate_pairs(materialize(_build_spelling_profiles(mention_counts)))
    )
    candidates = pairs.select(explode(array("node", "other")).alias("spelling"))
    spellings = (
        semi_join(mention_counts, candidates, ["spelling"])
        .select("name", "spelling")
        .distinct()
    )
    ships = (
        join_on(mentions.dropna(subset="imo_no"), spellings, ["name"])
        .select("spelling", "imo_no")
        .distinct()
    )
    variant_ships = join_on(
        ships.toDF("node", "imo_no"), pairs.select("node", "other"), ["node"]
    )
    shared_ships = join_on(
        variant_ships, ships.toDF("other", "imo_no"), ["other", "imo_no"]
    )
    flagged_pairs = with_membership_flag(
        pairs, shared_ships, ["node", "other"], "shares_ship"
    )
    matches = flagged_pairs.where(_match_score() >= MATCH_THRESHOLD)

    # A name with no legal form takes the form of its best match, so it cannot merge companies with different forms.
    form = _legal_form(col("anchor"))
    sort_key = struct(_match_score(), "anchor")
    best_form = max_by(form, when(form.isNotNull(), sort_key)).over(
        Window.partitionBy("node")
    )
    has_form_conflict = (
        _legal_form(col("variant")).isNull() & form.isNotNull() & (form != best_form)
    )
    return (
        matches.withColumn("bridges", has_form_conflict)
        .where("NOT bridges")
        .select("node", "other")
    )


def _legal_form(profile: Column) -> Column:
    return blank_to_null(substr(profile["spelling"], length(profile["stem"]) + 1))


def _match_score() -> Column:
    variant = col("variant")
    anchor = col("anchor")
    meets_min_length = (
        least(length(variant["stem"]), length(anchor["stem"])) >= MIN_FUZZY_NAME_LENGTH
    )
    same_country = variant["country"] == anchor["country"]
    scores = (
        when(variant["stem"] == anchor["stem"], SAME_STEM_SCORE).when(
            meets_min_length, ONE_TYPO_SCORE
        ),
        when(_legal_form(variant) != _legal_form(anchor), LEGAL_FORM_MISMATCH_SCORE),
        when(same_country, SAME_COUNTRY_SCORE).when(
            ~same_country, COUNTRY_MISMATCH_SCORE
        ),
        when(col("shares_ship") == "Y", SHARED_SHIP_SCORE),
    )
    return sum(map(zeroifnull, scores))
