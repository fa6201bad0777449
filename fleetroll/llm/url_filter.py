"""Allow and block lists for URLs, applied as an equi-join however long the lists are.

Each URL is expanded into expressions: a suffix of its host followed by a prefix of its path. Expressions meet
rules on the first four bytes of their SHA-256, the whole digest confirms a match, and the longest rule decides.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    isnotnull,
    left,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    startswith,
    struct,
    substring,
    substring_index,
    unhex,
)

from fleetroll.llm.rows import KeyedRows
from fleetroll.llm.texts import ascii_lower, text_or_empty

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_PREFIX_BYTES = 4


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages`` (page_id, url).

    A rule (host, path, verdict) fits its host and all subdomains, if the URL's path starts with the rule's. The
    longest one wins; among equally long ones the longer host, and then ``block``. Where none fits, ``rule`` is null
    and the verdict is ``default``. Hosts are compared without regard to ASCII case, with any port left on.

    A URL that is null or has no ``://`` has an empty host and path. Repeated rows and null ids are judged like any
    other, and either table may be empty. A rule with a null path fits every path. A rule without host or verdict,
    or with a path that does not start with a slash, fits nothing.
    """
    keyed = KeyedRows.of(pages, "page_id", "url")
    host = ascii_lower(regexp_extract(text_or_empty("url"), _HOST_AND_PATH, 1))
    path = regexp_extract(text_or_empty("url"), _HOST_AND_PATH, 2)
    rules = _filter_valid_rules(rules)

    expressions = _expand_url_expressions(
        keyed.select(host.alias("host"), path.alias("path")), rules
    )
    asked = expressions.select("key", _digest("expression").alias("digest")).withColumn(
        "prefix", _digest_prefix("digest")
    )
    listed = rules.withColumn("rule_digest", _digest("rule")).withColumn(
        "prefix", _digest_prefix("rule_digest")
    )
    # As an equality of two columns, the digests would become part of the join key.
    fitting = asked.join(listed, "prefix").where(startswith("digest", "rule_digest"))

    precedence = F.length("rule"), F.length("host"), col("verdict") == BLOCK
    winners = fitting.groupBy("key").agg(
        F.max(struct(*precedence, "rule", "verdict")).alias("winner")
    )
    judged = keyed.attach(winners.select("key", "winner.rule", "winner.verdict"))
    return judged.withColumns(
        {"host": host, "path": path, "verdict": coalesce("verdict", lit(default))}
    )


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    rules = rules.select(
        ascii_lower(col("host")).alias("host"),
        text_or_empty("path").alias("path"),
        "verdict",
    )
    can_fit = (
        col("host").rlike(r"\A[^/]+\z")
        & left("path", lit(1)).isin("", "/")
        & isnotnull("verdict")
    )
    return rules.where(can_fit).withColumn("rule", concat("host", "path")).distinct()


def _expand_url_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(key, expression) for the numbers of labels and the path lengths that some rule has.

    The rules thus bound the expansion, however deep a host or long a path is.
    """
    depths, lengths = rules.agg(
        collect_set(size(split("host", r"\."))), collect_set(F.length("path"))
    ).first()
    suffixes = array(
        *(substring_index("host", ".", -depth) for depth in sorted(depths))
    ).cast("array<string>")
    within_path = F.filter(
        lit(sorted(lengths)).cast("array<int>"),
        lambda length: length <= F.length("path"),
    )
    return (
        urls.withColumn("length", explode(within_path))
        .withColumn("suffix", explode(array_distinct(suffixes)))
        .select("key", concat("suffix", left("path", "length")).alias("expression"))
    )


def _digest(name: str) -> Column:
    return unhex(sha2(name, 256))


def _digest_prefix(digest: str) -> Column:
    return substring(digest, 1, _PREFIX_BYTES)
