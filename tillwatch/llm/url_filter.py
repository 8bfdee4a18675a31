"""URL filtering with allowlists and blocklists of any size.

Reversing a host's labels makes each parent domain a prefix. One sorted sweep finds the listed
domains that match each URL's host, and a second finds the longest matching path prefix within each
of those domains. Only distinct addresses (host and path pairs) are processed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.names import exact_column
from tillwatch.llm.frames import lower_ascii, temp_column_names, text_or_empty
from tillwatch.llm.joins import attach, count_by_key
from tillwatch.llm.sweep import enclosing_prefixes, longest_prefixes
from tillwatch.session import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so it is an unambiguous host delimiter.
_END_OF_HOST = b"\xfe"


def build_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build a table from a short list of (verdict, host, path). Read long lists from files."""
    rule_array = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_rules))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` (its host and path) and ``verdict``.

    The host follows the first ``://``, is ASCII-lowercased, and includes any port or user name.
    The path ends before the query or fragment. Both are empty for a null URL or one without
    ``://``. A rule matches its host and all subdomains if its path is a prefix of the URL's path.
    The longest rule takes precedence, then the longer host, then block over allow. If no rule
    matches, ``rule`` is null and the verdict is ``default``. Every row gets a verdict, including
    duplicates, and empty input returns an empty result.

    Args:
        rules: ``verdict``, ``host`` and ``path``. A null or empty host or path is a wildcard. A
            verdict other than allow or block fails the job; rules with a null verdict are ignored.
    """
    [match_col] = temp_column_names(pages, "match")
    url = text_or_empty(url_column)
    host = lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    path = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    address = F.struct(host.alias("host"), path.alias("path"))
    address_counts = materialize(count_by_key(pages, address))
    matched_rules = materialize(
        _resolve_rules(address_counts, materialize(_normalise_rules(rules)))
    )
    joined = attach(
        pages,
        address,
        matched_rules,
        match_col,
        spread_by=exact_column(id_column),
        sizes=address_counts,
    )
    rule = F.col(match_col).rule
    verdict = F.coalesce(rule.verdict, F.lit(default))
    output_cols = {"host": host, "path": path, "rule": rule.text, "verdict": verdict}
    return joined.withColumns(output_cols).drop(match_col)


def _normalise_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by ``domain`` key and ``path``. A larger ``rule`` takes precedence."""
    verdict = F.col("verdict")
    verdict_error = F.raise_error(
        F.concat(F.lit("A URL rule must allow or block, not: "), verdict)
    )
    validated_verdict = F.when(verdict.isin(ALLOW, BLOCK), verdict).otherwise(
        verdict_error
    )
    distinct = (
        rules.filter(verdict.isNotNull())
        .groupBy(
            lower_ascii(text_or_empty("host")).alias("host"),
            text_or_empty("path").alias("path"),
        )
        .agg(
            F.when(F.bool_or(validated_verdict == BLOCK), BLOCK)
            .otherwise(ALLOW)
            .alias("verdict")
        )
    )
    text = F.concat("host", "path")
    lengths = F.length(text).alias("length"), F.length("host").alias("host_length")
    domain = F.when(F.col("host") == "", F.lit(b"")).otherwise(
        _reversed_host(F.col("host"))
    )
    rule = F.struct(*lengths, text.alias("text"), verdict)
    return distinct.select(domain.alias("domain"), "path", rule.alias("rule"))


def _resolve_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` for each address ``key`` that has a match."""
    address = F.col("key")
    host_matches = enclosing_prefixes(
        addresses.select(
            _reversed_host(address.host).alias("key"), address.alias("point")
        ),
        rules.select(
            F.col("domain").alias("key"), F.col("domain").alias("rule")
        ).distinct(),
    )
    address_domains = host_matches.select("point", F.explode("stack").alias("domain"))
    path_matches = longest_prefixes(
        address_domains.select(_path_key(F.col("point").path), "point"),
        rules.select(_path_key(F.col("path")), "rule"),
    )
    return path_matches.groupBy(F.col("point").alias("key")).agg(
        F.max("rule").alias("rule")
    )


def _reversed_host(host: Column) -> Column:
    """Convert ``a.example.net`` to ``net.example.a.``.

    The trailing dot prevents ``example.net`` from matching ``examples.net``.
    """
    labels = F.reverse(F.split(host, r"\."))
    return F.concat(F.array_join(labels, "."), F.lit(".")).cast("binary")


def _path_key(path: Column) -> Column:
    return F.concat("domain", F.lit(_END_OF_HOST), path.cast("binary")).alias("key")
