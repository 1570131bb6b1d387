"""Allow or block URLs using host and path rules.

Pattern matching would compare every URL with every rule. Instead, each URL is expanded into the few
(host suffix, path prefix) expressions that a rule could match. These are equi-joined to the rules
on the first four bytes of their SHA-256, and the few candidates are verified on the full digest.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from braidlog.llm.frames import nest_row, unnest_row
from braidlog.operators.lookup import lookup_join
from braidlog.sources.scratch import stage

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the best matching ``rule``, and a ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and
    all subdomains, ignoring ASCII case, if its path is a prefix of the URL's path. The longest rule
    takes precedence; ties prefer block, then the longer host. Unmatched URLs get the ``default``
    verdict. A null URL, or one without ``://``, has an empty host and path. A rule without a host
    is ignored, and one without a path matches every path.
    """
    if default not in (ALLOW, BLOCK) or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            "default must be allow or block, and prefix_bytes must lie from 1 to 7"
        )
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = _ascii_lower(F.regexp_extract(url, _URL_PATTERN, 1))
    path = F.regexp_extract(url, _URL_PATTERN, 2)
    parsed = nest_row(pages, host=host, path=path)
    rules = stage(_with_digests(_deduplicate_rules(rules), prefix_bytes))

    expressions = _with_digests(
        _expand_url_expressions(parsed.select("host", "path").distinct(), rules),
        prefix_bytes,
    )
    joined = lookup_join(
        parsed.withColumn("spread", F.xxhash64(F.col("row").cast("string"))),
        stage(_select_best_rules(expressions, rules)),
        ["host", "path"],
        "left",
        spread_by=["spread"],
    )
    return unnest_row(
        joined, "host", "path", "rule", verdict=F.coalesce("verdict", F.lit(default))
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    verdict = F.col("verdict").cast("string")
    validated_verdict = F.when(verdict.isin(ALLOW, BLOCK), verdict).otherwise(
        F.raise_error("The verdict of a rule must be allow or block")
    )
    normalized = rules.select(
        _ascii_lower(F.col("host")).alias("suffix"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        (validated_verdict == BLOCK).alias("blocks"),
    ).where("suffix != ''")
    return normalized.groupBy("suffix", "prefix").agg(F.max("blocks").alias("blocks"))


def _with_digests(expressions: DataFrame, prefix_bytes: int) -> DataFrame:
    """Add the ``digest`` of each host suffix and path prefix, and its leading bytes as ``short``."""
    digest = F.sha2(F.concat_ws("#", "suffix", "prefix"), 256)
    digest_prefix = F.conv(F.substring(digest, 1, 2 * prefix_bytes), 16, 10).cast(
        "long"
    )
    return expressions.withColumns({"digest": F.unhex(digest), "short": digest_prefix})


def _expand_url_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each URL into the host suffixes and path prefixes that could match a rule.

    Only label counts and path lengths (with or without a trailing slash) that occur in the rules
    are generated, so the fan-out is bounded by the length of the longest rule.
    """
    length = F.length("prefix")
    has_trailing_slash = F.col("prefix").endswith("/")
    rule_lengths = rules.agg(
        F.collect_set(F.size(F.split("suffix", r"\."))),
        F.collect_set(F.when(has_trailing_slash, length)),
        F.collect_set(F.when(~has_trailing_slash, length)),
    )
    label_counts, slash_lengths, no_slash_lengths = (
        F.lit(s).cast("array<int>") for s in rule_lengths.first()
    )

    host_labels = F.split("host", r"\.")
    path = F.col("path")
    suffixes = F.transform(
        F.filter(label_counts, lambda count: count <= F.size(host_labels)),
        lambda count: F.array_join(F.slice(host_labels, -count, count), "."),
    )
    prefix_lengths = F.array_union(
        F.filter(slash_lengths, lambda end: F.substr(path, end, F.lit(1)) == "/"),
        F.filter(no_slash_lengths, lambda end: end <= F.length(path)),
    )
    prefixes = F.transform(prefix_lengths, lambda end: F.substr(path, F.lit(1), end))
    return urls.withColumn("suffix", F.explode(suffixes)).withColumn(
        "prefix", F.explode(prefixes)
    )


def _select_best_rules(expressions: DataFrame, rules: DataFrame) -> DataFrame:
    url_key = ["host", "path"]
    candidates = lookup_join(
        expressions, rules.select("short"), ["short"], "left_semi", spread_by=url_key
    )
    matches = lookup_join(
        candidates, rules.select("digest", "blocks"), ["digest"], spread_by=url_key
    )
    rule = F.concat("suffix", "prefix")
    precedence = F.struct(
        F.length(rule), "blocks", F.length("suffix"), rule.alias("rule")
    )
    best_rules = matches.groupBy(url_key).agg(F.max(precedence).alias("best"))
    verdict = F.when(F.col("best.blocks"), BLOCK).otherwise(ALLOW)
    return best_rules.select(*url_key, "best.rule", verdict.alias("verdict"))
