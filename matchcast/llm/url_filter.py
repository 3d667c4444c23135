"""Allow or block pages using URL rules, falling back to trust scores from the host link graph."""

import string
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.errors import InputError
from matchcast.llm.link_graph import SIGNALS, PropagationSettings, propagate_trust
from matchcast.operators.joins import Lookup

ALLOW = "allow"
BLOCK = "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)

# Maximum length of a domain name, so rules only need to match this many trailing host characters.
_MAX_HOST_LENGTH = 255


@dataclass(frozen=True)
class FilterSettings:
    """URL filter settings. A host is blocked if distrust exceeds both `min_distrust` and trust."""

    min_distrust: float = 0.001
    walk: PropagationSettings = PropagationSettings()


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`, or empty."""
    return _ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url: Column) -> Column:
    """Return the path up to `?` or `#`, or an empty string if the URL is null or has no `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build a `verdict`, `host`, `path` table from pairs like `("block", "example.com/ads/")`."""
    columns = {"verdict": [], "host": [], "path": []}
    for verdict, rule in rules:
        host, slash, path = rule.partition("/")
        if verdict not in (ALLOW, BLOCK) or not 0 < len(host) <= _MAX_HOST_LENGTH:
            raise InputError(
                f"'{verdict} {rule}' is not allow or block with a host and a path"
            )
        for column, value in zip(
            columns.values(), (verdict, host, slash + path), strict=True
        ):
            column.append(value)
    return spark.createDataFrame(
        pa.table(columns, pa.schema(dict.fromkeys(columns, pa.string())))
    )


def extract_host_links(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return a (`host`, `target`) edge for each external host that a page's anchors link to."""
    targets = F.array_distinct(
        F.regexp_extract_all(html_col, F.lit(_LINKED_HOST_PATTERN), 1)
    )
    links_df = pages.select(
        extract_host(F.col(url_col)).alias("host"), F.explode(targets).alias("target")
    )
    links_df = links_df.withColumn("target", _ascii_lower(F.col("target")))
    return links_df.filter((F.col("host") != "") & (F.col("host") != F.col("target")))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    settings: FilterSettings = FilterSettings(),
    url_col: str = "url",
    html_col: str = "html",
    key: str | None = None,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `trust` and `distrust` columns to every page.

    A rule matches its host and all subdomains when its path is a prefix of the URL path. The
    longest rule takes precedence, with ties broken by the longer host and then in favor of block.

    A host is a trusted seed if rules allow most of its pages, and a blocked seed if they block
    most. A page with no matching rule is blocked if its host's propagated distrust exceeds both its
    trust and `settings.min_distrust`, and allowed otherwise. Null or malformed URLs are allowed.

    Null HTML contributes no links, duplicate rows are all classified, and existing columns with the
    output names are replaced. Pass a `key` column that distinguishes pages to reduce skew by
    spreading the rows of a hot URL across tasks.
    """
    row_id_col = key or url_col
    suffix = uuid.uuid4().hex[:8]
    host = extract_host(F.col(url_col))
    path = extract_path(F.col(url_col))
    urls_df = pages.select(
        host.alias("host"), path.alias("path"), F.col(row_id_col).alias("page")
    )
    rule_lookup = Lookup.of(_rules_by_host(urls_df.select("host").distinct(), rules))

    urls_with_rules_df = rule_lookup.attach(urls_df, {"host": "host"}, "page")
    rule_verdict = _first_matching_rule(
        F.col("rules"), F.col("verdicts"), F.col("path")
    )["verdict"]
    majority_flags = [
        (2 * F.count_if(rule_verdict == verdict) > F.count("*"))
        .cast("double")
        .alias(signal)
        for signal, verdict in zip(SIGNALS, (ALLOW, BLOCK), strict=True)
    ]
    seeds_df = urls_with_rules_df.groupBy("host").agg(*majority_flags)
    scores_df = propagate_trust(
        extract_host_links(pages, url_col, html_col), seeds_df, settings.walk
    )

    hosts_df = rule_lookup.table.join(scores_df, "host", "full")
    temp_cols = {
        name: f"_{name}_{suffix}" for name in hosts_df.columns if name != "host"
    }
    joined_df = (
        Lookup.of(hosts_df).renamed(temp_cols).attach(pages, {"host": host}, row_id_col)
    )
    matched_rule = _first_matching_rule(
        F.col(temp_cols["rules"]), F.col(temp_cols["verdicts"]), path
    )
    trust, distrust = (F.coalesce(temp_cols[signal], F.lit(0.0)) for signal in SIGNALS)
    link_verdict = F.when(
        distrust > F.greatest(trust, F.lit(settings.min_distrust)), BLOCK
    )
    output_cols = {
        "host": host,
        "path": path,
        "rule": matched_rule["rule"],
        "verdict": F.coalesce(matched_rule["verdict"], link_verdict, F.lit(ALLOW)),
        "trust": trust,
        "distrust": distrust,
    }
    return joined_df.withColumns(output_cols).drop(*temp_cols.values())


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the `rules` and `verdicts` of each host and its parent domains, by precedence."""
    labels = F.split(F.right("host", F.lit(_MAX_HOST_LENGTH + 1)), r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda count: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -count
        ),
    )
    domain = _ascii_lower(F.col("host"))
    valid_rules_df = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        domain.alias("domain"), F.concat_ws("", domain, "path").alias("rule"), "verdict"
    )
    matched_df = hosts.withColumn("domain", F.explode(domains)).join(
        valid_rules_df, "domain"
    )
    sort_key = F.struct(F.length("rule"), F.length("domain"), "verdict", "rule")
    sorted_rules = F.sort_array(F.collect_set(sort_key), asc=False)
    return matched_df.groupBy("host").agg(
        sorted_rules["rule"].alias("rules"), sorted_rules["verdict"].alias("verdicts")
    )


def _first_matching_rule(rules: Column, verdicts: Column, path: Column) -> Column:
    """Return a host's first rule that matches `path` as a (`rule`, `verdict`) struct, or null."""
    pairs = F.arrays_zip(rules, verdicts).cast(
        "array<struct<rule:string,verdict:string>>"
    )

    def matches_path(pair: Column) -> Column:
        domain = F.substring_index(pair["rule"], "/", 1)
        return F.concat(domain, path).startswith(pair["rule"])

    return F.get(F.filter(pairs, matches_path), 0)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
