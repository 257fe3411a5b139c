"""URL allowlist and blocklist filtering that can't be bypassed through an alias.

Redirects and canonical links make addresses equivalent. A block on one address propagates to its whole connected
component, except for addresses that a rule allows. Rules, links and components can be tables of any size, because
every join either checks the size of its small side or salts its hot keys.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from arpent.errors import InvalidOptionError
from arpent.frames import aliased_exprs, struct_array_sql, union_all, with_columns
from arpent.functions.text import literal
from arpent.llm import urls
from arpent.llm.columns import PassthroughColumns, lower_ascii
from arpent.operators.graph import connected_components
from arpent.operators.joins import lookup_join
from arpent.sources.scratch import materialise

ALLOW, BLOCK = "allow", "block"


def create_rules_df(
    spark: SparkSession, allow: Iterable[str] = (), block: Iterable[str] = ()
) -> DataFrame:
    """Build the rules DataFrame for `evaluate_url_rules` from a few host-and-path strings like `example.org/es/`."""
    records = [
        {
            "verdict": literal(verdict),
            "host": literal(host),
            "path": literal(slash + rest),
        }
        for verdict, rules in ((ALLOW, allow), (BLOCK, block))
        for host, slash, rest in (rule.partition("/") for rule in rules)
    ]
    rules_expr = f"{struct_array_sql(records)}::array<struct<verdict: string, host: string, path: string>>"
    return spark.range(1, numPartitions=1).selectExpr(f"inline({rules_expr})")


def evaluate_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page (`url`, `html`) based on the rules (`verdict`, `host`, `path`) and the page's aliases.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest match takes
    precedence, and ties resolve to allow. If no rule matches the raw URL, its normalized `urls.address` is tried.
    If that has no match either, the page is blocked if canonical links, refresh tags or `redirects` (`url`,
    `target`) connect it to a blocked address in either direction, and allowed otherwise.

    Drops `html`, and adds `host`, `path`, the `rule` that matches the raw URL, the `verdict`, and for inherited
    blocks `blocked_through`, the lexicographically first blocked address in the component. A null URL, or one without
    `://`, has an empty host and path and is allowed. Null HTML has no aliases. Redirects with a null endpoint and
    rules without a host or verdict are ignored, and a null rule path matches every path. Duplicate pages get
    identical results; duplicate rules and links count once.
    """
    passthrough = PassthroughColumns(pages, "url", "html")
    parsed_df = with_columns(
        passthrough.rows,
        host=urls.host("url"),
        path=urls.path("url"),
        address=urls.address("url"),
        aliases=urls.extract_aliases("html"),
    )
    parsed_df = materialise(
        with_columns(parsed_df, location="concat('://', host, path)").drop("html")
    )
    link_dfs = [parsed_df.selectExpr("url", "explode(aliases) AS target")]
    if redirects is not None:
        link_dfs.append(
            PassthroughColumns(redirects, "url", "target").rows.select("url", "target")
        )
    resolved_df = with_columns(
        union_all(link_dfs), target=urls.resolve_url("target", "url")
    )
    edges_df = materialise(
        resolved_df.select(
            *aliased_exprs(a=urls.address("url"), b=urls.address("target"))
        )
    )
    components_df = materialise(
        connected_components(edges_df).toDF("address", "component")
    )

    locations_df = (
        parsed_df.selectExpr("explode(array(location, address))")
        .union(components_df.select("address"))
        .toDF("location")
    )
    matches_df = materialise(_find_best_matching_rules(locations_df, rules))
    address_verdicts_df = matches_df.select(
        *aliased_exprs(address="location", address_verdict="verdict")
    )
    blocked_df = lookup_join(
        components_df,
        address_verdicts_df.filter(f"address_verdict = '{BLOCK}'"),
        ["address"],
        "left_semi",
    )
    block_origins_df = materialise(
        blocked_df.groupBy("component").agg(*aliased_exprs(origin="min(address)"))
    )
    propagated_blocks_df = materialise(
        lookup_join(components_df, block_origins_df, ["component"]).drop("component")
    )

    joined_df = lookup_join(parsed_df, matches_df, ["location"], "left")
    for lookup_df in (address_verdicts_df, propagated_blocks_df):
        joined_df = lookup_join(joined_df, lookup_df, ["address"], "left")
    return passthrough.restore(
        joined_df,
        "host",
        "path",
        "rule",
        verdict=f"coalesce(verdict, address_verdict, if(origin IS NULL, '{ALLOW}', '{BLOCK}'))",
        blocked_through="if(coalesce(verdict, address_verdict) IS NULL, origin, NULL)",
    )


def drop_blocked(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return the pages that `evaluate_url_rules` allows, with their columns unchanged."""
    passthrough = PassthroughColumns(pages, "url", "html")
    blocked_df = evaluate_url_rules(
        passthrough.rows.select("url", "html"), rules, redirects
    ).filter(f"verdict = '{BLOCK}'")
    return passthrough.restore(
        lookup_join(
            passthrough.rows,
            materialise(blocked_df.select("url").distinct()),
            ["url"],
            "left_anti",
        )
    )


def _find_best_matching_rules(locations: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best matching `rule` and its `verdict` for each distinct `location` that has a match.

    Each location is exploded into its domain suffixes and only those path prefixes whose lengths occur in that
    domain's rules. This allows an equi-join and avoids comparing a location with every rule of a large site.
    """
    rules = PassthroughColumns(rules, "verdict", "host", "path").rows.filter(
        "verdict IS NOT NULL AND host <> ''"
    )
    invalid_rule = rules.filter(f"verdict NOT IN ('{ALLOW}', '{BLOCK}')").first()
    if invalid_rule:
        raise InvalidOptionError(
            f"A rule's verdict must be {ALLOW} or {BLOCK}, not {invalid_rule.verdict}."
        )
    rules = rules.groupBy(
        *aliased_exprs(domain=lower_ascii("host"), prefix="coalesce(path, '')")
    )
    rules = materialise(rules.agg(*aliased_exprs(verdict="min(verdict)")))
    prefix_lengths_df = materialise(
        rules.groupBy("domain").agg(
            *aliased_exprs(lengths="collect_set(length(prefix))")
        )
    )

    parsed_df = with_columns(
        materialise(locations.distinct()),
        host=urls.host("location"),
        path=urls.path("location"),
    )
    domains = "transform(sequence(1, regexp_count(host, '[.]') + 1), labels -> substring_index(host, '.', -labels))"
    candidates_df = lookup_join(
        with_columns(parsed_df, domain=f"explode({domains})"),
        prefix_lengths_df,
        ["domain"],
    )
    candidates_df = with_columns(
        candidates_df,
        prefix="explode(array_distinct(transform(lengths, size -> left(path, size))))",
    )
    matches_df = with_columns(
        lookup_join(candidates_df, rules, ["domain", "prefix"]),
        rule="concat(domain, prefix)",
    )
    best_matches_df = matches_df.groupBy("location").agg(
        *aliased_exprs(best="min(struct(-length(rule), verdict, rule))")
    )
    return best_matches_df.select("location", "best.rule", "best.verdict")
