"""Allow or block URLs using explicit rules and trust propagation over the host link graph.

Trust propagates forward along links from allowed hosts, as in personalised PageRank. Distrust
propagates backward from blocked hosts, because a host controls its outbound links but not its inbound
ones. Everything runs as DataFrame operations, at host rather than page level except for the final join.
"""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.corpus import ascii_lower
from rowtide.operators.rows import union_all
from rowtide.operators.skew import apply_join_hint, join_lookup
from rowtide.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_and_clean_up,
)

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Captures the host of an anchor's href. Relative links point to the same host and are not matched.
LINKED_HOST = (
    r"""(?i)<a\s[^<>]*?(?<![\w-])href\s*=\s*["']?\s*(?:https?:)?//([^/?#\s"'<>]+)"""
)
# Captures titles long enough that two pages are unlikely to share one by chance.
TELLING_TITLE = r"(?i)<title[^<>]*>([^<]{40,})<"

DAMPING = 0.85
MAX_DISTRUST = 0.25
# Upper bound on the total (L1) error across all host scores, in units of one seed's weight.
TOLERANCE = 1e-3
HOPS_PER_PASS = 6
# Hosts with more links than this are salted across several tasks to avoid skew.
LINKS_PER_PIECE = 100_000
# The graph is far smaller than the page data, so its many short stages use their own partition count.
ROWS_PER_TASK = 500_000


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path between the host and ``?`` or ``#``; empty if absent."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), HOST_AND_PATH, 2)


def _materialize_coalesced(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Call ``materialize_with_metrics`` and coalesce the result according to its row count."""
    materialized_df, observed_metrics = materialize_with_metrics(rows, **metrics)
    return (
        materialized_df.coalesce(observed_metrics["rows"] // ROWS_PER_TASK + 1),
        observed_metrics,
    )


def extract_host_links(
    pages_df: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Return distinct ``(host, to)`` links between different hosts, plus one row per host with a null ``to``."""
    linked_hosts = F.regexp_extract_all(
        F.when(F.col(html).contains("//"), F.col(html)), F.lit(LINKED_HOST)
    )
    targets = F.array_append(
        F.array_distinct(F.coalesce(linked_hosts, F.array())), F.lit(None)
    )
    links_df = pages_df.select(
        url_host(F.col(url)).alias("host"), F.explode(targets).alias("to")
    )
    links_df = links_df.withColumn("to", ascii_lower(F.col("to")))
    return links_df.filter(
        F.col("to").isNull() | ((F.col("to") != F.col("host")) & (F.col("host") != ""))
    ).distinct()


def find_duplicate_content_links(
    pages_df: DataFrame,
    id_column: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return an implicit link from each ``host`` that republishes a page to the original host, ``to``.

    Mirrors and scrapers rarely link to their source, but they depend on it as much as if they did.
    Pages are duplicates if they share a long title, and the one with the smallest id is the original.
    """
    titles_df = pages_df.select(
        F.col(id_column), url_host(F.col(url)), F.regexp_extract(html, TELLING_TITLE, 1)
    )
    titles_df = titles_df.toDF("id", "host", "title").filter(
        (F.col("title") != "") & (F.col("host") != "")
    )
    host_titles_df, _ = _materialize_coalesced(
        titles_df.groupBy(F.xxhash64("title").alias("title"), "host").agg(
            F.min("id").alias("id")
        )
    )
    source_host = F.min(F.struct(F.isnull("id"), "id", "host"))["host"].alias("to")
    sources_df = (
        host_titles_df.groupBy("title")
        .agg(source_host, F.count(F.lit(1)).alias("hosts"))
        .filter(F.col("hosts") > 1)
    )
    sources_df, metrics = materialize_with_metrics(sources_df)
    duplicates_df = join_lookup(
        host_titles_df, sources_df, "title", count=metrics["rows"]
    )
    return (
        duplicates_df.select("host", "to")
        .filter(F.col("host") != F.col("to"))
        .distinct()
    )


def _match_rules_to_hosts(hosts_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return each ``host`` with an array of its matching ``rules``, longest first."""
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    name = F.concat(host, path)
    is_block_rule = F.lower("action") == BLOCK
    rule = F.struct(
        F.length(name),
        F.length(host),
        is_block_rule.alias("blocks"),
        path.alias("path"),
        name.alias("name"),
    )
    valid_rules_df = rules_df.filter(
        (F.col("host") != "") & F.lower("action").isin(ALLOW, BLOCK)
    )
    domain_rules_df, metrics = materialize_with_metrics(
        valid_rules_df.groupBy(host.alias("domain")).agg(
            F.collect_set(rule).alias("rules")
        )
    )
    labels = F.split("host", r"\.")
    domains = F.transform(
        labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), ".")
    )
    matched_df = join_lookup(
        hosts_df.withColumn("domain", F.explode(domains)),
        domain_rules_df,
        "domain",
        "left",
        count=metrics["rows"],
    )
    return matched_df.groupBy("host").agg(
        F.sort_array(F.flatten(F.collect_list("rules")), asc=False).alias("rules")
    )


def _longest_matching_rule(path: Column) -> Column:
    return F.get(F.filter("rules", lambda rule: path.startswith(rule["path"])), 0)


def _propagate_one_hop(
    scores: DataFrame, steps: DataFrame, num_partitions: int, *added: DataFrame
) -> DataFrame:
    """Propagate ``scores`` one hop along the edges in ``steps`` and sum them per host with the ``added`` rows."""
    salted_df = scores.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.coalesce("pieces", F.lit(1)) - 1))
    )
    joined_df = salted_df.join(steps, ["host", "is_trust", "piece"])
    contributions_df = joined_df.select(
        F.col("to").alias("host"),
        "is_trust",
        (F.col("score") * F.col("share")).alias("score"),
    )
    sums = (
        F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for name in ("score", "before")
    )
    grouped_by_host = (
        union_all([contributions_df, *added])
        .coalesce(num_partitions)
        .groupBy("host", "is_trust")
    )
    return grouped_by_host.agg(*sums, F.max("pieces").alias("pieces"))


def _power_iteration(
    seeds_df: DataFrame, links_df: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Iterate from the seed scores until the ``score`` per ``host`` and ``is_trust`` converges."""
    forward_edges_df = links_df.select("host", "to", F.lit(True).alias("is_trust"))
    key_cols = ["host", "is_trust"]
    edges_df, edge_metrics = _materialize_coalesced(
        forward_edges_df.union(links_df.select("to", "host", F.lit(False)))
    )
    if not edge_metrics["rows"]:
        return seeds_df
    degrees_df = (
        edges_df.groupBy(*key_cols)
        .count()
        .withColumn("pieces", F.ceil(F.col("count") / LINKS_PER_PIECE))
    )
    degrees_df, degree_metrics = materialize_with_metrics(degrees_df)
    salt = F.pmod(F.xxhash64("to"), "pieces").alias("piece")
    edge_weight = (damping / F.col("count")).alias("share")
    transitions_df = materialize(
        join_lookup(
            edges_df, degrees_df, key_cols, count=degree_metrics["rows"]
        ).select(*key_cols, "to", salt, edge_weight)
    )
    transitions_df = apply_join_hint(transitions_df, edge_metrics["rows"])
    hubs_df = degrees_df.filter(F.col("pieces") > 1).drop("count")
    base_df, base_metrics = materialize_with_metrics(
        union_all([seeds_df, hubs_df]).withColumn("before", F.lit(0.0))
    )
    num_partitions = (edge_metrics["rows"] + base_metrics["rows"]) // ROWS_PER_TASK + 1
    # Initialize with the steady-state total mass so that a well-connected graph converges in a few hops.
    scores_df = _propagate_one_hop(
        base_df.limit(0),
        transitions_df,
        num_partitions,
        base_df.withColumn("score", F.col("score") / (1 - damping)),
    )
    error, decay = tolerance, damping**HOPS_PER_PASS
    while error >= tolerance:
        previous_df = scores_df.select(*key_cols, F.col("score").alias("before"))
        for _ in range(HOPS_PER_PASS - 1):
            scores_df = _propagate_one_hop(
                scores_df, transitions_df, num_partitions, base_df
            )
        l1_delta = F.sum(F.abs(F.col("score") - F.col("before")))
        scores_df, metrics = materialize_with_metrics(
            _propagate_one_hop(
                scores_df, transitions_df, num_partitions, base_df, previous_df
            ).coalesce(num_partitions),
            moved=l1_delta,
        )
        error = (metrics["moved"] or 0) * decay / (1 - decay)
    return scores_df.coalesce(num_partitions)


def propagate_trust(
    seeds_df: DataFrame,
    links_df: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Propagate each seed ``host``'s ``trust`` and ``distrust`` over the ``(host, to)`` edges in ``links_df``.

    Each host keeps its score and distributes ``damping`` times that score evenly: trust along its
    outbound links, distrust along its inbound links. The result is personalised PageRank in units of
    one seed's weight, so scores do not shrink as the graph grows. Scores are materialized every few
    hops, and their L1 change bounds the total error, even when it is spread over many hosts.
    Iteration stops when that bound is below ``tolerance``.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must be from 0 to below 1, and tolerance above 0")
    seed_scores_df = seeds_df.select(
        "host", F.explode(F.create_map(F.lit(True), "trust", F.lit(False), "distrust"))
    )
    seed_scores_df, is_trust = seed_scores_df.toDF("host", "is_trust", "score").filter(
        F.col("score") > 0
    ), F.col("is_trust")

    def sum_score_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("score")).otherwise(0.0))

    def compute_scores() -> DataFrame:
        scores_df = _power_iteration(seed_scores_df, links_df, damping, tolerance)
        return scores_df.groupBy("host").agg(
            sum_score_if(is_trust).alias("trust"),
            sum_score_if(~is_trust).alias("distrust"),
        )

    return materialize_and_clean_up(seeds_df.sparkSession, compute_scores)


def classify_hosts(
    links_df: DataFrame,
    rules_df: DataFrame,
    *,
    damping: float = DAMPING,
    max_distrust: float = MAX_DISTRUST,
) -> DataFrame:
    """Return ``rules``, ``trust``, ``distrust`` and ``blocked`` for each host from ``extract_host_links``.

    Blocked seeds are hosts whose root path is blocked by a rule, so a blocklist of any size can be
    passed as rules. Trusted seeds are the remaining hosts that match any allow rule. A host is blocked
    if it is a blocked seed, or if its distrust is at least ``max_distrust`` and exceeds its trust.
    """
    links_df, _ = _materialize_coalesced(links_df)
    hosts_df = (
        links_df.select(F.explode(F.array("host", "to")).alias("host"))
        .dropna()
        .distinct()
    )
    is_blocked_seed = F.coalesce(
        _longest_matching_rule(F.lit("/"))["blocks"], F.lit(False)
    )
    is_trusted_seed = ~is_blocked_seed & F.exists("rules", lambda rule: ~rule["blocks"])
    seeds_df = materialize(
        _match_rules_to_hosts(hosts_df, rules_df).withColumns(
            {"is_bad": is_blocked_seed, "is_good": is_trusted_seed}
        )
    )
    weights = (
        F.col(flag).cast("double").alias(name)
        for name, flag in (("trust", "is_good"), ("distrust", "is_bad"))
    )
    scores_df = propagate_trust(
        seeds_df.select("host", *weights), links_df.dropna(), damping
    )
    scored_hosts_df = seeds_df.join(scores_df, "host", "left").fillna(
        0.0, ["trust", "distrust"]
    )
    is_distrusted = (F.col("distrust") >= max_distrust) & (
        F.col("distrust") > F.col("trust")
    )
    return scored_hosts_df.select(
        "host",
        "rules",
        "trust",
        "distrust",
        (F.col("is_bad") | is_distrusted).alias("blocked"),
    )


def classify_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    *,
    id_column: str = "page_id",
    url: str = "url",
    html: str = "html",
    include_duplicate_links: bool = True,
    damping: float = DAMPING,
    max_distrust: float = MAX_DISTRUST,
) -> DataFrame:
    """Return each page's id, ``host``, ``path``, ``rule``, ``verdict`` and host scores.

    ``rules_df`` has ``host``, ``path`` and ``action`` (allow or block) columns. A rule matches its host
    and all subdomains by path prefix. The longest match wins; ties go to the longer host, then to
    block. If no rule matches, the verdict comes from ``classify_hosts``, using the pages' hyperlinks
    and, if ``include_duplicate_links`` is set, the links from ``find_duplicate_content_links``.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Null HTML has
    no links. Duplicate pages each get a row, while links are deduplicated across pages. Rules without
    a host or a known action are ignored, as are other columns of ``pages_df``. Empty input gives empty
    output, and with no rules every page is allowed. Pages are never split, so each must fit in memory.
    """
    links_df = extract_host_links(pages_df, url, html)
    if include_duplicate_links:
        links_df = links_df.union(
            find_duplicate_content_links(pages_df, id_column, url, html)
        ).distinct()
    hosts_df, metrics = materialize_with_metrics(
        classify_hosts(links_df, rules_df, damping=damping, max_distrust=max_distrust)
    )
    parsed_urls_df = pages_df.select(
        id_column, url_host(F.col(url)), url_path(F.col(url))
    ).toDF("id", "host", "path")
    matched_df = join_lookup(
        parsed_urls_df, hosts_df, "host", count=metrics["rows"]
    ).withColumn("rule", _longest_matching_rule(F.col("path")))
    verdict = (
        F.when(F.coalesce("rule.blocks", "blocked"), BLOCK)
        .otherwise(ALLOW)
        .alias("verdict")
    )
    rule = F.col("rule.name").alias("rule")
    return matched_df.select(
        F.col("id").alias(id_column), "host", "path", rule, verdict, "trust", "distrust"
    )
