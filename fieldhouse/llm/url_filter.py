"""Allow or block pages by URL rules, and propagate the verdicts to the pages' aliases.

Redirects and canonical links form a graph over normalized URLs. Each connected component is the
set of URLs that lead to the same page, regardless of chain length or cycles.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    isnull,
    length,
    lit,
    regexp_extract,
    startswith,
    struct,
    substring_index,
    when,
)

from fieldhouse.llm import urls
from fieldhouse.llm.documents import lower_ascii, text_or_empty
from fieldhouse.operators.frames import large, aggregate_by_key
from fieldhouse.operators.graphs import connected_components, with_component
from fieldhouse.runtime import checkpoint, scratch_space

ALLOW, BLOCK = "allow", "block"


def build_url_rules(
    spark: SparkSession, blocklist: Iterable[str], allowlist: Iterable[str] = ()
) -> DataFrame:
    """Build a rules DataFrame from entries such as ``example.com`` and ``example.com/shop/``."""
    entries = [(BLOCK, entry) for entry in blocklist] + [
        (ALLOW, entry) for entry in allowlist
    ]
    entry_array = array(
        *[struct(lit(verdict), lit(entry)) for verdict, entry in entries]
    )
    typed_array = entry_array.cast("array<struct<verdict: string, entry: string>>")
    return spark.tvf.inline(typed_array).select(
        "verdict",
        substring_index("entry", "/", 1).alias("host"),
        regexp_extract("entry", "(/.*)", 1).alias("path"),
    )


def classify_pages(
    pages_df: DataFrame, rules_df: DataFrame, redirects_df: DataFrame | None = None
) -> DataFrame:
    """Classify each page (``page_id``, ``url``, ``html``) as allowed or blocked.

    A rule (``verdict``, ``host``, ``path``) matches URLs on its host or any subdomain whose path
    starts with the rule's path. The longest matching rule wins, and ties go to allow rules.
    A page with no matching rule inherits the verdict of its aliases: the URLs linked to it by
    canonical links, meta refresh tags or ``redirects_df`` (``url``, ``target``), crawled or not.
    An explicitly allowed alias overrides blocked ones. If no alias matches, the page is allowed.

    Returns ``page_id``, ``host``, ``path``, the page's own ``rule`` or null, the ``verdict``, and
    the ``alias_rule`` if the verdict was inherited. Each input row yields one output row, including
    duplicates. A null URL, or one without ``://``, has an empty host and path and is allowed; null
    HTML has no links. A rule with a null path matches all paths, and a rule without a host or a
    valid verdict matches nothing. Other columns are ignored, and empty input produces empty output.
    """
    aliases = urls.extract_alias_urls(col("url"), text_or_empty("html"))
    with scratch_space(pages_df.sparkSession) as materialize:
        crawled_df = materialize(
            _with_url_parts(pages_df.select("page_id", "url", aliases.alias("targets")))
        )
        links_df = crawled_df.select("url", explode("targets").alias("target"))
        if redirects_df is not None:
            links_df = links_df.unionByName(redirects_df.select("url", "target"))
        edge_cols = [urls.normalize_url(col(name)) for name in links_df.columns]
        components_df = large(
            connected_components(links_df.select(*edge_cols).toDF("a", "b"))
        )
        linked_df = _with_url_parts(
            links_df.selectExpr("explode(array(url, target)) AS url")
        )
        url_parts_df = crawled_df.select(linked_df.columns).union(linked_df).drop("url")
        matched_df = materialize(_match_longest_rule(url_parts_df, rules_df))
        inherited_df = aggregate_by_key(
            with_component(matched_df, "address", components_df),
            ["component"],
            inherited=F.min(struct(col("verdict") == BLOCK, "verdict", "rule")),
        )
        # Pages without a host have no rule or alias, and skip the joins to avoid null-key skew.
        classified_df = (
            with_component(
                crawled_df.filter("address IS NOT NULL"), "address", components_df
            )
            .join(large(matched_df), url_parts_df.columns, "left")
            .join(large(inherited_df), "component", "left")
            .unionByName(crawled_df.filter("address IS NULL"), allowMissingColumns=True)
        )
        return checkpoint(
            classified_df.select(
                "page_id",
                "host",
                "path",
                "rule",
                coalesce("verdict", "inherited.verdict", lit(ALLOW)).alias("verdict"),
                when(isnull("rule"), col("inherited.rule")).alias("alias_rule"),
            )
        )


def _with_url_parts(df: DataFrame) -> DataFrame:
    url = col("url")
    return df.withColumns(
        {
            "host": urls.url_host(url),
            "path": urls.url_path(url),
            "address": urls.normalize_url(url),
        }
    )


def _match_longest_rule(url_parts_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return each matching URL with its longest rule. Joins on domain to scale to any blocklist."""
    valid_rules_df = rules_df.filter(
        col("verdict").isin(ALLOW, BLOCK) & (col("host") != "")
    ).select(
        lower_ascii(col("host")).alias("domain"),
        text_or_empty("path").alias("prefix"),
        "verdict",
    )
    matches_df = (
        url_parts_df.withColumn(
            "domain", explode(urls.host_and_parent_domains(col("host")))
        )
        .join(valid_rules_df, "domain")
        .filter(startswith("path", "prefix"))
        .withColumn("rule", concat("domain", "prefix"))
    )
    priority = struct(length("rule"), col("verdict") == ALLOW, "rule", "verdict")
    best_match_df = aggregate_by_key(
        matches_df, url_parts_df.columns, best=F.max(priority)
    )
    return best_match_df.select(*url_parts_df.columns, "best.rule", "best.verdict")
