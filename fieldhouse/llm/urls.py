"""Column expressions for parsing URLs and extracting a page's alias URLs from its HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_prepend,
    btrim,
    concat,
    ifnull,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    transform,
    trim,
    when,
)

from fieldhouse.llm.arrays import let
from fieldhouse.llm.documents import lower_ascii

# Tracking parameters identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = "(?i)^(?:utm_[a-z]+|gclid|fbclid|msclkid)(?:=|$)"
# Comments and scripts are matched only to skip the tags inside them.
_ALIAS_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host after the first ``://``, or an empty string if absent."""
    return lower_ascii(_part(url, "://([^/?#]*)"))


def url_path(url: Column) -> Column:
    """Extract the path without query or fragment, or an empty string if there is no host part."""
    return _part(url, "://[^/?#]*([^?#]*)")


def host_and_parent_domains(host: Column) -> Column:
    """Return the host and all its parent domains. Domain names are limited to 253 characters."""
    parents = regexp_extract_all(host, lit(r"(?s)\.(?=(.{1,253}+)\z)"), 1)
    return array_prepend(parents, host)


def normalize_url(url: Column) -> Column:
    """Return the normalized form of a URL, or null if it has no host.

    Drops the scheme, default port, fragment and tracking parameters, and sorts the remaining
    query parameters.
    """
    host = nullif(regexp_replace(url_host(url), r":(?:80|443)\z", ""), lit(""))
    path = ifnull(nullif(url_path(url), lit("")), lit("/"))
    params = split(_part(url, r"\A[^?#]*+\?([^#]*)"), "&")
    filtered_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    return concat(host, path, lit("?"), array_join(sort_array(filtered_params), "&"))


def extract_alias_urls(url: Column, html: Column) -> Column:
    """Extract a page's canonical link and meta refresh targets as absolute URLs."""

    def extract_target(tag: Column) -> Column:
        is_canonical = _extract_attribute(tag, "rel").rlike(
            r"(?i)(?<!\S)canonical(?!\S)"
        )
        is_refresh = _extract_attribute(tag, "http-equiv").rlike("(?i)^refresh$")
        refresh_url = _part(
            _extract_attribute(tag, "content"), r"""(?i)\burl\s*=\s*['"]?([^'"]*)"""
        )
        raw_link = when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, refresh_url
        )
        return replace(trim(raw_link), lit("&amp;"), lit("&"))

    tags = regexp_extract_all(html, lit(_ALIAS_TAG_PATTERN), 1)
    candidate_tags = F.filter(tags, lambda tag: tag.rlike("(?i)canonical|refresh"))
    links = F.filter(transform(candidate_tags, extract_target), lambda link: link != "")
    return transform(links, lambda link: resolve_url(url, link))


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve ``link`` to an absolute URL against ``base``, the URL of the page containing it."""
    origin, path = _part(base, "^([^/?#]*://[^/?#]*)"), url_path(base)
    directory = concat(_part(path, "(?s)^(.*)/"), lit("/"))
    root_relative = (
        when(link.startswith("/"), link)
        .when(link.startswith("?"), concat(path, link))
        .otherwise(concat(directory, link))
    )
    return (
        when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), concat(_part(base, "^([^/?#]*:)//"), link))
        .when(link.startswith("#"), base)
        .otherwise(concat(origin, let(root_relative, _remove_dot_segments)))
    )


def _remove_dot_segments(rooted: Column) -> Column:
    def apply_segment(path: Column, segment: Column) -> Column:
        return (
            when(segment == ".", path)
            .when(segment == "..", _part(path, "(?s)^(.*)/"))
            .otherwise(concat(path, lit("/"), segment))
        )

    path = regexp_replace(_part(rooted, "^/?([^?#]*)"), r"(?<![^/])(\.\.?)\z", "$1/")
    resolved_path = aggregate(split(path, "/"), lit(""), apply_segment)
    normalized = concat(resolved_path, _part(rooted, "(?s)([?#].*)"))
    return when(rooted.contains("/."), normalized).otherwise(rooted)


def _extract_attribute(tag: Column, name: str) -> Column:
    raw_value = _part(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S+)""")
    return btrim(raw_value, lit("\"'"))


def _part(text: Column, pattern: str) -> Column:
    return ifnull(regexp_extract(text, pattern, 1), lit(""))
