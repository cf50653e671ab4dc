"""Filter pages with URL allow/block rules, and propagate the rules to URL aliases.

Redirects and canonical links form a graph whose connected components are alias groups. A rule that
blocks one URL in a group blocks the rest. An explicit allow always takes precedence. URLs are
canonicalized to a single node, so adding a port or percent-encoding a letter can't bypass a rule.

Rules are evaluated on the URLs alone, and the results are joined back to the pages at the end.
"""

import re
from collections.abc import Iterator
from html import unescape
from urllib.parse import quote, unquote, urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

from roadtally.functions.columns import ColumnOrName
from roadtally.llm.text import coalesce_empty
from roadtally.operators.components import connected_components
from roadtally.operators.joins import look_up
from roadtally.storage import materialize, stores_result

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_USER_OR_PORT = r"(?s)^.*@|\.?(:[0-9]*)?\z"
_RESERVED_ESCAPE = re.compile("%(2f|3f|23|25)", re.I)
_INVALID_UTF8_BYTE = re.compile(r"[\udc80-\udcff]")
# Tracking parameters and empty query parameters.
_IGNORED_PARAMETER = r"^((utm_\w+|gclid|fbclid)=|\z)"
# Also match comments and scripts, so that tags inside them are skipped.
_TAGS = re.compile(
    r"<!--.*?(?:-->|\Z)|<script\b.*?(?:</script|\Z)|<(link|meta|base)\s([^<>]*)>",
    re.I | re.S,
)
_ATTRIBUTES = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_REFRESH_TARGET = re.compile(
    r"""\s*+[\d.]++\s*+[;,]\s*+(?:url\s*=\s*)?+["']?([^"']+)""", re.I
)


def filter_urls(
    pages: DataFrame, rules: DataFrame, links: DataFrame | None = None
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``alias_rule`` columns based on each page's ``url``.

    ``rules`` has the columns ``host``, ``path`` and ``action`` (``allow`` or ``block``). A rule matches by
    path prefix on its host and all subdomains. The longest matching rule applies, and allow wins ties.
    ``rule`` is that rule's host and path, concatenated.

    A page with no matching rule inherits its verdict from its aliases: it is allowed if a rule allows any
    of them, otherwise blocked if a rule blocks any, otherwise allowed. ``alias_rule`` holds the inherited
    rule. ``links`` (``url``, ``target``) defines the aliases and may reference URLs outside ``pages``. It
    defaults to :func:`extract_declared_links` of the pages; add the crawler's HTTP redirects if available.
    A URL is also an alias of its :func:`canonical_url`.

    A null URL, or one without ``://``, has an empty host and path and no aliases, and is allowed. Rules
    without a host or a valid action are ignored, and a null rule path matches every path. Duplicate rows
    each get the same result.
    """
    decisions = _evaluate_rules(
        pages.select("url"),
        rules,
        extract_declared_links(pages) if links is None else links,
    )
    parsed = pages.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    return look_up(parsed, col("url"), decisions).withColumn(
        "verdict", coalesce("verdict", lit(ALLOW))
    )


def extract_declared_links(pages: DataFrame) -> DataFrame:
    """Extract the ``url`` and absolute ``target`` of each canonical link and meta refresh redirect in ``html``."""

    @arrow_udf("array<string>")
    def extract_targets(urls: pa.Array, documents: pa.Array) -> pa.Array:
        targets = [
            list(_extract_link_targets(url.as_py(), html.as_py()))
            for url, html in zip(urls, documents)
        ]
        return pa.array(targets, pa.list_(pa.string()))

    candidates = pages.filter(
        isnotnull("url") & col("html").rlike("(?i)canonical|refresh")
    )
    page_targets = candidates.select(
        "url",
        extract_targets(make_valid_utf8("url"), make_valid_utf8("html")).alias(
            "targets"
        ),
    )
    return page_targets.select("url", explode_outer("targets").alias("target")).dropna()


def canonical_url(url: ColumnOrName) -> Column:
    """Normalize a URL so that equivalent URLs compare equal.

    Sets the scheme to ``http`` and strips the user info, port, trailing host dot, tracking parameters and
    fragment. The path defaults to ``/``, is percent-decoded and has its dot segments resolved.
    """

    @arrow_udf("string")
    def normalize_paths(paths: pa.Array) -> pa.Array:
        return pa.array(map(_unquote_path, paths.to_pylist()), pa.string())

    host = regexp_replace(extract_host(url), _USER_OR_PORT, "")
    path = normalize_paths(make_valid_utf8(extract_path(url)))
    parameters = split(
        substr(regexp_extract(coalesce_empty(url), _HOST_PATH_QUERY, 3), lit(2)), "&"
    )
    query = array_join(
        F.filter(parameters, lambda parameter: ~parameter.rlike(_IGNORED_PARAMETER)),
        "&",
    )
    return concat_ws("?", concat(lit("http://"), host, path), nullif(query, lit("")))


def extract_host(url: ColumnOrName) -> Column:
    """Extract the text between the first ``://`` and the next ``/``, ``?`` or ``#``, lowercasing ASCII letters."""
    return _ascii_lower(regexp_extract(coalesce_empty(url), _HOST_PATH_QUERY, 1))


def extract_path(url: ColumnOrName) -> Column:
    """Extract the text after the host, up to ``?`` or ``#``."""
    return regexp_extract(coalesce_empty(url), _HOST_PATH_QUERY, 2)


@stores_result
def _evaluate_rules(urls: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``rule``, ``verdict`` and ``alias_rule`` for each URL (``key``) matched directly or via an alias."""
    links = materialize(
        links.select("url", "target").filter(
            (extract_host("url") != "") & (extract_host("target") != "")
        )
    )
    url = col("url")
    canonical = canonical_url("url")
    # The canonical URL can only match different rules if its host or path differs from the original.
    canonical_if_changed = when(
        (extract_host(canonical) != extract_host(url))
        | (extract_path(canonical) != extract_path(url)),
        canonical,
    )
    valid_urls = urls.union(links.select(explode(array("url", "target")))).filter(
        extract_host(url) != ""
    )
    all_urls = valid_urls.select(
        explode(array(url, canonical_if_changed)).alias("url")
    ).dropna()
    components = connected_components(
        links.select(canonical.alias("left"), canonical_url("target").alias("right"))
    )
    nodes = _with_best_rule(all_urls, rules).withColumn("address", canonical)
    labeled_nodes = look_up(nodes, col("address"), components.toDF("key", "component"))
    labeled_nodes = materialize(
        labeled_nodes.withColumn("component", coalesce("component", "address")).drop(
            "address"
        )
    )

    # "allow" sorts before "block", so min() picks an allow rule if the component has one.
    inherited_rule = F.min(struct("action", "rule")).alias("inherited")
    component_rules = materialize(
        labeled_nodes.filter(isnotnull("rule"))
        .groupBy(col("component").alias("key"))
        .agg(inherited_rule)
    )
    return look_up(labeled_nodes, col("component"), component_rules, "inner").select(
        col("url").alias("key"),
        "rule",
        coalesce("action", "inherited.action").alias("verdict"),
        when(isnull("rule"), col("inherited.rule")).alias("alias_rule"),
    )


@stores_result
def _with_best_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct ``url`` with its longest matching ``rule`` and that rule's ``action``, if any.

    A single site can have millions of rules, so URLs aren't compared with every rule for their domains.
    Instead, one path prefix is looked up for each distinct prefix length among those rules.
    """
    valid_rules = rules.filter((col("host") != "") & col("action").isin(ALLOW, BLOCK))
    normalized_rules = valid_rules.select(
        _ascii_lower("host").alias("domain"),
        coalesce_empty("path").alias("prefix"),
        "action",
    )
    rule_key = struct("domain", "prefix")
    rule = concat("domain", "prefix")
    actions = materialize(
        normalized_rules.groupBy(rule_key.alias("key")).agg(
            F.min("action").alias("action")
        )
    )
    by_domain = actions.select("key.*").groupBy(col("domain").alias("key"))
    prefix_lengths = materialize(
        by_domain.agg(collect_set(F.length("prefix")).alias("lengths"))
    )

    max_labels = prefix_lengths.agg(F.max(size(split("key", r"\.")))).first()[0] or 1
    domains = array_distinct(
        array([substring_index("host", ".", -n) for n in range(1, max_labels + 1)])
    )
    prefixes = array_distinct(
        transform("lengths", lambda length: substring("path", 1, length))
    )
    url_domains = urls.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    ).withColumn("domain", explode(domains))
    candidates = look_up(url_domains, col("domain"), prefix_lengths).withColumn(
        "prefix", explode_outer(prefixes)
    )
    rule_match = when(
        isnotnull("action"), struct(-F.length(rule), "action", rule.alias("rule"))
    )
    best_matches = (
        look_up(candidates, rule_key, actions)
        .groupBy("url")
        .agg(F.min(rule_match).alias("best"))
    )
    return best_matches.select("url", "best.rule", "best.action")


def _unquote_path(path: str) -> str:
    """Percent-decode a path and resolve its dot segments.

    Escapes of ``/?#%`` stay encoded because decoding changes their meaning. Invalid UTF-8 also stays encoded.
    """
    decoded = unquote(_RESERVED_ESCAPE.sub(r"%25\1", path), errors="surrogateescape")
    segments = _INVALID_UTF8_BYTE.sub(
        lambda match: quote(match[0], errors="surrogateescape"), decoded
    ).split("/")
    resolved = []
    for segment in segments[1:]:
        if segment == "..":
            del resolved[-1:]
        elif segment != ".":
            resolved.append(segment)
    if segments[-1] in (".", ".."):
        resolved.append("")
    return "/" + "/".join(resolved)


def _ascii_lower(text: ColumnOrName) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _extract_link_targets(url: str, html: str) -> Iterator[str]:
    base = None
    for tag, attribute_text in _TAGS.findall(html):
        attributes = {
            name.lower(): unescape("".join(value))
            for name, *value in reversed(_ATTRIBUTES.findall(attribute_text))
        }
        tag, reference = tag.lower(), None
        if tag == "base" and base is None and "href" in attributes:
            base = _resolve_url(url, attributes["href"])
        elif tag == "link" and "canonical" in attributes.get("rel", "").lower().split():
            reference = attributes.get("href")
        elif tag == "meta" and attributes.get("http-equiv", "").lower() == "refresh":
            refresh_match = _REFRESH_TARGET.match(attributes.get("content", ""))
            reference = refresh_match and refresh_match[1]
        if reference and (target := _resolve_url(base or url, reference)):
            yield target


def _resolve_url(base: str, reference: str) -> str | None:
    """Resolve ``reference`` against ``base``, or return None if either URL is malformed."""
    try:
        return urljoin(base, reference.strip())
    except ValueError:
        return None
