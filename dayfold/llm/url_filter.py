"""URL classification using a large block list and a small set of override rules.

The list is compiled into a Bloom filter cascade over all candidate lookup keys of the URLs in the corpus.
Classification is then an exact projection that needs no join or shuffle of the pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    flatten,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from dayfold.llm.bloom_cascade import BloomCascade
from dayfold.llm.columns import (
    Lookup,
    with_derived_columns,
    bind,
    text_or_empty,
    url_host,
    url_path,
)

# A cascade with this many entries stays under 10 MB, even with a trillion keys. Larger lists fall back to a join.
MAX_CASCADE_ENTRIES = 2_000_000


@dataclass(frozen=True)
class UrlRule:
    """Override rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_entries: int = MAX_CASCADE_ENTRIES,
) -> DataFrame:
    """Classify the ``url`` column, adding ``host``, ``path``, ``listed``, ``rule`` and ``verdict``.

    Each ``entry`` in ``block_list`` is a domain, like ``bets.example``, or a domain with a path, like
    ``example.com/shop``. It matches URLs on that domain or its subdomains at or below that path, ignoring port
    and user info. The longest matching rule in ``rules`` determines the verdict, with ties going to the first.
    If no rule matches, listed URLs are blocked and all others are allowed.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Null and empty entries are
    ignored. Duplicate rows get the same verdict. An empty list blocks nothing, and empty input returns no rows.
    Existing columns with the same names as the output columns are overwritten.
    """
    url = text_or_empty("url")
    url_parts = struct(url_host(url).alias("host"), url_path(url).alias("path"))
    parsed_df = with_derived_columns(
        pages, url_parts, lambda parts: {"host": parts["host"], "path": parts["path"]}
    )
    rules_by_priority = sorted(rules, key=lambda rule: -len(rule.name))

    def get_matching_rule_attribute(attribute: str) -> Column:
        values = (
            when(rule.fits(col("host"), col("path")), getattr(rule, attribute))
            for rule in rules_by_priority
        )
        return coalesce(*values, lit(None).cast("string"))

    verdict = coalesce(
        get_matching_rule_attribute("verdict"),
        when(col("listed"), "block").otherwise("allow"),
    )
    return _with_block_list_flag(parsed_df, block_list, max_entries).withColumns(
        {"rule": get_matching_rule_attribute("name"), "verdict": verdict}
    )


def _with_block_list_flag(
    pages: DataFrame, block_list: DataFrame, max_entries: int
) -> DataFrame:
    entry = regexp_replace(trim(text_or_empty("entry")), r"^(\w+://)?", "://")
    domain = _normalize_host(url_host(entry))
    path = regexp_replace(url_path(entry), "/+$", "")
    entries = block_list.where(domain != "").select(
        domain.alias("domain"), path.alias("path")
    )
    entry_count, max_labels, max_segments = entries.agg(
        count("*"), F.max(size(split("domain", r"\."))), F.max(size(split("path", "/")))
    ).first()
    blocked_keys = entries.select(concat("domain", "path").alias("key"))
    lookup_keys = _candidate_lookup_keys(
        col("host"), col("path"), max_labels or 1, max_segments or 1
    )
    candidates = pages.select("host", "path", explode(lookup_keys).alias("key"))
    if entry_count <= max_entries:
        return pages.withColumn(
            "listed",
            exists(lookup_keys, BloomCascade.build(blocked_keys, candidates).contains),
        )
    join_key = struct("host", "path")
    matches = candidates.join(blocked_keys, "key", "left_semi").select(
        join_key.alias("key"), lit(True).alias("listed")
    )
    lookup = Lookup(pages, join_key, matches.distinct())
    return lookup.adding(listed=lookup["listed"].isNotNull())


def _normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?$", "")


def _candidate_lookup_keys(
    host: Column, path: Column, max_labels: int, max_segments: int
) -> Column:
    """Return every key that could match a URL, up to ``max_labels`` domain labels and ``max_segments`` path segments."""
    domains = bind(
        _normalize_host(host),
        lambda hostname: array(
            *(substring_index(hostname, ".", -n - 1) for n in range(max_labels))
        ),
    )
    path_prefixes = array_distinct(
        array(*(substring_index(path, "/", n + 1) for n in range(max_segments)))
    )
    return flatten(
        transform(
            array_distinct(domains),
            lambda domain: transform(
                path_prefixes, lambda prefix: concat(domain, prefix)
            ),
        )
    )
