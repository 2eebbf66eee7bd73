"""Column expressions for URLs: host, path, public suffix, domain, and allow/block rule matching."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common two-label public suffixes. For any other host, the suffix is its last label.
COMPOUND_SUFFIXES = (
    *("ac.jp", "ac.kr", "ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za"),
    *("com.ar", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "com.tw"),
    *("edu.au", "gov.au", "gov.uk", "net.au", "org.au", "org.uk"),
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """Allow or block rule matching a lowercase host and its subdomains by ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Return the host with A-Z lowercased, or an empty string if there is none.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the path up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def normalize_host(host: Column) -> Column:
    """Strip the userinfo, port and trailing dot from a host."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*+)?\z", "")


def extract_suffix_and_domain(
    host: Column, compound_suffixes: Sequence[str]
) -> tuple[Column, Column]:
    """Return the public suffix and registered domain of a normalized host.

    ``compound_suffixes`` lists the multi-label suffixes. An IP address is treated as its own
    domain, with an empty suffix.
    """
    suffix = F.substring_index(host, ".", -1)
    domain = F.substring_index(host, ".", -2)
    for n_labels in sorted({name.count(".") + 1 for name in compound_suffixes}):
        candidate = F.substring_index(host, ".", -n_labels)
        is_compound = candidate.isin(*compound_suffixes)
        suffix = F.when(is_compound, candidate).otherwise(suffix)
        domain = F.when(
            is_compound, F.substring_index(host, ".", -n_labels - 1)
        ).otherwise(domain)
    is_ip = host.rlike(r"^([0-9.]++\z|\[)")
    return F.when(is_ip, "").otherwise(suffix), F.when(is_ip, host).otherwise(domain)


def match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return ``(name, verdict)`` of the longest matching rule, or null. Block rules win ties."""

    def match_rule(rule: UrlRule) -> Column:
        is_match = F.concat(F.lit("."), host).endswith(
            f".{rule.host}"
        ) & path.startswith(rule.path)
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        return F.when(is_match, F.struct(name.alias("name"), verdict.alias("verdict")))

    ranked = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    no_match = F.lit(None).cast("STRUCT<name: STRING, verdict: STRING>")
    return F.coalesce(*map(match_rule, ranked), no_match)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, group), F.lit(""))
