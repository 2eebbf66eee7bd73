"""Column expressions for tokenizing titles and parsing URLs and repository names."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

CODE_HOST = "https://code.example"

_WORD_CHARACTERS = r"\p{L}\p{Nd}"


def distinct_words(text: Column) -> Column:
    """Return the distinct lowercase words (runs of Unicode letters and digits) in ``text``."""
    normalized = F.lower(F.regexp_replace(text, f"[^{_WORD_CHARACTERS}]+", " "))
    return F.array_remove(F.array_distinct(F.split(normalized, " ")), "")


def tag_to_word(tag: Column) -> Column:
    """Lowercase ``tag`` for word matching; return null if it is not a single word."""
    return F.when(tag.rlike(rf"\A[{_WORD_CHARACTERS}]+\z"), F.lower(tag))


def extract_site(url: Column) -> Column:
    """Extract an HTTP(S) URL's lowercase host without port or leading ``www.``; null if missing."""
    host = F.regexp_extract(url, r"(?i)\Ahttps?://(?:www\.)?([^/?#:]*)", 1)
    return F.nullif(F.lower(host), F.lit(""))


def normalize_url(url: Column) -> Column:
    """Strip a URL's query, fragment and trailing slashes; return null if the result is empty."""
    base_url = F.substring_index(F.substring_index(url, "?", 1), "#", 1)
    return F.nullif(F.rtrim(base_url, F.lit("/")), F.lit(""))


def extract_repo(url: Column, host: str = CODE_HOST) -> Column:
    """Extract ``owner/name`` if ``url`` points into a repository on ``host``, else return null."""
    repo = F.regexp_extract(url, rf"\A{re.escape(host)}/([^/?#]+/[^/?#]+)", 1)
    return F.nullif(repo, F.lit(""))


def extract_project_name(repo: Column) -> Column:
    """Return the part of ``repo`` after the first slash, or an empty string if it has no slash."""
    return F.regexp_extract(repo, r"(?s)/(.*)", 1)


def is_repo_name(repo: Column) -> Column:
    """Check whether ``repo`` is two non-empty segments separated by a single slash."""
    return repo.isNotNull() & repo.rlike(r"\A[^/]+/[^/]+\z")
