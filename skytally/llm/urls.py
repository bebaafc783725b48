"""Column expressions that extract URL components and return null instead of raising errors."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    substring_index,
    try_url_decode,
)

# Capture groups: the host, and everything after the port up to the fragment. The scheme is optional.
_URL_PATTERN = (
    r"(?s)^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//(?:[^/\\?#]*@)?)?+"
    r"(\[[0-9A-Fa-f:.]++\]|[^\s/\\?#:@\[\]]++)(?::\d*+)?(?:([/\\?][^#]*+)|(?=#)|\s*+$)"
)

# Common second-level labels in country-code public suffixes, as in co.uk or com.br.
_REGISTRY_LABELS = "ac co com edu go gob gov ne net or org".split()
_SUFFIX_PATTERN = rf"(?:(?:{'|'.join(_REGISTRY_LABELS)})\.[a-z]{{2}}|[^.\d\]][^.\]]*)"


def extract_host(url: Column) -> Column:
    """Return the lowercase host without user info, port, or leading and trailing dots."""
    return nullif(btrim(lower(regexp_extract(url, _URL_PATTERN, 1)), lit(".")), lit(""))


def extract_path(url: Column) -> Column:
    """Return the percent-decoded path without the query string or repeated and trailing slashes.

    The root path is an empty string.
    """
    raw_path = substring_index(regexp_extract(url, _URL_PATTERN, 2), "?", 1)
    decoded = coalesce(
        try_url_decode(replace(raw_path, lit("+"), lit("%2B"))), raw_path
    )
    return rtrim(regexp_replace(decoded, r"[/\\]+", "/"), lit("/ \t\r\n"))


def extract_public_suffix(host: Column) -> Column:
    """Return the public suffix (e.g. ``de``, ``co.uk``), or null for an IP address or dotless host."""
    return nullif(regexp_extract(host, rf"\.({_SUFFIX_PATTERN})$", 1), lit(""))


def extract_domain(host: Column) -> Column:
    """Return the registered domain (public suffix plus one label), or the host if it has no suffix."""
    registered_domain = regexp_extract(host, rf"(?<![^.])[^.]++\.{_SUFFIX_PATTERN}$", 0)
    return coalesce(nullif(registered_domain, lit("")), host)
