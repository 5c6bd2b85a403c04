"""Column expressions for post links and URL normalisation."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME = r"\A(?i:https?)://"
# Matches a non-empty query parameter that is not a UTM tracking parameter.
_NON_TRACKING_PARAMETER = r"(?<![^&])(?!utm_)[^&]+"


def first_link(urls: Column | str = "urls") -> Column:
    """Return the first link, or null if the array is null or empty."""
    return F.get(urls, 0)


def link_count(urls: Column | str = "urls") -> Column:
    """Count the links, including null elements. A null array returns null."""
    return F.array_size(urls)


def joined_links(urls: Column | str = "urls") -> Column:
    """Join links with tabs, treating null elements as empty strings. A null array returns null."""
    return F.array_join(urls, "\t", "")


def is_linked() -> Column:
    """Return whether a post has a timestamp and a non-empty ``urls`` array. Never null."""
    return F.col("post_ts").isNotNull() & F.coalesce(link_count() > 0, F.lit(False))


def normalise_host(host: Column | str) -> Column:
    """Lowercase a hostname's ASCII letters and strip one leading ``www.``."""
    lowercase_host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_replace(lowercase_host, r"\Awww\.", "")


def link_host(url: Column | str) -> Column:
    """Return the normalised host of an HTTP(S) URL, or an empty string for other URLs."""
    return normalise_host(F.regexp_extract(url, _SCHEME + "([^/?#:]*)", 1))


def normal_url(url: Column | str) -> Column:
    """Normalise a URL so that equivalent links compare equal.

    Lowercases the host and strips surrounding spaces, the scheme, ``www.``, trailing slashes,
    ``utm_`` parameters and the fragment. Path case and the order of other parameters are preserved.
    """
    stripped_url = F.regexp_replace(F.substring_index(F.trim(url), "#", 1), _SCHEME, "")
    host_and_path = F.substring_index(stripped_url, "?", 1)
    host = F.substring_index(host_and_path, "/", 1)
    path = F.rtrim(F.substr(host_and_path, F.length(host) + 1), F.lit("/"))
    query = F.substr(stripped_url, F.length(host_and_path) + 2)
    parameters = F.array_join(
        F.regexp_extract_all(query, F.lit(_NON_TRACKING_PARAMETER), 0), "&"
    )
    return F.concat(
        normalise_host(host),
        path,
        F.when(parameters != "", "?").otherwise(""),
        parameters,
    )
