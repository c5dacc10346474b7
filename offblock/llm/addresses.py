"""Column expressions that extract URL components. They accept any text and never fail."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from offblock.llm.batches import sanitize_text

# An optional scheme and user, then the host, an optional port, and the path up to the query or fragment.
_URL_PATTERN = r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#@]*+@)?(\[[^\]]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#]*+)"

# The last two labels of a host, or three under a country-code second-level domain such as "co.uk".
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gob|gov|net|org)\.[a-z]{2}|[^.]++))$"
)


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host, or null if there is none. A bare name, such as a source name, is treated as a host."""
    host = F.lower(F.regexp_extract(sanitize_text(url), _URL_PATTERN, 1))
    return F.when(host != "", host)


def extract_path(url: Column | str) -> Column:
    """Return the URL path, or an empty string if there is none."""
    return F.regexp_extract(sanitize_text(url), _URL_PATTERN, 2)


def extract_domain(host: Column) -> Column:
    """Return the host's registered domain. A single-label host is returned unchanged."""
    domain = F.regexp_extract(host, _DOMAIN_PATTERN, 1)
    return F.when(domain != "", domain).otherwise(host)


def extract_tld(host: Column) -> Column:
    """Return the top-level domain, or an empty string for a single-label host."""
    return F.regexp_extract(host, r"\.([^.]++)$", 1)
