"""Domain and name normalization. Only ASCII letters (A-Z) are lowercased."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(identifier: str) -> str:
    """Backtick-quote a column, table or folder name so Spark accepts any special characters."""
    return "`" + identifier.replace("`", "``") + "`"


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def canonical_domain(raw_domain: Column | str) -> Column:
    """Trim and lowercase a domain, then strip the scheme, 'www.', path and trailing dots."""
    host = F.regexp_extract(
        ascii_lower(F.trim(raw_domain)), r"\A(?:https?://)?(?:www\.)?([^/]*)", 1
    )
    return F.rtrim(host, F.lit("."))


def tidy_name(name: Column | str) -> Column:
    """Lowercase a name, collapse whitespace to single spaces and trim it."""
    return F.trim(F.regexp_replace(ascii_lower(name), r"[ \t\r\n]+", " "))


def alphanumeric_name(name: Column | str) -> Column:
    """Lowercase a name and keep only a-z and 0-9."""
    return F.regexp_replace(ascii_lower(name), "[^a-z0-9]+", "")


def comparable_name(name: Column | str) -> Column:
    """Lowercase a name and keep only Unicode letters and digits."""
    return F.regexp_replace(ascii_lower(name), r"[^\p{L}\p{N}]+", "")
