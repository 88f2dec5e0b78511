"""Canonicalize URLs and classify them as pages, placeholders or junk."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    substring_index,
    when,
)

from ballotlink.election import URL_PLACEHOLDER
from ballotlink.functions.text import WHITE_SPACE, Text, as_column, trim_white_space

_SCHEME_AND_SUBDOMAIN = r"\A(?:https?://)?(?:www\.|m\.)?"
_HOST_AND_PATH = rf"\A[^./{WHITE_SPACE}]*+\.[^/{WHITE_SPACE}]*+/[^{WHITE_SPACE}]*+\z"
_FIRST_ID_PARAM = r"(?s)\A[^?]*+\?(?:.*?&)??(id=[^&]*+)"


def is_placeholder(url: Text, token: str = URL_PLACEHOLDER) -> Column:
    """Check whether the value is null or the "no page found" token, ignoring its case."""
    return coalesce(lower(url) == token, lit(True))


def is_web_url(url: Text) -> Column:
    """Check whether the value starts with an HTTP(S) scheme and contains no whitespace."""
    return as_column(url).rlike(rf"\Ahttps?://[^{WHITE_SPACE}]*+\z")


def page_key(url: Text) -> Column:
    """Return the canonical form of a URL, or null if the value is not a page URL.

    Lowercases the URL and strips the scheme, ``www.`` or ``m.`` subdomain, fragment and query
    string. Only the first ``id=`` parameter is kept, because it identifies the page.
    """
    cleaned_url = substring_index(lower(trim_white_space(url)), "#", 1)
    base_url = regexp_replace(
        substring_index(cleaned_url, "?", 1), _SCHEME_AND_SUBDOMAIN, ""
    )
    host_and_path = regexp_extract_all(
        rtrim(base_url, lit("/")), lit(_HOST_AND_PATH), 0
    )
    id_param = regexp_extract_all(cleaned_url, lit(_FIRST_ID_PARAM), 1)
    return concat(get(host_and_path, 0), concat_ws("?", lit(""), id_param))


def classify_url(url: Text, key: Text) -> Column:
    """Classify a URL as ``page``, ``placeholder`` or ``junk``, given its :func:`page_key`."""
    return (
        when(as_column(key).isNotNull(), "page")
        .when(is_placeholder(trim_white_space(url)), "placeholder")
        .otherwise("junk")
    )
