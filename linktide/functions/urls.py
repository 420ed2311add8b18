"""Column expressions for URL parsing, RFC 3986 reference resolution, and normalization to node ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS = ("scheme", "authority", "path", "query", "fragment")
_URL_PATTERN = (
    r"(?s)\A([A-Za-z][A-Za-z0-9+.-]*+:)?(//[^/?#]*+)?([^?#]*+)(\?[^#]*+)?(.*)"
)
_AUTHORITY_PATTERN = r"(?s)\A(//(?:.*@)?)(\[[^\]]*+\]|[^:]*+)(.*)"
_DOT_SEGMENT_PATTERN = r"/\.\.?(/|\z)"


def address_parts(address: Column) -> Column:
    """Parse a URL into a struct of scheme, authority, path, query and fragment.

    Each component keeps its delimiter, so an empty query is distinguishable from a missing one.
    """
    return F.struct(
        *(
            F.regexp_extract(address, _URL_PATTERN, group).alias(name)
            for group, name in enumerate(_URL_PARTS, 1)
        )
    )


def resolve_url(reference: Column, base: Column) -> Column:
    """Resolve a reference against a base URL. The arguments and result are :func:`address_parts` structs."""
    has_scheme = reference["scheme"] != ""
    overrides_authority = has_scheme | (reference["authority"] != "")
    inherits_path = ~overrides_authority & (reference["path"] == "")
    base_dir = F.when(base["path"] == "", "/").otherwise(
        F.regexp_extract(base["path"], r"(?s)\A.*/", 0)
    )
    prefix = F.when(
        overrides_authority | reference["path"].startswith("/"), ""
    ).otherwise(base_dir)
    path = _remove_dot_segments(F.concat(prefix, reference["path"]))
    return F.struct(
        F.when(has_scheme, reference["scheme"])
        .otherwise(base["scheme"])
        .alias("scheme"),
        F.when(overrides_authority, reference["authority"])
        .otherwise(base["authority"])
        .alias("authority"),
        F.when(inherits_path, base["path"]).otherwise(path).alias("path"),
        F.when(inherits_path & (reference["query"] == ""), base["query"])
        .otherwise(reference["query"])
        .alias("query"),
        reference["fragment"].alias("fragment"),
    )


def url_rejection_reason(parts: Column) -> Column:
    """Return why a URL is not a valid node id (``not_http``, ``no_host`` or ``white_space``), or null if valid."""
    return (
        F.when(~parts["scheme"].rlike(r"(?i)\Ahttps?:"), "not_http")
        .when(
            F.regexp_extract(parts["authority"], _AUTHORITY_PATTERN, 2) == "", "no_host"
        )
        .when(
            F.concat(*(parts[name] for name in _URL_PARTS)).rlike(r"\s"), "white_space"
        )
    )


def normalize_url(parts: Column) -> Column:
    """Normalize a valid URL to a node id: lowercase the scheme and host, default the path to ``/``, drop the fragment."""
    userinfo, host, port = (
        F.regexp_extract(parts["authority"], _AUTHORITY_PATTERN, group)
        for group in (1, 2, 3)
    )
    path = F.when(parts["path"] == "", "/").otherwise(parts["path"])
    return F.concat(
        F.lower(parts["scheme"]), userinfo, F.lower(host), port, path, parts["query"]
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"/[^/]*+\z", "")
        return (
            F.when(segment == "/..", parent)
            .when(segment == "/.", acc)
            .otherwise(F.concat(acc, segment))
        )

    segments = F.regexp_extract_all(
        F.regexp_replace(path, r"/\.\.?\z", "$0/"), F.lit("/[^/]*+"), 0
    )
    return F.when(
        path.rlike(_DOT_SEGMENT_PATTERN),
        F.aggregate(segments, F.lit(""), apply_segment),
    ).otherwise(path)
