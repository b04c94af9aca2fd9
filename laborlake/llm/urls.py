"""Parts of a URL in canonical form, as built-in expressions that never fail on a malformed one."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional scheme and user, the host, an optional port, and the path up to any query or fragment.
_URL = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#\\]*@)?+"
    r"(\[[0-9A-Fa-f:.]++\]|[^/?#\\:@\s]++)(?::[0-9]*+)?(?=[/?#\\]|\s*+$)([^?#]*)"
)


def url_host(url: Column | str) -> Column:
    """The host in lower case, without user, port and outer dots; null if there is none. The scheme is optional."""
    return F.nullif(
        F.btrim(F.lower(F.regexp_extract(url, _URL, 1)), F.lit(".")), F.lit("")
    )


def url_path_segments(url: Column | str) -> Column:
    """The path's non-empty segments, percent-decoded where that is possible, with ``.`` and ``..`` resolved."""
    path = F.rtrim(F.regexp_extract(url, _URL, 2))
    decoded = F.coalesce(
        F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path
    )
    segments = F.regexp_extract_all(decoded, F.lit(r"[^/\\]+"), 0)

    def follow(above: Column, segment: Column) -> Column:
        parent = F.slice(above, 1, F.greatest(F.size(above) - 1, F.lit(0)))
        return (
            F.when(segment == ".", above)
            .when(segment == "..", parent)
            .otherwise(F.array_append(above, segment))
        )

    resolved = F.aggregate(segments, F.array().cast("array<string>"), follow)
    return F.when(decoded.rlike(r"[/\\]\.\.?([/\\]|$)"), resolved).otherwise(segments)
