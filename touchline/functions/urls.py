"""Building round urls and resolving links, with built-in expressions only."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.columns import evaluate_once

# A round's url is its competition's base url, the year and the number of the round.
ROUND_URL_FORMAT = "%s/%d/rodada/%d"
ROUND_URL_SUFFIX_PATTERN = r"/[0-9]+/rodada/[0-9]+\z"

# The parts of a url, each with its delimiter (after RFC 3986, appendix B).
URL_PARTS = ("scheme", "host", "path", "query", "fragment")
URL_PATTERN = r"(?s)\A([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"


def round_url(base_url: Column, year: Column, round_number: Column) -> Column:
    """The url of one round's page."""
    return F.format_string(ROUND_URL_FORMAT, base_url, year, round_number)


def extract_base_url(url: Column) -> Column:
    """The url without its year and round, or the whole url if it has no such ending."""
    return F.regexp_replace(url, ROUND_URL_SUFFIX_PATTERN, "")


def extract_authority(url: Column) -> Column:
    """The ``//host:port`` part of a url in lower case; empty if there is none."""
    return F.lower(_parse_url(url)["host"])


def resolve_link(base: Column, link: Column) -> Column:
    """Resolve a link against a base url by RFC 3986. Absolute links stay and nothing is re-encoded."""
    both = F.struct(_parse_url(base).alias("base"), _parse_url(link).alias("link"))
    return F.when(
        link.isNotNull(),
        evaluate_once(both, lambda urls: _resolve(urls["base"], urls["link"])),
    )


def _parse_url(url: Column) -> Column:
    return F.struct(
        *(
            F.regexp_extract(url, URL_PATTERN, group).alias(name)
            for group, name in enumerate(URL_PARTS, 1)
        )
    )


def _resolve(base: Column, link: Column) -> Column:
    scheme, host, path, query, fragment = (link[name] for name in URL_PARTS)
    is_bare_host = (base["host"] != "") & (base["path"] == "")
    folder = F.when(is_bare_host, "/").otherwise(
        F.regexp_extract(base["path"], "(?s)^.*/", 0)
    )
    full_path = F.when((host != "") | path.startswith("/"), path).otherwise(
        F.concat(folder, path)
    )
    same_page = F.concat(
        base["host"], base["path"], _default_if_empty(query, base["query"])
    )
    other_page = F.concat(
        _default_if_empty(host, base["host"]), _remove_dot_segments(full_path), query
    )
    page = F.when(scheme != "", F.concat(host, path, query)).when(
        (host == "") & (path == ""), same_page
    )
    return F.concat(
        _default_if_empty(scheme, base["scheme"]), page.otherwise(other_page), fragment
    )


def _default_if_empty(part: Column, fallback: Column) -> Column:
    return F.when(part != "", part).otherwise(fallback)


def _remove_dot_segments(path: Column) -> Column:
    def step(kept: Column, segment: Column) -> Column:
        parent = F.regexp_replace(kept, r"/[^/]*\z", "")
        return (
            F.when(segment == "/.", kept)
            .when(segment == "/..", parent)
            .otherwise(F.concat(kept, segment))
        )

    ends_in_folder = F.regexp_replace(path, r"(/\.\.?)\z", "$1/")
    return F.aggregate(F.split(ends_in_folder, "(?=/)"), F.lit(""), step)
