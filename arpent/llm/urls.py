"""SQL expression builders for parsing and normalizing URLs and extracting page aliases from HTML."""

from arpent.functions.text import trim
from arpent.llm.columns import bind, lower_ascii

# Tracking query parameters, which identify the traffic source and don't affect page content.
_TRACKING_PARAM = r"(?i)\A(?:utm_[a-z]+|gclid|fbclid|msclkid)(?:=|\z)"
# Matches link and meta tags. Also consumes comments and scripts so that tags inside them are skipped.
_TAG = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_IS_CANONICAL = r"(?is)\Alink\b.*\srel\s*=\s*[\x22\x27]?canonical\b"
_IS_REFRESH = r"(?is)\Ameta\b.*\shttp-equiv\s*=\s*[\x22\x27]?refresh\b"
_CANONICAL_TARGET = r"(?i)\shref\s*=\s*[\x22\x27]?\s*([^\x22\x27\s]*)"
_REFRESH_TARGET = r"(?i)[;,\s]url\s*=\s*[\x22\x27]?([^\x22\x27\s]*)"


def host(url: str) -> str:
    """Extract the ASCII-lowercased host, from the first `://` up to a `/`, `?` or `#`; empty if there is none."""
    return lower_ascii(f"regexp_extract(coalesce({url}, ''), '://([^/?#]*)', 1)")


def path(url: str) -> str:
    """Extract the path, from the end of the host up to a `?` or `#`; empty if there is no `://`."""
    return f"regexp_extract(coalesce({url}, ''), '://[^/?#]*([^?#]*)', 1)"


def address(url: str) -> str:
    """Normalize a URL to a canonical form starting with `://`; null if it has no host.

    Removes the scheme, user info, default ports, trailing host dot, dot segments, tracking parameters and fragment.
    """
    query_params = f"split(regexp_extract({url}, r'://[^?#]*\\?([^#]*)', 1), '&')"
    return bind(
        "concat('://', nullif(site, ''), steps, if(query = '', '', '?'), query)",
        site=rf"regexp_replace({host(url)}, r'(?s)\A.*@|\.?(?::(?:80|443)?)?\z', '')",
        steps=_remove_dot_segments(path(url)),
        query=f"array_join(filter({query_params}, it -> it <> '' AND it NOT RLIKE r'{_TRACKING_PARAM}'), '&')",
    )


def resolve_url(reference: str, base_url: str) -> str:
    """Resolve a reference against `base_url` to an absolute URL; null for opaque URIs such as `mailto:`."""
    origin = f"regexp_extract({base_url}, r'(?s)\\A.*?://[^/?#]*', 0)"
    base_dir = (
        f"coalesce(nullif(regexp_extract({path(base_url)}, r'(?s)\\A.*/', 0), ''), '/')"
    )
    return bind(
        f"""CASE WHEN link RLIKE r'\\A[A-Za-z][A-Za-z0-9+.-]*://' THEN link
            WHEN link RLIKE r'\\A[A-Za-z][A-Za-z0-9+.-]*:' THEN NULL
            WHEN startswith(link, '//') THEN concat(':', link)
            WHEN startswith(link, '/') THEN concat({origin}, link)
            WHEN startswith(link, '?') THEN concat({origin}, {path(base_url)}, link)
            WHEN link = '' OR startswith(link, '#') THEN {base_url}
            ELSE concat({origin}, {base_dir}, link) END""",
        link=trim(reference),
    )


def extract_aliases(html: str) -> str:
    """Extract the target URLs of a page's canonical links and meta refresh redirects."""
    target = f"""CASE WHEN tag RLIKE r'{_IS_CANONICAL}' THEN regexp_extract(tag, r'{_CANONICAL_TARGET}', 1)
        WHEN tag RLIKE r'{_IS_REFRESH}' THEN regexp_extract(tag, r'{_REFRESH_TARGET}', 1) END"""
    tags = f"regexp_extract_all(coalesce({html}, ''), r'{_TAG}', 1)"
    return f"array_compact(transform({tags}, tag -> replace({target}, '&amp;', '&')))"


def _remove_dot_segments(path_expr: str) -> str:
    resolved_segments = r"""aggregate(split(substr(whole, 2), '/'), '', (done, step) -> CASE step
        WHEN '.' THEN done WHEN '..' THEN regexp_replace(done, r'/[^/]*\z', '') ELSE concat(done, '/', step) END)"""
    resolved_path = (
        rf"concat({resolved_segments}, if(whole RLIKE r'/\.\.?\z', '/', ''))"
    )
    normalized_path = f"CASE WHEN whole = '' THEN '/' WHEN contains(whole, '/.') THEN {resolved_path} ELSE whole END"
    return bind(normalized_path, whole=path_expr)
