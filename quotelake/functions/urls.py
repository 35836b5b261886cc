"""URL resolution per RFC 3986, section 5.2, for use inside the page extraction task.

`urllib.parse.urljoin` lowercases schemes, collapses empty segments and keeps dot segments in
absolute links. That makes it unsuitable here, because stored URLs are compared as strings.
"""

import re

_URL_PATTERN = re.compile(
    r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.DOTALL
)


def resolve_link(base_url: str, link: str) -> str:
    """Resolve `link` against `base_url` and return the absolute URL."""
    base_scheme, base_host, base_path, base_query, _ = _URL_PATTERN.fullmatch(
        base_url
    ).groups("")
    scheme, host, path, query, fragment = _URL_PATTERN.fullmatch(link).groups("")
    if not scheme and not host:
        if not path:
            return (
                base_scheme + base_host + base_path + (query or base_query) + fragment
            )
        host = base_host
        if not path.startswith("/"):
            path = (base_path[: base_path.rfind("/") + 1] or "/" * bool(host)) + path
    return (
        (scheme or base_scheme) + host + _remove_dot_segments(path) + query + fragment
    )


def _remove_dot_segments(path: str) -> str:
    root = "/" if path.startswith("/") else ""
    segments = path.removeprefix("/").split("/")
    resolved_segments = []
    for segment in segments:
        if segment == "..":
            del resolved_segments[-1:]
        elif segment != ".":
            resolved_segments.append(segment)
    return root + "/".join(
        [*resolved_segments, ""] if segments[-1] in (".", "..") else resolved_segments
    )
