"""HTTP clients for downloading images and querying the weather service."""

import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Sequence

TIMEOUT_SECONDS = 30


class _NoRedirectHandler(urllib.request.HTTPRedirectHandler):
    def redirect_request(self, *args) -> None:
        return None


def make_downloader(
    allowed_hosts: Sequence[str], timeout_seconds: float = TIMEOUT_SECONDS
) -> Callable[[str], bytes]:
    """Return a function that downloads a URL as bytes and raises on failure.

    URLs come from untrusted events, so only HTTPS URLs on ``allowed_hosts`` are requested
    and redirects are not followed.
    """
    opener = urllib.request.build_opener(_NoRedirectHandler)

    def download(url: str) -> bytes:
        # Object keys may contain spaces and non-ASCII characters. Existing percent-encoding is preserved.
        encoded_url = urllib.parse.quote(url, safe="%/:?=&+,;@!$'()*")
        parts = urllib.parse.urlsplit(encoded_url)
        if parts.scheme != "https" or parts.netloc not in set(allowed_hosts):
            raise ValueError(f"{url} is not an HTTPS URL on an allowed host")
        with opener.open(encoded_url, timeout=timeout_seconds) as response:
            return response.read()

    return download


def json_poster(
    url: str, timeout_seconds: float = TIMEOUT_SECONDS
) -> Callable[[str], tuple[int, bytes | None]]:
    """Return a function that posts a JSON payload to ``url`` and returns the response status and body."""

    def post(payload: str) -> tuple[int, bytes | None]:
        request = urllib.request.Request(
            url, payload.encode(), {"Content-Type": "application/json"}
        )
        try:
            with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
                return response.status, response.read()
        except urllib.error.HTTPError as error:
            return error.code, None

    return post
