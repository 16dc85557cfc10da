"""Tests for the HTTP clients against a stubbed network. Hosts and responses are synthetic."""

import io
import urllib.error
import urllib.request
import urllib.response

import pytest

from eventlake.sources import web


@pytest.fixture
def network(monkeypatch):
    """Stub HTTPS to echo the GET URL or POST body. URLs containing ``missing`` return 404, and ``moved`` 302."""

    def fake_https_open(handler, request):
        status = (
            404
            if "missing" in request.full_url
            else 302 if "moved" in request.full_url else 200
        )
        body = request.data or request.full_url.encode()
        headers = {"location": "https://elsewhere.example/"}
        response = urllib.response.addinfourl(
            io.BytesIO(body), headers, request.full_url, status
        )
        response.msg = "made up"
        return response

    monkeypatch.setattr(urllib.request.HTTPSHandler, "https_open", fake_https_open)


def test_download_percent_encodes_url_without_double_encoding(network):
    download = web.make_downloader(["objects.example"])
    assert (
        download("https://objects.example/a b%2Fä.pgm")
        == b"https://objects.example/a%20b%2F%C3%A4.pgm"
    )


@pytest.mark.parametrize("name", ["missing", "moved"])
def test_download_raises_on_not_found_or_redirect(network, name):
    with pytest.raises(urllib.error.HTTPError):
        web.make_downloader(["objects.example"])(f"https://objects.example/{name}")


@pytest.mark.parametrize(
    "url",
    [
        "file:///etc/hosts",
        "http://objects.example/a",
        "https://objects.example@elsewhere.example/a",
        "a.pgm",
    ],
)
def test_download_rejects_disallowed_schemes_and_hosts(network, url):
    with pytest.raises(ValueError, match="allowed host"):
        web.make_downloader(["objects.example"])(url)


def test_post_returns_status_and_response_body(network):
    assert web.json_poster("https://weather.example/")('{"id":"7"}') == (
        200,
        b'{"id":"7"}',
    )
    assert web.json_poster("https://weather.example/missing")("{}") == (404, None)
