"""One GET with redirects, as a task performs it. Only the standard library is used."""

from __future__ import annotations

import http.client
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping
from typing import NamedTuple
from urllib.parse import quote, urljoin, urlsplit

REDIRECT_STATUSES = (301, 302, 303, 307, 308)
MAX_REDIRECTS = 20
TIMEOUT_SECONDS = 30


class HttpResponse(NamedTuple):
    """What one address answered. The status is ``None`` if it did not answer."""

    status: int | None
    location: str | None = None
    body: str | None = None


Transport = Callable[[str, Mapping[str, str]], HttpResponse]


class _NoRedirectHandler(urllib.request.HTTPRedirectHandler):
    def redirect_request(self, *args, **kwargs):
        return None


def send(url: str, headers: Mapping[str, str]) -> HttpResponse:
    """The transport that goes to the network. It follows no redirect itself."""
    opener = urllib.request.build_opener(_NoRedirectHandler)
    try:
        request = urllib.request.Request(
            quote(url, safe="%/:?&=@+,;[]"), headers=dict(headers)
        )
        with opener.open(request, timeout=TIMEOUT_SECONDS) as answer:
            return HttpResponse(
                answer.status, body=answer.read().decode("utf-8-sig", "replace")
            )
    except urllib.error.HTTPError as refusal:
        with refusal:
            return HttpResponse(refusal.code, refusal.headers.get("Location"))
    except (OSError, ValueError, http.client.HTTPException):
        return HttpResponse(None)


def get(url: str, api_key: str, transport: Transport) -> tuple[HttpResponse, int]:
    """The final reply and the number of redirects, which exceeds the limit if they never end.

    The key goes only to the scheme and host that were asked, and only web addresses are followed.
    """
    origin = urlsplit(url)[:2]
    for n_redirects in range(MAX_REDIRECTS + 1):
        reply = transport(
            url, {"Authorization": api_key} if urlsplit(url)[:2] == origin else {}
        )
        url = _get_redirect_target(url, reply)
        if url is None:
            return reply, n_redirects
    return reply, MAX_REDIRECTS + 1


def _get_redirect_target(url: str, reply: HttpResponse) -> str | None:
    if reply.status not in REDIRECT_STATUSES or not reply.location:
        return None
    try:
        target = urljoin(url, reply.location)
    except ValueError:
        return None
    return target if urlsplit(target).scheme in ("http", "https") else None
