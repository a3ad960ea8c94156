"""Transport layer for the remote service. Any callable matching `Transport` can replace HTTP."""

from __future__ import annotations

import http.client
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass

from panelgauge.spec import YearRange


@dataclass(frozen=True)
class PageRequest:
    """A request for a single page. If `indicator_code` is None, it targets the country list."""

    request_id: int
    indicator_code: str | None
    page_no: int


@dataclass(frozen=True)
class PageResponse:
    """The raw response for a page. All fields are None if no response was received.

    A transport may set `indicator_code` to the indicator that was actually served. Otherwise the
    response is recorded under the requested indicator.
    """

    http_status: int | None = None
    body: str | None = None
    indicator_code: str | None = None


# Takes a page request, a year range and a timeout in seconds. It is pickled and runs on executors.
Transport = Callable[[PageRequest, YearRange, float], PageResponse]


@dataclass(frozen=True)
class HttpTransport:
    """Calls the indicator service at `base_url`, with the paths and page sizes that it expects."""

    base_url: str
    countries_per_page: int = 300
    figures_per_page: int = 20_000

    def url(self, page_request: PageRequest, years: YearRange) -> str:
        path = "country"
        query = {"per_page": self.countries_per_page}
        if page_request.indicator_code is not None:
            path = f"country/all/indicator/{urllib.parse.quote(page_request.indicator_code, safe='')}"
            query = {
                "per_page": self.figures_per_page,
                "date": f"{years.first}:{years.last}",
            }
        query = {"format": "json", **query, "page": page_request.page_no}
        query_string = urllib.parse.urlencode(query, safe=":")
        return f"{self.base_url.rstrip('/')}/{path}?{query_string}"

    def __call__(
        self, page_request: PageRequest, years: YearRange, timeout: float
    ) -> PageResponse:
        try:
            with _open_url(self.url(page_request, years), timeout) as response:
                return PageResponse(
                    response.status, response.read().decode("utf-8-sig", "replace")
                )
        except (OSError, http.client.HTTPException):
            return PageResponse()


def _open_url(url: str, timeout: float):
    """Open a URL and return the response, even on an HTTP error, so its body can be stored."""
    try:
        return urllib.request.urlopen(url, timeout=timeout)
    except urllib.error.HTTPError as error:
        return error
