"""HTTP keep-alive support: reuse a connection to a host to avoid a handshake per file."""

from http.client import HTTPConnection, HTTPException, HTTPResponse
from urllib.parse import urlsplit
from urllib.request import HTTPHandler, HTTPSHandler, Request

from eventlake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)


class KeepAliveHandler(HTTPHandler, HTTPSHandler):
    """A urllib handler that reuses its last connection for consecutive requests to the same host.

    Responses must be read sequentially. Each proxied request opens a new connection.
    """

    def __init__(self):
        super().__init__()
        self.origin = self.connection = self.response = None

    def do_open(
        self, http_class: type[HTTPConnection], request: Request, **options
    ) -> HTTPResponse:
        if not request.host or request.host != urlsplit(request.full_url).netloc:
            return super().do_open(http_class, request, **options)
        origin = (request.type, request.host)
        if (
            origin == self.origin
            and self.response is not None
            and self.response.was_read_whole()
        ):
            try:
                return self._ask(request)
            except (OSError, HTTPException):
                # The host may drop an idle connection at any time, so reconnect instead of failing the request.
                pass
        self.close()
        self.origin, self.connection = origin, http_class(
            request.host, timeout=request.timeout, **options
        )
        self.connection.response_class = _Response
        return self._ask(request)

    def close(self) -> None:
        if self.connection is not None:
            self.connection.close()

    def _ask(self, request: Request) -> HTTPResponse:
        self.response = None
        self.connection.request(
            request.get_method(), request.selector, headers=dict(request.header_items())
        )
        self.response = response = self.connection.getresponse()
        # urllib's redirect and error handlers expect these attributes.
        response.url, response.msg = request.full_url, response.reason
        return response


class _Response(HTTPResponse):
    abandoned = False

    def close(self) -> None:
        self.abandoned |= not self.isclosed()
        super().close()

    def was_read_whole(self) -> bool:
        """Return whether the body was fully consumed. Unread bytes would be parsed as the next response."""
        return self.isclosed() and not self.abandoned and not self.length
