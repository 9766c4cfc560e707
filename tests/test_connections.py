"""Test HTTP connection reuse with fake in-memory responses and no network access."""

import io
import pickle
import socket
from http.client import IncompleteRead
from urllib.error import HTTPError

import pytest

from eventlake.sources.servers import WebServer

HTTP_RESPONSES = {
    b"/plain": b"HTTP/1.1 200 OK\r\nContent-Length: 5\r\n\r\nplain",
    b"/chunked": b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3\r\nchu\r\n4\r\nnked\r\n0\r\n\r\n",
    b"/moved": b"HTTP/1.1 302 Found\r\nLocation: /plain\r\nContent-Length: 2\r\n\r\ngo",
    b"/last": b"HTTP/1.1 200 OK\r\nConnection: close\r\nContent-Length: 4\r\n\r\nlast",
    b"/cut": b"HTTP/1.1 200 OK\r\nContent-Length: 100\r\n\r\ncut",
    b"/missing": b"HTTP/1.1 404 Not Found\r\nContent-Length: 4\r\n\r\ngone",
}


class FakeSocket:
    dropped = closed = False

    def sendall(self, request: bytes) -> None:
        self.answer = b"" if self.dropped else HTTP_RESPONSES[request.split()[1]]

    def makefile(self, mode: str) -> io.BytesIO:
        return io.BytesIO(self.answer)

    def setsockopt(self, *args) -> None:
        pass

    def close(self) -> None:
        self.closed = True


@pytest.fixture
def sockets(monkeypatch) -> list[FakeSocket]:
    created_sockets = []

    def fake_create_connection(*args) -> FakeSocket:
        created_sockets.append(FakeSocket())
        return created_sockets[-1]

    monkeypatch.setenv("no_proxy", "*")
    monkeypatch.setattr(socket, "create_connection", fake_create_connection)
    return created_sockets


def fetch(server: WebServer, path: str, host: str = "example.com") -> bytes:
    with server.open({"url": f"http://{host}/{path}"}) as response:
        return b"".join(iter(lambda: response.read(3), b""))


def test_same_host_requests_and_redirects_reuse_connection(sockets):
    server = WebServer()
    assert [fetch(server, path) for path in ("plain", "chunked", "moved")] == [
        b"plain",
        b"chunked",
        b"plain",
    ]
    assert len(sockets) == 1


def test_only_one_connection_is_open_at_a_time(sockets):
    server = WebServer()
    for path, host in [
        ("plain", "example.com"),
        ("last", "example.org"),
        ("plain", "example.org"),
    ]:
        assert fetch(server, path, host) == path.encode()
    assert [sock.closed for sock in sockets] == [True, True, False]


def test_reconnects_after_idle_connection_is_dropped(sockets):
    server = WebServer()
    fetch(server, "plain")
    sockets[0].dropped = True
    assert fetch(server, "plain") == b"plain"
    assert len(sockets) == 2


@pytest.mark.parametrize("path", ["plain", "chunked"])
def test_connection_is_not_reused_after_partial_read(sockets, path):
    server = WebServer()
    with server.open({"url": f"http://example.com/{path}"}) as response:
        response.read(1)
    assert fetch(server, "plain") == b"plain"
    assert len(sockets) == 2


@pytest.mark.parametrize(
    "path, error", [("cut", IncompleteRead), ("missing", HTTPError)]
)
def test_failed_request_does_not_affect_next_request(sockets, path, error):
    server = WebServer()
    with pytest.raises(error):
        fetch(server, path)
    assert fetch(server, "plain") == b"plain"
    assert len(sockets) == 2


def test_pickling_preserves_config_but_not_connection(sockets):
    server = WebServer(connections=3)
    fetch(server, "plain")
    unpickled = pickle.loads(pickle.dumps(server))
    assert unpickled == server and fetch(unpickled, "plain") == b"plain"
    assert len(sockets) == 2
