"""WebSocket sink: each message is one text message on one connection per task.

A text frame must be valid UTF-8, so the message is decoded with U+FFFD for
invalid sequences.  Messages are neither merged nor split.  Writing without
an open connection is an error, handled by the write mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions.text import decode_utf8
from .base import Sink


class NotConnected(RuntimeError):
    pass


class WebSocketSink(Sink):
    def __init__(self, url: str, message: Column, client_factory, headers: dict | None = None):
        text = decode_utf8(message) if message is not None else F.lit(None)
        super().__init__("websocket", {"url": F.lit(url), "frame_type": F.lit("text"),
                                       "message": text}, client_factory, {"headers": headers or {}})


class WebSocketClientFactory:
    """Client factory for a real peer; websocket-client is imported on the executor."""

    def __init__(self, url: str, headers: dict | None = None):
        self.url, self.headers = url, headers or {}

    def __call__(self, sink_name: str, partition_id: int):
        import websocket  # optional dependency, present only where the sink is used

        try:
            ws, reason = websocket.create_connection(self.url, header=[f"{k}: {v}" for k, v in self.headers.items()]), None
        except Exception as e:  # each message then fails, by the write mode
            ws, reason = None, f"no open connection: {e}"

        class _Client:
            def send(self, records):
                errors = []
                for r in records.itertuples(index=False):
                    try:
                        if ws is None or not ws.connected:
                            raise NotConnected(reason or "no open connection")
                        ws.send(r.message)
                        errors.append(None)
                    except Exception as e:
                        errors.append(str(e))
                return errors

            def close(self):
                if ws is not None:
                    ws.close()

        return _Client()
