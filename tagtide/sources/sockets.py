"""Streaming source that reads relay lines from a TCP endpoint.

Spark's built-in socket source never reconnects after the peer closes the connection, and cannot
resume from a checkpoint. This source reconnects on the next trigger and supports resuming.
"""

import logging
import socket
import time
import uuid
from collections.abc import Iterator
from contextlib import suppress
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

_CONNECT_SECONDS = 1.0
_BYTES_PER_TASK = 4 << 20
# Data beyond this limit stays in the socket buffer, which applies backpressure to the sender.
_TASKS_PER_BATCH = 16


def read_socket_lines(
    spark: SparkSession, host: str, port: int, source: type["SocketLines"] | None = None
) -> DataFrame:
    """Stream lines from a TCP endpoint as ``(line_id, port, received_at, line)``.

    Ids increase in arrival order. They are clock-based, so they keep increasing after a restart.
    To customize the connection, pass a subclass of ``SocketLines`` as ``source``.

    Sockets are not replayable, so in-flight lines are lost when the job stops. Have the sender
    write landing files when counts must be exact.
    """
    source = source or SocketLines
    spark.dataSource.register(source)
    lines = spark.readStream.load(format=source.name(), host=host, port=port)
    return lines.select("line_id", lit(port).alias("port"), "received_at", "line")


class SocketLines(DataSource):
    """Python data source used by ``read_socket_lines``."""

    def schema(self) -> str:
        return "line_id BIGINT, received_at TIMESTAMP, line STRING"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _SocketReader(self)

    def connect(self) -> socket.socket:
        """Open a connection to the endpoint, or raise ``OSError``."""
        address = (self.options["host"], int(self.options["port"]))
        connection = socket.create_connection(address, _CONNECT_SECONDS)
        connection.setsockopt(socket.SOL_SOCKET, socket.SO_KEEPALIVE, 1)
        return connection


class _SocketReader(DataSourceStreamReader):
    """Stream reader that buffers chunks of complete lines until their batch is committed.

    Offsets include a run id to detect stale offsets from before a restart, whose chunks are no
    longer available.
    """

    def __init__(self, source: SocketLines):
        self._source = source
        self._run = uuid.uuid4().hex
        self._connection: socket.socket | None = None
        self._unfinished = bytearray()
        self._chunks: dict[int, InputPartition] = {}
        self._received = 0
        self._free_id = 0

    def initialOffset(self) -> dict:
        return {"run": self._run, "chunks": 0}

    def latestOffset(self) -> dict:
        for _ in range(_TASKS_PER_BATCH):
            if lines := self._receive_lines():
                self._hold(lines)
            if not lines or self._connection is None:
                break
        return {"run": self._run, "chunks": self._received}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        chunk_ids = range(self._own_chunks(start), self._own_chunks(end))
        return [self._chunks[chunk_id] for chunk_id in chunk_ids] or [
            InputPartition((0, None, b""))
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        first_id, received_at, data = partition.value
        lines = pa.array(
            [line.decode(errors="replace") for line in data.splitlines()], pa.string()
        )
        timestamps = pa.repeat(
            pa.scalar(received_at, pa.timestamp("us", "UTC")), len(lines)
        )
        ids = pa.array(range(first_id, first_id + len(lines)), pa.int64())
        yield pa.record_batch(
            [ids, timestamps, lines], ["line_id", "received_at", "line"]
        )

    def commit(self, end: dict) -> None:
        self._chunks = {
            n: chunk for n, chunk in self._chunks.items() if n >= self._own_chunks(end)
        }

    def stop(self) -> None:
        if self._connection:
            self._connection.close()
            self._connection = None

    def _hold(self, lines: bytes) -> None:
        """Buffer a chunk and reserve one id per byte, an upper bound on its line count."""
        first_id = max(self._free_id, time.time_ns())
        self._free_id = first_id + len(lines)
        self._chunks[self._received] = InputPartition(
            (first_id, datetime.now(UTC), lines)
        )
        self._received += 1

    def _own_chunks(self, offset: dict) -> int:
        return offset["chunks"] if offset["run"] == self._run else 0

    def _receive_lines(self) -> bytes:
        """Return the complete lines received so far. A disconnect flushes any partial line."""
        try:
            self._receive()
            complete_length = self._unfinished.rfind(b"\n") + 1
        except OSError as error:
            logging.getLogger(__name__).warning(
                "no connection, will try again: %r", error
            )
            self.stop()
            complete_length = len(self._unfinished)
        lines = bytes(self._unfinished[:complete_length])
        del self._unfinished[:complete_length]
        return lines

    def _receive(self) -> None:
        if self._connection is None:
            self._connection = self._source.connect()
            self._connection.setblocking(False)
        target_size = len(self._unfinished) + _BYTES_PER_TASK
        with suppress(BlockingIOError):
            while len(self._unfinished) < target_size:
                data = self._connection.recv(target_size - len(self._unfinished))
                if not data:
                    raise ConnectionResetError("closed by the sender")
                self._unfinished += data
