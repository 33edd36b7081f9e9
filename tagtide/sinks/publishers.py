"""Publishers: callbacks that receive each batch's leaderboard as ``(label, count)`` rows."""

import logging
import urllib.parse
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame

from tagtide.operators.payloads import chart_payload

_log = logging.getLogger(__name__)

Publisher = Callable[[DataFrame, datetime], None]

# Sends form fields to a URL with a timeout in seconds, and raises on failure.
Sender = Callable[[str, Mapping[str, str], float], None]

_MAX_ROWS = 2**31 - 1


def console_sink(board: DataFrame, batch_time: datetime) -> None:
    """Print the batch time followed by the full leaderboard."""
    print(f"Board at {batch_time:%Y-%m-%d %H:%M:%S %Z}")
    board.show(_MAX_ROWS, truncate=False)


def post_form(url: str, fields: Mapping[str, str], timeout: float) -> None:
    """POST form fields to ``url``, raising on an HTTP error status. This is the default sender."""
    with urllib.request.urlopen(url, urllib.parse.urlencode(fields).encode(), timeout):
        pass


def http_sink(url: str, timeout: float = 1.0, sender: Sender = post_form) -> Publisher:
    """Create a publisher that posts each leaderboard as the form fields ``label`` and ``data``.

    Failed requests are logged and not retried, since the next leaderboard supersedes them.
    """

    def publish(board: DataFrame, batch_time: datetime) -> None:
        fields = chart_payload(board).first().asDict()
        try:
            sender(url, fields, timeout)
        except Exception as error:
            _log.warning("the board of %s did not reach %s: %r", batch_time, url, error)

    return publish


@dataclass
class RecordingSender:
    """Fake sender for dry runs that fails the first ``outages`` calls, then records payloads."""

    outages: int = 0
    payloads: list[dict[str, str]] = field(default_factory=list)

    def __call__(self, url: str, fields: Mapping[str, str], timeout: float) -> None:
        if self.outages > 0:
            self.outages -= 1
            raise ConnectionError("rehearsed outage")
        self.payloads.append(dict(fields))
