"""Fault injection helpers that fail a job at critical points."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from tripmill.sources.files import Files


class Stopped(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping_before_publishing(table: str, version: int) -> Iterator[None]:
    """Inject a failure after a table version's data is written but before the version is committed."""
    original_publish = Files.publish_text

    def publish_or_fail(fs: Files, text: str, path: str) -> None:
        if fs.path(path).endswith(f"/{table}/versions/{version:010d}.json"):
            raise Stopped
        original_publish(fs, text, path)

    with patch.object(Files, "publish_text", publish_or_fail):
        yield
