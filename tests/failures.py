"""Fault injection helpers for simulating a job failure between write and publish."""

from contextlib import contextmanager
from unittest.mock import patch

from themetide.sources.versions import VersionedFolder


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_before_save(output_name: str):
    """Raise ``Stopped`` after the named output's files are written but before they are published."""
    original_publish = VersionedFolder.publish

    def publish_or_fail(folder, *args):
        if folder.path.endswith(f"/{output_name}"):
            raise Stopped(output_name)
        original_publish(folder, *args)

    with patch.object(VersionedFolder, "publish", publish_or_fail):
        yield
