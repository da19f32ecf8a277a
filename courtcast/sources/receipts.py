"""Completion markers that record how each output was produced, so reruns can detect stale outputs."""

import hashlib
import json

from pyspark.sql import SparkSession

from courtcast.sources.files import Location


class CompletionMarkers:
    """A directory with one marker file per completed unit of work.

    Each marker is keyed by a fingerprint: any JSON-serializable value that captures the settings and the input and
    output versions. Changing any of these invalidates the marker.
    """

    def __init__(self, spark: SparkSession, marker_dir: str):
        self._folder = Location(spark, marker_dir)

    def __contains__(self, fingerprint: object) -> bool:
        return self._file(fingerprint).exists()

    def add(self, fingerprint: object) -> None:
        if fingerprint not in self:
            self._file(fingerprint).create_text(json.dumps(fingerprint))

    def _file(self, fingerprint: object) -> Location:
        return (
            self._folder
            / f"{hashlib.sha256(json.dumps(fingerprint).encode()).hexdigest()}.json"
        )
