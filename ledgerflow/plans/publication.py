"""Publishing the reporting tables all or nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerflow.plans.run import PUBLISHED, publish_reporting
from ledgerflow.sinks.versions import Version, VersionedFolder


def publish_snapshot(folder: VersionedFolder, **inputs: DataFrame) -> Version:
    """Run the reporting job and publish its six tables as one new version of ``folder``.

    ``inputs`` and options are those of :func:`ledgerflow.plans.run.publish_reporting`. Until all six
    are written, and for ever if the run stops before, readers get the six tables of the version before.
    """
    base, target = folder.latest(), folder.new_target()
    publish_reporting(folder.spark, target, **inputs)
    tables = {name: folder.written(target, name, target.read(folder.spark, name).schema) for name in PUBLISHED}
    return folder.publish(base, tables)
