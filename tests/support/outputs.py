"""Helpers for inspecting job output and injecting mid-job failures."""

import csv
from contextlib import contextmanager
from pathlib import Path

import pytest

from fleetroll.sources.files import HadoopPath


def read_csv_folder(folder: Path):
    """Return the header shared by all CSV files in ``folder`` and their rows, in file name order."""
    headers, rows = set(), []
    for path in sorted(folder.glob("*.csv")):
        with open(path, newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        headers.add(tuple(header))
        rows += records
    (header,) = headers
    return list(header), rows


def get_file_mtimes(folder: Path):
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


@contextmanager
def stopped_before_finishing(path_part: str):
    """Inject a failure into the enclosed job and assert that it raises.

    The job fails after writing its data, just before publishing a marker whose path contains ``path_part``.
    """
    original_publish = HadoopPath.publish_text

    def publish_or_fail(hadoop_path, text):
        if path_part in hadoop_path.path:
            raise RuntimeError("stopped on purpose")
        original_publish(hadoop_path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(HadoopPath, "publish_text", publish_or_fail)
        yield
