"""Fault injection for testing job recovery."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from claimtally.sources.files import Folder

INJECTED_FAILURE_MESSAGE = "stopped by the test"


def run_with_injected_failures(
    job: Callable[[], DataFrame], monkeypatch: pytest.MonkeyPatch
) -> DataFrame:
    """Fail the job once before each table commit, after the data files are written, and retry until it succeeds."""
    original_create_text = Folder.create_text
    failed_commits = set()

    def fail_once(folder: Folder, name: str, text: str) -> None:
        if (folder.location, name) not in failed_commits:
            failed_commits.add((folder.location, name))
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        original_create_text(folder, name, text)

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "create_text", fail_once)
        while True:
            try:
                result_df = job()
            except Exception as error:
                if INJECTED_FAILURE_MESSAGE not in str(error):
                    raise
            else:
                assert failed_commits
                return result_df
