"""The command line resolves job names to job functions."""

from __future__ import annotations

import pytest

from keyflow.__main__ import find_job
from keyflow.plans import counts
from keyflow.streaming import jobs


def test_job_names_resolve():
    assert find_job("clicks_per_region") is counts.clicks_per_region
    assert find_job("clicks_per_region_stream") is jobs.clicks_per_region_stream


@pytest.mark.parametrize("name", ["no_such_job", "_latest_change", "F"])
def test_unknown_or_private_names_are_refused(name):
    with pytest.raises(SystemExit):
        find_job(name)
