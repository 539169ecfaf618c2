"""Test polling the change queue by ID, using Spark's bundled Derby as an embedded in-memory database."""

import random
import time
import uuid

import pytest
from tests.rows import time_at, make_change, values
from tillbridge.queries.sync import follow_queue_stream
from tillbridge.sources.output import OutputFolder
from tillbridge.streaming.service import run_service


@pytest.fixture
def out(spark, tmp_path):
    return OutputFolder(spark, tmp_path / "out", max_parts=1)


def test_consumes_sample_log_in_id_order_across_multiple_polls(spark, data_dir):
    polls = [
        poll_no
        for _, poll_no in values(follow_queue_stream(spark, data_dir), "id", "poll_no")
    ]
    assert (
        polls == sorted(polls)
        and set(polls) == set(range(1, polls[-1] + 1))
        and polls[-1] >= 3
    )
