import bisect
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from tests.rows import time_at, make_df, values
from tillbridge.operators.bursts import detect_sliding_window_bursts

BURST_WINDOW = timedelta(seconds=5)


def brute_force_bursts(requests):
    def get_window_index(ts):
        return (ts - datetime(1970, 1, 1)) // BURST_WINDOW

    window_counts = Counter((ip, get_window_index(ts)) for _, ts, ip in requests)
    times_by_ip = {
        source_ip: sorted(ts for _, ts, ip in requests if ip == source_ip)
        for source_ip, _ in window_counts
    }
    rows = []
    for request_id, ts, ip in sorted(requests):
        in_window = times_by_ip[ip][
            bisect.bisect(times_by_ip[ip], ts - BURST_WINDOW) : bisect.bisect(
                times_by_ip[ip], ts
            )
        ]
        if len(in_window) > 20:
            rows.append(
                (
                    request_id,
                    ip,
                    ts,
                    len(in_window),
                    in_window[0],
                    window_counts[ip, get_window_index(ts)] <= 20,
                )
            )
    return rows


def test_detects_bursts_across_window_boundary_unless_a_full_window_apart(spark):
    offsets_by_ip = {"near": (4.9, 5.1), "apart": (0, 5), "just": (0.000001, 5)}
    rows = [
        (time_at(offset), ip)
        for ip, offsets in offsets_by_ip.items()
        for offset in offsets
        for _ in range(20)
    ]
    bursts = detect_sliding_window_bursts(
        make_df(
            spark, "webhook_deliveries", [(i, *row) for i, row in enumerate(rows)] * 2
        )
    )
    assert Counter(values(bursts.drop("request_id"))) == {
        ("near", time_at(5.1), 40, time_at(4.9), True): 20,
        ("just", time_at(5), 40, time_at(0.000001), True): 20,
    }


# The second start time is before the Unix epoch; the third is just before a DST gap in the session time zone.
@pytest.mark.parametrize(
    "start", [time_at(0), datetime(1969, 12, 31, 23, 58), datetime(2024, 3, 31, 1, 58)]
)
def test_bursts_match_brute_force_with_skewed_ips(spark, as_if_large, configure, start):
    configure({"spark.sql.session.timeZone": "Europe/Madrid"})
    rng = random.Random(1)
    requests = [
        (
            i,
            start + timedelta(milliseconds=250 * rng.randrange(1000)),
            f"192.0.2.{i % 3 and i % 5 + 1}",
        )
        for i in range(3000)
    ]
    expected = brute_force_bursts(requests)
    assert {row[-1] for row in expected} == {True, False}
    assert (
        values(
            detect_sliding_window_bursts(
                make_df(spark, "webhook_deliveries", requests + requests[::7])
            )
        )
        == expected
    )
