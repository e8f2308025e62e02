"""The stateful streaming latest-pair join equals the batch join across
micro-batches and a restart."""

import os
import tempfile

from ordertide.plans import lines
from ordertide.streaming.reminders import reminders_stream


def test_reminders_stream_matches_batch(spark, odd):
    root = tempfile.mkdtemp(prefix="remind-")
    got = reminders_stream(spark, odd, root)
    want = lines.dispatch_reminders(spark, odd)
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert want.select(*got.columns).exceptAll(got).count() == 0
