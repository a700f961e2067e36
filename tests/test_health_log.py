from functools import partial
from types import SimpleNamespace

from curbline.sources.tables import AppendTally
from curbline.streaming import monitoring
from curbline.streaming.monitoring import HealthLog
from tests.comparing import to_sorted_rows

TOPIC = SimpleNamespace(backlog_meter=lambda: lambda _, consumed: 100 - consumed)


def make_output_with_progress(batch_id: int, hour: int) -> dict:
    """Build a stub output whose streaming query reports progress for one ten-row batch."""
    progress = SimpleNamespace(
        batchId=batch_id,
        timestamp=f"2024-10-01T{hour:02d}:30:00.000Z",
        durationMs={"addBatch": 400, "triggerExecution": 500},
        numInputRows=10,
        sources=[None],
        observedMetrics={},
        stateOperators=[],
    )
    return {"events": SimpleNamespace(query=SimpleNamespace(recentProgress=[progress]))}


def test_compacts_small_files_and_resumes_after_restart(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(monitoring, "AppendTally", partial(AppendTally, max_appends=3))
    health_log = HealthLog(spark, f"{tmp_path}/health", TOPIC)
    for batch_id, hour in enumerate([8, 8, 9, 9, 9]):
        health_log.record(make_output_with_progress(batch_id, hour))
    assert len(list(tmp_path.glob("health/epoch_hour=*/*.parquet"))) == 2

    restarted_log = HealthLog(spark, f"{tmp_path}/health", TOPIC)
    for batch_id in (4, 5):
        restarted_log.record(make_output_with_progress(batch_id, 9))
    expected = [(batch_id, 90 - 10 * batch_id) for batch_id in range(6)]
    assert to_sorted_rows(restarted_log.read(), "batch_id", "backlog_rows") == expected
    assert "epoch_hour" not in restarted_log.read().columns
