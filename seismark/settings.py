"""Dashboard settings and default job intervals."""

from __future__ import annotations

from dataclasses import dataclass, fields

# Supported event windows, in hours.
WINDOW_HOURS = (1, 6, 24, 168)

INGEST_INTERVAL_SECONDS = 30
POLL_INTERVAL_SECONDS = 60
REFRESH_INTERVAL_SECONDS = 60


def _require_positive(settings: object) -> None:
    for field in fields(settings):
        value = getattr(settings, field.name)
        if isinstance(value, (int, float)) and value <= 0:
            raise ValueError(f"{field.name} must be positive, not {value}")


@dataclass(frozen=True)
class SwarmRule:
    """Swarm detection thresholds: at least ``min_events`` in a ``radius_km``-wide grid cell in the last ``hours``."""

    hours: int = 1
    min_events: int = 10
    radius_km: int = 50

    def __post_init__(self) -> None:
        _require_positive(self)


@dataclass(frozen=True)
class DashboardSettings:
    """Display settings for a dashboard. The event window is independent of the swarm rule's window."""

    window_hours: int = 24
    swarms: SwarmRule = SwarmRule()
    max_bins: int = 28
    recent_rows: int = 100

    def __post_init__(self) -> None:
        _require_positive(self)


# Session config keys that limit micro-batch size, and their defaults. A larger backlog is
# processed over multiple micro-batches.
BATCH_BYTES_SETTING = "spark.seismark.maxBytesPerTrigger"
BATCH_BYTES = 256 * 2**20
BATCH_MESSAGES_SETTING = "spark.seismark.maxOffsetsPerTrigger"
BATCH_MESSAGES = 2_000_000
