"""Completion markers that track the load status of each table partition."""

from __future__ import annotations

from datetime import datetime

from feedlens.periods import to_micros

COMPLETION_MARKER = "_FINISHED"


def build_completion_marker(cutoff: datetime | None) -> str:
    """Return the marker for a full load, or for a load of the rows that arrived before ``cutoff``."""
    return (
        COMPLETION_MARKER
        if cutoff is None
        else f"{COMPLETION_MARKER}_BEFORE_{to_micros(cutoff)}"
    )


def marker_covers_cutoff(marker: str, cutoff: datetime | None) -> bool:
    """Return whether ``marker`` records a full load or one with a cutoff at or after ``cutoff``."""
    return marker == COMPLETION_MARKER or (
        cutoff is not None and int(marker.rpartition("_")[2]) >= to_micros(cutoff)
    )
