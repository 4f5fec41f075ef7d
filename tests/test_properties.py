"""Property-based tests that check invariants on generated inputs."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from seismark import schemas
from seismark.jobs.loads import load_staged
from seismark.operators import dashboard, swarms
from seismark.operators.validation import REQUIRED_FIELDS
from seismark.settings import SwarmRule
from seismark.sources.store import EventStore
from tests.support import NOW, at, event, events, make_df, collect_tuples

few_examples = settings(max_examples=4, deadline=None, database=None, derandomize=True)

magnitudes = st.floats(-2, 10, width=32)
staged_events = st.builds(
    event,
    st.sampled_from([None, "a", "A", " a", "b", "c"]),
    magnitude=magnitudes | st.sampled_from([None, math.nan]),
    event_time=st.sampled_from([None, NOW, at(days=-1), at(days=-400)]),
)


@few_examples
@given(rows=st.lists(staged_events, min_size=10, max_size=30), cut=st.integers(0, 30))
def test_load_is_idempotent_and_independent_of_batch_boundaries(
    spark, tmp_path_factory, rows, cut
):
    staged_rows = [
        {"batch_id": 1, "row_id": row_id, **row} for row_id, row in enumerate(rows)
    ]
    store = EventStore(spark, str(tmp_path_factory.mktemp("store")))
    for batch in (staged_rows[:cut], staged_rows[cut:], staged_rows):
        load_staged(store, make_df(spark, schemas.STAGED_EVENT_SCHEMA, batch))

    expected = {}
    for row in rows:
        if all(row[name] is not None for name in REQUIRED_FIELDS) and not math.isnan(
            row["magnitude"]
        ):
            expected.setdefault(
                row["event_id"], (row["event_id"], row["magnitude"], row["event_time"])
            )
    assert collect_tuples(
        store.events.read(), "event_id", "magnitude", "event_time"
    ) == sorted(expected.values())


@few_examples
@given(
    values=st.lists(magnitudes, min_size=5, max_size=50), max_bins=st.integers(2, 40)
)
def test_histogram_bins_cover_every_event(spark, values, max_bins):
    events_df = events(
        spark, [event(i, magnitude=value) for i, value in enumerate(values)]
    )
    bins = collect_tuples(dashboard.magnitude_histogram(events_df, max_bins))
    assert bins[-1][0] - bins[0][0] < max_bins
    assert sum(count for *_, count in bins) == len(values)
    for _, start, end, count in bins:
        assert count == sum(start <= round(value, 4) < end for value in values)


@few_examples
@given(
    latitudes=st.lists(st.floats(-1, 1), min_size=20, max_size=60),
    threshold=st.integers(2, 12),
)
def test_higher_threshold_only_removes_swarms(spark, latitudes, threshold):
    events_df = events(
        spark, [event(i, latitude=latitude) for i, latitude in enumerate(latitudes)]
    )
    all_cells_df = swarms.detect_swarms(events_df, NOW, SwarmRule(min_events=1))
    assert sum(
        count for (count,) in collect_tuples(all_cells_df, "event_count")
    ) == len(latitudes)
    assert collect_tuples(
        swarms.detect_swarms(events_df, NOW, SwarmRule(min_events=threshold))
    ) == collect_tuples(all_cells_df.filter(f"event_count >= {threshold}"))
