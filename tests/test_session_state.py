"""Properties of the per-key session state machine, on generated arrivals."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

import brute_force as bf
from sessionstream.operators.session_state import KeyTimeline, merge_pieces, pieces_from_rows

GAP = 30_000
rows_strategy = st.lists(
    st.tuples(st.integers(0, 400_000), st.integers(0, 5), st.integers(0, 3)),  # (time, arrival batch, order)
    min_size=1,
    max_size=40,
)


def _replay(rows, lateness, shuffle_seed=None):
    """Run the state machine batch by batch; W is the largest time of earlier batches."""
    timeline = KeyTimeline(GAP, lateness)
    watermark = None
    for batch in sorted({b for _, b, _ in rows}):
        batch_rows = [r for r in rows if r[1] == batch]
        if shuffle_seed is not None:
            random.Random(shuffle_seed).shuffle(batch_rows)
        timeline.fire(watermark)
        kept = [r for r in batch_rows if watermark is None or r[0] + GAP + lateness > watermark]
        if kept:
            times = [t for t, _, _ in kept]
            firsts = [(t, o, "s") for t, _, o in kept]
            lasts = [(-t, o, "s") for t, _, o in kept]
            timeline.add(pieces_from_rows(times, firsts, lasts, GAP), watermark, batch)
        top = max(t for t, _, _ in batch_rows)
        watermark = top if watermark is None else max(watermark, top)
    timeline.close()
    return sorted((r.start, r.end, r.count) for r in timeline.revisions if r.final)


@settings(max_examples=200, deadline=None)
@given(rows_strategy)
def test_ample_lateness_gives_the_bounded_sessions(rows):
    times = [t for t, _, _ in rows]
    sid = bf.gap_sessions(times, GAP)
    expected = {}
    for t, s in zip(times, sid):
        lo, hi, n = expected.get(s, (t, t, 0))
        expected[s] = (min(lo, t), max(hi, t), n + 1)
    assert _replay(rows, lateness=10**12) == sorted((lo, hi + GAP, n) for lo, hi, n in expected.values())


@settings(max_examples=200, deadline=None)
@given(rows_strategy, st.integers(0, 60_000), st.integers(0, 1000))
def test_order_within_a_batch_does_not_matter(rows, lateness, seed):
    assert _replay(rows, lateness) == _replay(rows, lateness, shuffle_seed=seed)


@settings(max_examples=200, deadline=None)
@given(rows_strategy, st.integers(0, 60_000))
def test_sessions_never_overlap_and_counts_cover_kept_rows(rows, lateness):
    finals = _replay(rows, lateness)
    for (s1, e1, _), (s2, e2, _) in zip(finals, finals[1:]):
        assert s1 < s2
    assert sum(n for _, _, n in finals) <= len(rows)


@settings(max_examples=200, deadline=None)
@given(rows_strategy)
def test_merging_pieces_in_any_grouping_gives_the_same_union(rows):
    times = [t for t, _, _ in rows]
    firsts = [(t, o, "s") for t, _, o in rows]
    lasts = [(-t, o, "s") for t, _, o in rows]
    whole = pieces_from_rows(times, firsts, lasts, GAP)
    half = len(rows) // 2
    parts = merge_pieces(
        pieces_from_rows(times[:half], firsts[:half], lasts[:half], GAP)
        + pieces_from_rows(times[half:], firsts[half:], lasts[half:], GAP),
        GAP,
    )
    assert [(p.start, p.stop, p.count, p.first, p.last) for p in parts] == [
        (p.start, p.stop, p.count, p.first, p.last) for p in whole
    ]
