"""The per-key session state machine behind early, on-time and late revisions.

This module is plain Python on one key's data and is called from Spark tasks
(``applyInArrow`` for bounded replays, ``applyInPandasWithState`` for
streams). It holds only the key's live sessions, each a handful of numbers.

Rules, for one arrival batch with watermark ``W`` (``None`` before the first):

1. Each live session whose last revision was EARLY and whose window end is at
   or below ``W`` emits ON_TIME. Then sessions whose window end plus the
   allowed lateness is at or below ``W`` are forgotten; their last revision is
   their final row.
2. Rows with ``t + gap + lateness <= W`` are dropped (handled by the caller).
3. Each kept row's window ``[t, t + gap)`` merges with every overlapping live
   window of its key. Each session changed here emits once: EARLY when ``W`` is
   none or below its window end, else LATE.

After the input ends, step 1 runs with an infinite watermark.

With a late-firing delay ``d > 0``, a LATE row is not emitted in the batch that
brings the late data: it is held until a batch whose watermark is at least the
watermark of that batch plus ``d``, or until the session is forgotten or the
input ends, and then covers all rows so far. New data that reopens the session
emits EARLY instead. Final rows do not depend on ``d``.

A revision always covers every kept row of the session so far (accumulating,
never retracting). A dropoff status does not close a session.
"""

from __future__ import annotations

from dataclasses import dataclass

EARLY = "EARLY"
ON_TIME = "ON_TIME"
LATE = "LATE"


@dataclass
class Piece:
    """Summary of some rows of one key: the unit that merges into sessions.

    Times are integers on one clock (microseconds). ``first`` and ``last`` are
    ordered tuples whose minimum picks the begin and end row:
    ``(payload time, order, status)`` and ``(-payload time, order, status)``.
    """

    start: int
    stop: int
    count: int
    first: tuple
    last: tuple


@dataclass
class LiveSession:
    start: int
    stop: int
    count: int
    first: tuple
    last: tuple
    trigger: str = ""
    rev: int = -1
    late_due: int | None = None

    def end(self, gap: int) -> int:
        return self.stop + gap


@dataclass
class Revision:
    """One emitted row. ``batch`` is None when the caller must resolve it
    (on-time rows fire at the first batch whose watermark reaches ``end``)."""

    start: int
    end: int
    count: int
    first: tuple
    last: tuple
    trigger: str
    batch: object
    seq: int
    final: bool = False
    fire_at: int | None = None  # the watermark that releases the row
    due_at: int | None = None  # the arrival time that releases it too


class KeyTimeline:
    """Replays one key's pieces batch by batch and collects its revisions."""

    def __init__(
        self,
        gap: int,
        lateness: int,
        sessions: list[LiveSession] | None = None,
        next_seq: int = 0,
        late_delay: int = 0,
        late_wait: int = 0,
    ):
        if gap <= 0:
            raise ValueError("the session gap must be positive")
        if lateness < 0:
            raise ValueError("the allowed lateness must not be negative")
        if late_delay < 0 or late_wait < 0:
            raise ValueError("the late-firing delay must not be negative")
        if late_delay and late_wait:
            raise ValueError("late rows wait on one clock, the watermark or arrival")
        self.gap = gap
        self.lateness = lateness
        self.late_delay = late_delay
        self.late_wait = late_wait
        self.live: list[LiveSession] = list(sessions or [])
        self.revisions: list[Revision] = []
        self.next_seq = next_seq

    def _emit(self, s: LiveSession, trigger: str, batch, fire_at: int | None = None, due_at: int | None = None) -> None:
        rev = Revision(
            s.start, s.end(self.gap), s.count, s.first, s.last, trigger, batch, self.next_seq, fire_at=fire_at, due_at=due_at
        )
        self.next_seq += 1
        self.revisions.append(rev)
        s.trigger = trigger
        s.rev = len(self.revisions) - 1

    def _retire(self, s: LiveSession) -> None:
        if s.rev >= 0:
            self.revisions[s.rev].final = True
        self.finished.append(s)

    def _late_fires_at(self, s: LiveSession) -> int | None:
        """Watermark at which a held LATE row is emitted: its due time or the session's expiry."""
        if s.late_due is None:
            return None
        expiry = s.end(self.gap) + self.lateness
        return expiry if self.late_wait else min(s.late_due, expiry)

    def _emit_held(self, s: LiveSession) -> None:
        self._emit(s, LATE, None, fire_at=self._late_fires_at(s), due_at=s.late_due if self.late_wait else None)
        s.late_due = None

    def fire(self, watermark: int | None, now: int | None = None) -> list[LiveSession]:
        """Step 1: held late rows, on-time rows, then forget expired sessions. Returns the forgotten ones.

        ``now`` is the arrival time, which only ``late_wait`` needs.
        """
        self.finished: list[LiveSession] = []
        if watermark is None:
            return []
        for s in self.live:
            due = self._late_fires_at(s)
            if due is not None and (due <= watermark or (self.late_wait and s.late_due <= now)):
                self._emit_held(s)
        for s in self.live:
            if s.trigger == EARLY and s.end(self.gap) <= watermark:
                self._emit(s, ON_TIME, None, fire_at=s.end(self.gap))
        keep = []
        for s in self.live:
            if s.end(self.gap) + self.lateness <= watermark:
                self._retire(s)
            else:
                keep.append(s)
        self.live = keep
        return self.finished

    def add(self, pieces: list[Piece], watermark: int | None, batch) -> None:
        """Step 3: merge kept pieces into live sessions and emit changed sessions."""
        if not pieces:
            return
        items = [(s.start, 0, s) for s in self.live] + [(p.start, 1, p) for p in pieces]
        items.sort(key=lambda x: (x[0], x[1]))
        clusters: list[list] = []
        for start, is_new, item in items:
            if clusters and start < clusters[-1][0] + self.gap:
                cluster = clusters[-1]
                cluster[0] = max(cluster[0], item.stop)
                cluster[1].append((is_new, item))
            else:
                clusters.append([item.stop, [(is_new, item)]])
        live = []
        for stop, members in clusters:
            if not any(is_new for is_new, _ in members):
                live.append(members[0][1])
                continue
            items_only = [m for _, m in members]
            merged = LiveSession(
                start=min(m.start for m in items_only),
                stop=stop,
                count=sum(m.count for m in items_only),
                first=min(m.first for m in items_only),
                last=min(m.last for m in items_only),
            )
            end = merged.end(self.gap)
            if watermark is None or watermark < end:
                self._emit(merged, EARLY, batch)
            elif not self.late_delay and not self.late_wait:
                self._emit(merged, LATE, batch)
            else:
                # Held back: the merged session keeps the timing of its members'
                # last rows until the delayed LATE row is emitted.
                dues = [m.late_due for m in items_only if getattr(m, "late_due", None) is not None]
                merged.late_due = min(dues + [batch + self.late_wait if self.late_wait else watermark + self.late_delay])
                olds = [m for m in items_only if isinstance(m, LiveSession)]
                merged.trigger = max((m.trigger for m in olds), default=LATE, key=_trigger_rank)
            live.append(merged)
        self.live = live

    def close(self) -> None:
        """The input has ended: step 1 with an infinite watermark."""
        self.finished = []
        for s in self.live:
            if s.late_due is not None:
                self._emit_held(s)
            if s.trigger == EARLY:
                self._emit(s, ON_TIME, None, fire_at=s.end(self.gap))
        for s in self.live:
            self._retire(s)
        self.live = []

    def next_deadline(self) -> int | None:
        """The smallest watermark at which step 1 would change something."""
        due = []
        for s in self.live:
            end = s.end(self.gap)
            due.append(end if s.trigger == EARLY else end + self.lateness)
            if s.late_due is not None:
                due.append(self._late_fires_at(s))
        return min(due) if due else None


def _trigger_rank(trigger: str) -> int:
    return {EARLY: 0, ON_TIME: 1, LATE: 2}.get(trigger, -1)


def pieces_from_rows(times, firsts, lasts, gap: int) -> list[Piece]:
    """Group one batch's kept rows of a key into islands of rows less than ``gap`` apart."""
    order = sorted(range(len(times)), key=lambda i: times[i])
    pieces: list[Piece] = []
    for i in order:
        t = times[i]
        if pieces and t - pieces[-1].stop < gap:
            p = pieces[-1]
            p.stop = t
            p.count += 1
            if firsts[i] < p.first:
                p.first = firsts[i]
            if lasts[i] < p.last:
                p.last = lasts[i]
        else:
            pieces.append(Piece(t, t, 1, firsts[i], lasts[i]))
    return pieces


def merge_pieces(pieces: list[Piece], gap: int) -> list[Piece]:
    """Union pieces whose windows overlap; the result does not depend on input order."""
    merged: list[Piece] = []
    for p in sorted(pieces, key=lambda x: x.start):
        if merged and p.start < merged[-1].stop + gap:
            m = merged[-1]
            m.stop = max(m.stop, p.stop)
            m.count += p.count
            m.first = min(m.first, p.first)
            m.last = min(m.last, p.last)
        else:
            merged.append(Piece(p.start, p.stop, p.count, p.first, p.last))
    return merged
