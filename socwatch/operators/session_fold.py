"""Session rules applied to stretches of samples instead of single samples.

A stretch is a row of a device's samples with one current direction and, if
there is a parking rule, no silence as long as a parking gap between them.  One
stretch moves a device's :class:`State` on in constant time, however many samples
it holds.

A long series is cut into chunks that are worked on at the same time.  Three
things make that exact:

* :class:`Summary` tells what a chunk does to any counter that enters it.  Few
  entering counters stay apart for long, so it is short.
* With the counter, mode and last points before a chunk known, a chunk finds its
  own session borders.  Only the start and extreme temperatures of the session
  that was open before it are still unknown; they are kept as references.
* :func:`resolved` puts in what the references stand for.

Rules as in :mod:`socwatch.operators.sessions`.
"""

from __future__ import annotations

from typing import NamedTuple


class Point(NamedTuple):
    """A sample."""

    line_id: int
    ts: int
    soc: float
    max_temp: int
    min_temp: int


class Stretch(NamedTuple):
    sign: int
    count: int
    first: Point
    last: Point
    max_temp: int
    min_temp: int


class Peak(NamedTuple):
    """Extreme temperatures of some samples, and which extremes from before the chunk they include."""

    max_temp: float
    min_temp: float
    before: frozenset[str] = frozenset()

    def with_(self, other: Peak | Stretch | Point) -> Peak:
        before = self.before | other.before if isinstance(other, Peak) and other.before else self.before
        return Peak(max(self.max_temp, other.max_temp), min(self.min_temp, other.min_temp), before)


NONE = Peak(float("-inf"), float("inf"))


class State(NamedTuple):
    """A device after some samples.

    ``mode`` is the confirmed direction (0: none yet), which is also the type of the
    open session.  ``anchor`` is the first sample of the current run of one direction,
    ``plus`` the last one that did not charge.  ``start`` is the open session's first
    sample (None while ``mode`` is 0, or if it lies before the chunk).
    ``earlier`` are its extremes before the current run, ``run`` those of the run, and
    ``to_plus`` its extremes up to ``plus``.
    """

    counter: int = 0
    mode: int = 0
    sign: int = 0
    anchor: Point | None = None
    plus: Point | None = None
    last: Point | None = None
    start: Point | None = None
    earlier: Peak = NONE
    run: Peak = NONE
    to_plus: Peak = NONE
    accepted: int = 0


class Mark(NamedTuple):
    """A time at which a device's state is asked for: the one after all its samples before ``until``."""

    until: int


class Session(NamedTuple):
    """A closed session; ``start`` is None if it lies before the chunk."""

    type: int
    start: Point | None
    end: Point
    resume: Point | None
    peak: Peak
    closed_by: str


def moved(counter: int, mode: int, sign: int, count: int, k: int) -> tuple[int, int]:
    """Counter and mode after ``count`` samples of one direction."""
    room = k - sign * counter
    return (sign * k if count >= room else counter + sign * count), (sign if count > room else mode)


def step(state: State, stretch: Stretch, k: int, gap_us: int | None) -> tuple[State, list[Session]]:
    """The state after a stretch, and the sessions that it closes."""
    sign, count, first, last, *_ = stretch
    counter, mode, anchor, start, earlier, run, to_plus = state.counter, state.mode, state.anchor, state.start, state.earlier, state.run, state.to_plus
    closed = []
    if sign != state.sign:
        earlier, run, anchor = earlier.with_(run) if mode else NONE, NONE, first
    after_first = moved(counter, mode, sign, 1, k)[1]
    counter, now = moved(counter, mode, sign, count, k)
    if now != mode:
        if mode:
            closed.append(Session(mode, start, anchor, None, earlier.with_(anchor), "flip"))
        mode, start, earlier = now, anchor, NONE
        to_plus = run if sign > 0 else NONE
    if gap_us is not None and sign > 0 and after_first == 1 and state.plus and first.ts - state.plus.ts >= gap_us:
        closed.append(Session(1, start, state.plus, first, to_plus, "gap"))
        start, earlier, run = first, NONE, NONE
    run = run.with_(stretch)
    if sign > 0:
        to_plus = earlier.with_(run)
    return State(counter, mode, sign, anchor, last if sign > 0 else state.plus, last, start, earlier, run, to_plus, state.accepted + count), closed


def open_session(state: State) -> list[Session]:
    """The session that is open at the end of the data, if any."""
    return [Session(state.mode, state.start, state.last, None, state.earlier.with_(state.run), "end_of_data")] if state.mode else []


class Summary:
    """What a chunk of one device's stretches does to the counter, mode and last points before it."""

    def __init__(self, k: int) -> None:
        self.k = k
        #: (counter, mode) after the chunk, and the counters before it that lead there; mode 0: as before.
        self.outcomes = {(c, 0): [c] for c in range(-k, k + 1)}
        self.sign, self.runs, self.anchor, self.plus, self.last, self.count = 0, 0, None, None, None, 0
        #: The state that the device had before its first sample, if it was stored.
        self.stored: State | None = None

    def add(self, stretch: Stretch) -> None:
        outcomes: dict[tuple[int, int], list[int]] = {}
        for (counter, mode), starts in self.outcomes.items():
            outcomes.setdefault(moved(counter, mode, stretch.sign, stretch.count, self.k), []).extend(starts)
        self.outcomes = outcomes
        if stretch.sign != self.sign:
            self.sign, self.runs, self.anchor = stretch.sign, self.runs + 1, stretch.first
        self.last, self.count = stretch.last, self.count + stretch.count
        if stretch.sign > 0:
            self.plus = stretch.last

    def after(self, before: State) -> State:
        """Counter, mode and points after the chunk; the open session's start and extremes are left out."""
        before = self.stored or before
        if not self.runs:
            return before
        counter, mode = next(end for end, starts in self.outcomes.items() if before.counter in starts)
        anchor = before.anchor if self.runs == 1 and before.sign == self.sign else self.anchor
        return State(counter, mode or before.mode, self.sign, anchor, self.plus or before.plus, self.last, accepted=before.accepted + self.count)


def referring(known: State) -> State:
    """``known`` with references for what :meth:`Summary.after` leaves out."""
    return known._replace(start=None, **{name: NONE._replace(before=frozenset([name])) for name in ("earlier", "run", "to_plus")})


def _full(peak: Peak, before: State) -> Peak:
    own = peak._replace(before=frozenset())
    for name in peak.before:
        own = own.with_(getattr(before, name))
    return own


def resolved(found: Session | State, before: State) -> Session | State:
    """``found`` in a chunk, with its references put in from the full state ``before`` the chunk."""
    if isinstance(found, Session):
        return found._replace(start=found.start or before.start, peak=_full(found.peak, before))
    start = found.start or before.start if found.mode else None
    return found._replace(start=start, **{name: _full(getattr(found, name), before) for name in ("earlier", "run", "to_plus")})


def is_whole(found: Session) -> bool:
    return found.start is not None and not found.peak.before
