import random

from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import T0, random_rows
from session_oracle import simulate
from socwatch.operators import session_fold as fold


def stretches(rows, gap, chance):
    """Sorted samples as stretches; some are cut further, which must not matter."""
    found = []
    for r in rows:
        point = fold.Point(r["line_id"], int((r["ts"] - T0).total_seconds()), r["soc"], r["max_temp"], r["min_temp"])
        sign = -1 if r["current"] < 0 else 1
        if found and found[-1][0] == sign and chance.random() > 0.1 and not (gap and sign > 0 and point.ts - found[-1][1][-1].ts >= gap):
            found[-1][1].append(point)
        else:
            found.append((sign, [point]))
    return [fold.Stretch(sign, len(p), p[0], p[-1], max(x.max_temp for x in p), min(x.min_temp for x in p)) for sign, p in found]


@settings(max_examples=1000, deadline=None)
@given(seed=st.integers(0, 10**9), k=st.integers(1, 5), gap=st.sampled_from([None, 1800]))
def test_chunks_give_the_sessions_of_single_samples(seed, k, gap):
    chance = random.Random(seed)
    rows = sorted(random_rows(chance, "a", chance.randint(1, 60), 1), key=lambda r: (r["ts"], r["line_id"]))
    all_stretches = stretches(rows, gap, chance)
    cuts = sorted({0, len(all_stretches), *(chance.randint(0, len(all_stretches)) for _ in range(3))})
    known = full = fold.State()
    found = []
    for low, high in zip(cuts, cuts[1:], strict=False):
        summary, state = fold.Summary(k), fold.referring(known)
        for stretch in all_stretches[low:high]:
            summary.add(stretch)
            state, closed = fold.step(state, stretch, k, gap)
            found += [fold.resolved(c, full) for c in closed]
        known, full = summary.after(known), fold.resolved(state, full)
        assert known[:6] == full[:6] and known.accepted == full.accepted
    found += fold.open_session(full)
    per_row, want = simulate(rows, k, gap)
    assert full.counter == per_row[-1]["counter"] and (full.mode or None) == per_row[-1]["mode"]
    key = ("type", "start_line_id", "end_line_id", "closed_by", "resume_soc", "max_temp", "min_temp")
    assert [
        ("charge" if f.type < 0 else "discharge", f.start.line_id, f.end.line_id, f.closed_by, f.resume and f.resume.soc, f.peak.max_temp, f.peak.min_temp) for f in found
    ] == [tuple(w[c] for c in key) for w in want]
