"""Row-by-row session rules in plain Python, written straight from the rule
text, to check the window/scan formulation on small inputs."""

from __future__ import annotations


def simulate(rows, k, gap_seconds=None):
    """rows: list of dicts with line_id, ts (datetime), current, soc, max_temp,
    min_temp for ONE device, any order.  Returns (per_row, sessions)."""
    rows = sorted(rows, key=lambda r: (r["ts"], r["line_id"]))
    c = 0
    mode = None
    per_row = []
    prev_sign = None
    anchor = None
    run_no = 0
    prev_pos = None
    sess = []  # list of dicts
    open_s = None

    def close(s, end_row, closed_by, resume_soc=None, include_end=True):
        s["end_line_id"] = end_row["line_id"]
        s["end_ts"] = end_row["ts"]
        s["end_soc"] = end_row["soc"]
        s["closed_by"] = closed_by
        s["resume_soc"] = resume_soc
        sess.append(s)

    # session membership for temperature extremes: collect row indices
    for i, r in enumerate(rows):
        s = -1 if r["current"] < 0 else 1
        if prev_sign is None or s != prev_sign:
            run_no += 1
            anchor = i
        confirms = c == s * k
        if not confirms:
            c += s
        before = mode
        transition = False
        if confirms:
            if mode != s:
                transition = True
            mode = s
        gap = False
        if gap_seconds is not None and s > 0 and mode == 1 and prev_pos is not None:
            if (r["ts"] - rows[prev_pos]["ts"]).total_seconds() >= gap_seconds:
                gap = True
        per_row.append(
            dict(line_id=r["line_id"], sign=s, counter=c, confirms=confirms, mode=mode,
                 mode_before=before, transition=transition, run_no=run_no,
                 anchor_line_id=rows[anchor]["line_id"], gap=gap)
        )
        if transition:
            if open_s is not None:
                close(open_s, rows[anchor], "flip")
                open_s["_rows"] = (open_s["_start"], anchor)
            open_s = dict(type="charge" if s < 0 else "discharge", _start=anchor,
                          start_line_id=rows[anchor]["line_id"], start_ts=rows[anchor]["ts"],
                          start_soc=rows[anchor]["soc"])
        if gap:
            close(open_s, rows[prev_pos], "gap", resume_soc=r["soc"])
            open_s["_rows"] = (open_s["_start"], prev_pos)
            open_s = dict(type="discharge", _start=i, start_line_id=r["line_id"], start_ts=r["ts"],
                          start_soc=r["soc"])
        if s > 0:
            prev_pos = i
        prev_sign = s
    if open_s is not None:
        close(open_s, rows[-1], "end_of_data")
        open_s["_rows"] = (open_s["_start"], len(rows) - 1)
    for s_ in sess:
        a, b = s_.pop("_rows")
        s_.pop("_start")
        s_["max_temp"] = max(rows[j]["max_temp"] for j in range(a, b + 1))
        s_["min_temp"] = min(rows[j]["min_temp"] for j in range(a, b + 1))
    return per_row, sess
