-- Row-by-row session rules: a recursive walk over each device's samples in (ts, line_id) order.
numbered AS MATERIALIZED (
  SELECT device_id, line_id, ts, soc, max_temp, min_temp, CASE WHEN current < 0 THEN -1 ELSE 1 END AS sgn,
         row_number() OVER (PARTITION BY device_id ORDER BY ts, line_id) AS rn
  FROM samples
), walk(device_id, rn, c, mode, last_sign, run_no, a_line, a_ts, a_soc, a_hi, a_lo, o_open, o_type, o_line, o_ts, o_soc,
        sess_hi, sess_lo, run_hi, run_lo, pos_hi, pos_lo, p_line, p_ts, p_soc,
        line_id, ts, sgn, confirms, transition, mode_before, e_flip, e_gap) AS (
  SELECT device_id, 0::BIGINT, 0, NULL::INTEGER, NULL::INTEGER, 0::BIGINT,
         NULL::BIGINT, NULL::TIMESTAMP, NULL::DOUBLE, NULL::INTEGER, NULL::INTEGER,
         false, NULL::INTEGER, NULL::BIGINT, NULL::TIMESTAMP, NULL::DOUBLE,
         NULL::INTEGER, NULL::INTEGER, NULL::INTEGER, NULL::INTEGER, NULL::INTEGER, NULL::INTEGER,
         NULL::BIGINT, NULL::TIMESTAMP, NULL::DOUBLE,
         NULL::BIGINT, NULL::TIMESTAMP, NULL::INTEGER, false, false, NULL::INTEGER,
         NULL::STRUCT(type VARCHAR, start_line_id BIGINT, start_ts TIMESTAMP, end_line_id BIGINT, end_ts TIMESTAMP, start_soc DOUBLE, end_soc DOUBLE, resume_soc DOUBLE, max_temp INTEGER, min_temp INTEGER, closed_by VARCHAR),
         NULL::STRUCT(type VARCHAR, start_line_id BIGINT, start_ts TIMESTAMP, end_line_id BIGINT, end_ts TIMESTAMP, start_soc DOUBLE, end_soc DOUBLE, resume_soc DOUBLE, max_temp INTEGER, min_temp INTEGER, closed_by VARCHAR)
  FROM (SELECT DISTINCT device_id FROM samples)
  UNION ALL
  SELECT device_id, rn, c, mode, sgn, run_no, a_line, a_ts, a_soc, a_hi, a_lo, o_open, o_type, o_line, o_ts, o_soc,
         sess_hi, sess_lo, run_hi, run_lo, pos_hi, pos_lo, p_line, p_ts, p_soc,
         line_id, ts, sgn, confirms, transition, mode_before, e_flip, e_gap
  FROM (
    -- 4. fold this sample into the extremes; remember the last +1 sample
    SELECT g.*,
           greatest(g.run2_hi, g.n_hi) AS run_hi, least(g.run2_lo, g.n_lo) AS run_lo,
           CASE WHEN g.sgn > 0 THEN greatest(g.sess2_hi, g.run2_hi, g.n_hi) ELSE g.pos2_hi END AS pos_hi,
           CASE WHEN g.sgn > 0 THEN least(g.sess2_lo, g.run2_lo, g.n_lo) ELSE g.pos2_lo END AS pos_lo,
           CASE WHEN g.sgn > 0 THEN g.line_id ELSE g.w_p_line END AS p_line,
           CASE WHEN g.sgn > 0 THEN g.ts ELSE g.w_p_ts END AS p_ts,
           CASE WHEN g.sgn > 0 THEN g.n_soc ELSE g.w_p_soc END AS p_soc,
           g.sess2_hi AS sess_hi, g.sess2_lo AS sess_lo
    FROM (
      -- 3. parking gap: a +1 sample in discharge mode at least the gap after the previous +1 sample
      SELECT f.*,
             CASE WHEN f.is_gap THEN {type: 'discharge', start_line_id: f.o1_line, start_ts: f.o1_ts, end_line_id: f.w_p_line,
                  end_ts: f.w_p_ts, start_soc: f.o1_soc, end_soc: f.w_p_soc, resume_soc: f.n_soc, max_temp: f.pos1_hi,
                  min_temp: f.pos1_lo, closed_by: 'gap'} END AS e_gap,
             CASE WHEN f.is_gap THEN f.line_id ELSE f.o1_line END AS o_line,
             CASE WHEN f.is_gap THEN f.ts ELSE f.o1_ts END AS o_ts,
             CASE WHEN f.is_gap THEN f.n_soc ELSE f.o1_soc END AS o_soc,
             CASE WHEN f.is_gap THEN 1 ELSE f.o1_type END AS o_type,
             f.o1_open AS o_open,
             CASE WHEN f.is_gap THEN NULL ELSE f.sess1_hi END AS sess2_hi,
             CASE WHEN f.is_gap THEN NULL ELSE f.sess1_lo END AS sess2_lo,
             CASE WHEN f.is_gap THEN NULL ELSE f.run0_hi END AS run2_hi,
             CASE WHEN f.is_gap THEN NULL ELSE f.run0_lo END AS run2_lo,
             CASE WHEN f.is_gap THEN NULL ELSE f.pos1_hi END AS pos2_hi,
             CASE WHEN f.is_gap THEN NULL ELSE f.pos1_lo END AS pos2_lo
      FROM (
        -- 2. a change of mode closes the open session at the anchor and opens one there
        SELECT e.*,
               CASE WHEN e.transition AND e.w_open THEN {type: CASE WHEN e.w_o_type < 0 THEN 'charge' ELSE 'discharge' END,
                    start_line_id: e.w_o_line, start_ts: e.w_o_ts, end_line_id: e.a_line, end_ts: e.a_ts, start_soc: e.w_o_soc,
                    end_soc: e.a_soc, resume_soc: NULL::DOUBLE, max_temp: greatest(e.sess0_hi, e.a_hi),
                    min_temp: least(e.sess0_lo, e.a_lo), closed_by: 'flip'} END AS e_flip,
               e.w_open OR e.transition AS o1_open,
               CASE WHEN e.transition THEN e.sgn ELSE e.w_o_type END AS o1_type,
               CASE WHEN e.transition THEN e.a_line ELSE e.w_o_line END AS o1_line,
               CASE WHEN e.transition THEN e.a_ts ELSE e.w_o_ts END AS o1_ts,
               CASE WHEN e.transition THEN e.a_soc ELSE e.w_o_soc END AS o1_soc,
               CASE WHEN e.transition THEN NULL ELSE e.sess0_hi END AS sess1_hi,
               CASE WHEN e.transition THEN NULL ELSE e.sess0_lo END AS sess1_lo,
               CASE WHEN e.transition THEN (CASE WHEN e.sgn > 0 THEN e.run0_hi END) ELSE e.w_pos_hi END AS pos1_hi,
               CASE WHEN e.transition THEN (CASE WHEN e.sgn > 0 THEN e.run0_lo END) ELSE e.w_pos_lo END AS pos1_lo,
               ({gap_seconds} IS NOT NULL AND e.sgn > 0 AND e.mode = 1 AND e.w_p_ts IS NOT NULL
                AND epoch(e.ts) - epoch(e.w_p_ts) >= {gap_seconds} AND (e.w_open OR e.transition)) AS is_gap
        FROM (
          -- 1. runs, counter and confirmation
          SELECT n.device_id, n.rn, n.line_id, n.ts, n.sgn, n.soc AS n_soc, n.max_temp AS n_hi, n.min_temp AS n_lo,
                 w.mode AS mode_before, w.o_open AS w_open, w.o_type AS w_o_type, w.o_line AS w_o_line, w.o_ts AS w_o_ts,
                 w.o_soc AS w_o_soc, w.pos_hi AS w_pos_hi, w.pos_lo AS w_pos_lo, w.p_line AS w_p_line, w.p_ts AS w_p_ts,
                 w.p_soc AS w_p_soc,
                 (w.c = n.sgn * {k}) AS confirms,
                 CASE WHEN w.c = n.sgn * {k} THEN w.c ELSE w.c + n.sgn END AS c,
                 CASE WHEN w.c = n.sgn * {k} THEN n.sgn ELSE w.mode END AS mode,
                 (w.c = n.sgn * {k}) AND (w.mode IS NULL OR w.mode <> n.sgn) AS transition,
                 CASE WHEN w.last_sign IS NULL OR w.last_sign <> n.sgn THEN w.run_no + 1 ELSE w.run_no END AS run_no,
                 CASE WHEN w.last_sign IS NULL OR w.last_sign <> n.sgn THEN n.line_id ELSE w.a_line END AS a_line,
                 CASE WHEN w.last_sign IS NULL OR w.last_sign <> n.sgn THEN n.ts ELSE w.a_ts END AS a_ts,
                 CASE WHEN w.last_sign IS NULL OR w.last_sign <> n.sgn THEN n.soc ELSE w.a_soc END AS a_soc,
                 CASE WHEN w.last_sign IS NULL OR w.last_sign <> n.sgn THEN n.max_temp ELSE w.a_hi END AS a_hi,
                 CASE WHEN w.last_sign IS NULL OR w.last_sign <> n.sgn THEN n.min_temp ELSE w.a_lo END AS a_lo,
                 CASE WHEN (w.last_sign IS NULL OR w.last_sign <> n.sgn) AND w.o_open THEN greatest(w.sess_hi, w.run_hi) ELSE w.sess_hi END AS sess0_hi,
                 CASE WHEN (w.last_sign IS NULL OR w.last_sign <> n.sgn) AND w.o_open THEN least(w.sess_lo, w.run_lo) ELSE w.sess_lo END AS sess0_lo,
                 CASE WHEN w.last_sign IS NULL OR w.last_sign <> n.sgn THEN NULL ELSE w.run_hi END AS run0_hi,
                 CASE WHEN w.last_sign IS NULL OR w.last_sign <> n.sgn THEN NULL ELSE w.run_lo END AS run0_lo
          FROM walk w JOIN numbered n ON n.device_id = w.device_id AND n.rn = w.rn + 1
        ) e
      ) f
    ) g
  )
), walked AS MATERIALIZED (
  SELECT * FROM walk WHERE rn > 0
), emitted AS (
  SELECT device_id, unnest(e_flip) FROM walked WHERE e_flip IS NOT NULL
  UNION ALL
  SELECT device_id, unnest(e_gap) FROM walked WHERE e_gap IS NOT NULL
), last_rows AS (
  SELECT w.*, n.soc AS last_soc FROM walked w
  JOIN (SELECT device_id, max(rn) AS rn FROM numbered GROUP BY device_id) m USING (device_id, rn)
  JOIN numbered n USING (device_id, rn)
), sessions AS MATERIALIZED (
  SELECT * FROM emitted
  UNION ALL
  SELECT device_id, CASE WHEN o_type < 0 THEN 'charge' ELSE 'discharge' END, o_line, o_ts, line_id, ts, o_soc, last_soc,
         NULL::DOUBLE, greatest(sess_hi, run_hi), least(sess_lo, run_lo), 'end_of_data'
  FROM last_rows WHERE o_open
)
