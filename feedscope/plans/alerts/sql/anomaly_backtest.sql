SELECT metric, ts, value, down, up, deviation_pct, jump, fired FROM (${all_verdicts})
