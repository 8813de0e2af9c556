-- The dimension without its keys.
-- uses: expected_brackets
SELECT ev_bracket, min_ev::DECIMAL(18, 2) AS min_ev, max_ev::DECIMAL(18, 2) AS max_ev,
       bracket_order,
       ev_bracket NOT IN (SELECT ev_bracket FROM dim_ev_bracket) AS is_new
FROM expected_brackets
UNION ALL
SELECT ev_bracket, min_ev, max_ev, bracket_order, false
FROM dim_ev_bracket ANTI JOIN expected_brackets USING (ev_bracket)
