-- The five size brackets.
SELECT * FROM (
    VALUES ('under_5m_ev', '<$5M', 0, 5000000, 1),
           ('5m_25m_ev', '$5M-$25M', 5000000, 25000000, 2),
           ('25m_100m_ev', '$25M-$100M', 25000000, 100000000, 3),
           ('100m_500m_ev', '$100M-$500M', 100000000, 500000000, 4),
           ('over_500m_ev', '>$500M', 500000000, NULL, 5)
) AS brackets (ev_bracket, ev_bracket_label, min_ev, max_ev, bracket_order)
