"""Spark SQL definitions of the serving views, since a catalog can only persist views as SQL.

They return the same rows as their DataFrame equivalents in ``views``. ``{database}`` is a
placeholder for the quoted name of the database in which the star schema is registered.
"""

_FACTS_SQL = """
    SELECT sub_vertical, industry_group, ev_bracket, bracket_order, calendar_year AS year,
           metric_code, metric_name, deal_count, p25, median_value, p75, source_gold_table
    FROM {database}.FactValuation
    JOIN {database}.DimIndustry USING (industry_key)
    JOIN {database}.DimMetric USING (metric_key)
    LEFT JOIN {database}.DimEVBracket USING (ev_bracket_key)
    LEFT JOIN {database}.DimYear USING (year_key)
    WHERE is_current
"""

# Pre-aggregate duplicate facts before the DimIndustry join to keep it cheap on skewed data.
_EBITDA_MEDIANS_SQL = """
    SELECT sub_vertical, industry_group, ev_bracket_key, year_key, median_value, facts, deals
    FROM (
        SELECT industry_key, ev_bracket_key, year_key, median_value,
               count(*) AS facts, sum(deal_count) AS deals
        FROM {database}.FactValuation JOIN {database}.DimMetric USING (metric_key)
        WHERE metric_code = 'ev_ebitda' AND median_value IS NOT NULL
        GROUP BY ALL
    )
    JOIN {database}.DimIndustry USING (industry_key)
    WHERE is_current
"""
_MEAN_SQL = "double(sum(median_value * facts)) / sum(facts)"

INDUSTRY_SUMMARY_SQL = f"""
    SELECT sub_vertical, industry_group, mean AS avg_median_ev_ebitda,
           low AS min_median_ev_ebitda, high AS max_median_ev_ebitda,
           high - low AS valuation_spread, deals AS total_deal_count
    FROM (
        SELECT sub_vertical, industry_group, {_MEAN_SQL} AS mean,
               min(median_value) AS low, max(median_value) AS high, sum(deals) AS deals
        FROM ({_EBITDA_MEDIANS_SQL})
        GROUP BY ALL
    )
"""

SIZE_SUMMARY_SQL = f"""
    SELECT sub_vertical, industry_group, ev_bracket, bracket_order,
           mean AS avg_median_ev_ebitda, overall AS industry_cross_bracket_avg,
           try_divide(mean - overall, overall) * 100 AS valuation_premium_pct
    FROM (
        SELECT *, avg(mean) OVER (PARTITION BY sub_vertical, industry_group) AS overall
        FROM (
            SELECT sub_vertical, industry_group, ev_bracket, bracket_order, {_MEAN_SQL} AS mean
            FROM ({_EBITDA_MEDIANS_SQL}) JOIN {{database}}.DimEVBracket USING (ev_bracket_key)
            GROUP BY ALL
        )
    )
"""

TREND_SUMMARY_SQL = f"""
    SELECT sub_vertical, industry_group, year, median_value AS median_ev_ebitda,
           if(copy = 1, prior.median_value, median_value) AS prior_year_median,
           if(copy = 1 AND prior.year = year - 1, 100, NULL)
               * try_divide(double(median_value - prior.median_value), double(prior.median_value))
               AS yoy_change_pct
    FROM (
        SELECT *, lag(struct(year, median_value))
                      OVER (PARTITION BY sub_vertical ORDER BY year, median_value) AS prior
        FROM (
            SELECT *, calendar_year AS year
            FROM ({_EBITDA_MEDIANS_SQL}) JOIN {{database}}.DimYear USING (year_key)
        )
    )
    LATERAL VIEW explode(sequence(1, facts)) AS copy
"""

RELIABILITY_SUMMARY_SQL = f"""
    SELECT * EXCEPT (bracket_order, metric_code) FROM ({_FACTS_SQL}) WHERE deal_count IS NOT NULL
"""
