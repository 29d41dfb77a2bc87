"""DuckDB reference SQL for the report queries."""

from emberline.queries.common_sql import FACT_ELIGIBLE_ROWS

_FACT_WITH_DATES = "archive_fact JOIN archive_dim_time ON incident_time_key = time_key"

INCIDENTS_PER_YEAR = f"""
    FROM {_FACT_WITH_DATES}
    SELECT year(date_day)::INT AS year, count(incident_number) AS total_incidents
    GROUP BY ALL ORDER BY 1 NULLS LAST"""

INCIDENTS_BY_SITUATION_YEAR = f"""
    FROM {_FACT_WITH_DATES}
    SELECT year(date_day)::INT AS year, primary_situation, count(incident_number) AS total_incidents
    WHERE primary_situation IS NOT NULL GROUP BY ALL ORDER BY 1 NULLS LAST, 3 DESC, 2"""

AVG_UNITS_PER_BATTALION = """
    FROM archive_fact JOIN archive_dim_battalion USING (battalion_key)
    SELECT battalion_name, avg(suppression_units) AS average_suppression_units
    GROUP BY ALL HAVING count(suppression_units) > 0 ORDER BY 2 DESC, 1 NULLS LAST"""

EXPORT_REPORTS = f"""
    SELECT 'incidents_by_situation_year' AS report,
        row_number() OVER (ORDER BY year(incidentdate), count(*) DESC, primarysituation)
            AS line_number,
        year(incidentdate)::INT AS year, primarysituation AS primary_situation,
        NULL::VARCHAR AS battalion_name, count(*) AS total_incidents,
        NULL::DOUBLE AS average_suppression_units
    FROM {FACT_ELIGIBLE_ROWS} WHERE primarysituation IS NOT NULL
    GROUP BY year(incidentdate), primarysituation
    UNION ALL
    SELECT 'incidents_per_year', row_number() OVER (ORDER BY year(incidentdate)),
        year(incidentdate)::INT, NULL, NULL, count(*), NULL
    FROM {FACT_ELIGIBLE_ROWS} GROUP BY year(incidentdate)
    UNION ALL
    SELECT 'avg_units_per_battalion',
        row_number() OVER (ORDER BY avg(suppressionunits) DESC, battalion),
        NULL, NULL, battalion, NULL, avg(suppressionunits)
    FROM {FACT_ELIGIBLE_ROWS} WHERE suppressionunits IS NOT NULL GROUP BY battalion"""
