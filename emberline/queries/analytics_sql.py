"""DuckDB reference SQL for the analytical queries, written for readability over performance."""

from emberline.analytics.summaries import IGNITION_FIELDS
from emberline.queries.common_sql import (
    ROWS_WITH_COORDINATES,
    IS_FACT_ELIGIBLE,
    FACT_ELIGIBLE_ROWS,
)

_LOSS = "coalesce(estimatedpropertyloss, 0) + coalesce(estimatedcontentsloss, 0)"
_INJURIES = "coalesce(fireinjuries, 0)::BIGINT + coalesce(civilianinjuries, 0)"
_FATALITIES = "coalesce(firefatalities, 0)::BIGINT + coalesce(civilianfatalities, 0)"
_DISPATCHES = "(FROM incident_store WHERE exposurenumber = 0 AND alarmdttm IS NOT NULL)"

INCIDENT_ROLLUP = f"""
    SELECT incidentnumber, count(*) AS exposures,
        first(incidentdate ORDER BY exposurenumber) AS incidentdate,
        first(battalion ORDER BY exposurenumber) AS battalion,
        first(supervisordistrict ORDER BY exposurenumber) AS supervisordistrict,
        first(primarysituation ORDER BY exposurenumber) AS primarysituation,
        first(suppressionunits ORDER BY exposurenumber) AS suppressionunits,
        min(alarmdttm) AS first_alarm, max(closedttm) AS last_close,
        max(numberofalarms) AS max_alarms, sum({_LOSS}) AS total_loss,
        sum({_INJURIES} + {_FATALITIES})::BIGINT AS casualties
    FROM incident_store GROUP BY incidentnumber"""

INCIDENT_CUBE = f"""
    SELECT year(incidentdate)::INT AS year, supervisordistrict AS district_name,
        battalion AS battalion_name, count(*) AS records,
        count(DISTINCT incidentnumber) AS incidents,
        coalesce(sum(suppressionunits), 0)::BIGINT AS suppression_units,
        coalesce(sum(emsunits), 0)::BIGINT AS ems_units,
        avg(suppressionunits) AS average_suppression_units
    FROM {FACT_ELIGIBLE_ROWS} GROUP BY CUBE (1, 2, 3) HAVING records > 0"""

TOP_SITUATIONS_PER_DISTRICT = f"""
    SELECT year, district_name,
        (row_number() OVER (area ORDER BY total_incidents DESC, primary_situation))::INT AS place,
        primary_situation, total_incidents,
        total_incidents / sum(total_incidents) OVER area AS share
    FROM (SELECT year(incidentdate)::INT AS year, supervisordistrict AS district_name,
              primarysituation AS primary_situation, count(*) AS total_incidents
          FROM {FACT_ELIGIBLE_ROWS} WHERE primarysituation IS NOT NULL GROUP BY ALL)
    WINDOW area AS (PARTITION BY year, district_name) QUALIFY place <= 5"""

RESPONSE_TIME_PERCENTILES = f"""
    SELECT battalion, year, len(responses) AS incidents, list_avg(responses) AS mean_seconds,
        responses[(incidents + 1) // 2] AS median_seconds,
        responses[(9 * incidents + 9) // 10] AS p90_seconds, responses[-1] AS max_seconds
    FROM (SELECT battalion, year(alarmdttm)::INT AS year,
              list_sort(list(epoch_us(arrivaldttm - alarmdttm) // 1000000)) AS responses
          FROM {_DISPATCHES} WHERE battalion IS NOT NULL AND arrivaldttm >= alarmdttm
          GROUP BY ALL)"""

LOSSES_BY_PROPERTY_USE = f"""
    SELECT propertyuse, detectorspresent, count(*) AS fires, count(loss) AS fires_with_loss,
        sum(loss) AS total_loss, avg(loss) AS mean_loss,
        sum({_INJURIES})::BIGINT AS injuries, sum({_FATALITIES})::BIGINT AS fatalities
    FROM (SELECT *, CASE WHEN coalesce(estimatedpropertyloss, estimatedcontentsloss) IS NOT NULL
              THEN {_LOSS} END AS loss
          FROM incident_store WHERE primarysituation LIKE '1%')
    GROUP BY ALL"""

_ITEMS = ", ".join(f"'{name}=' || {name}" for name in IGNITION_FIELDS)

IGNITION_PATTERNS = f"""
    WITH itemsets AS (
        SELECT list_sort(list_distinct([{_ITEMS}])) AS items, count(*) AS cases,
            count(*) / max(count(*)) OVER () AS support, max(count(*)) OVER () AS total
        FROM incident_store WHERE primarysituation LIKE '1%'
        GROUP BY CUBE ({", ".join(IGNITION_FIELDS)})
        HAVING len(items) + bit_count(grouping({", ".join(IGNITION_FIELDS)}))
            = {len(IGNITION_FIELDS)})
    SELECT itemset.items, itemset.cases, itemset.support,
        itemset.support / product(single.support) AS lift
    FROM (SELECT *, unnest(items) AS item FROM itemsets
          WHERE len(items) >= 2 AND cases >= 2 AND 100 * cases >= total) AS itemset
    JOIN itemsets AS single ON single.items = [item] GROUP BY 1, 2, 3"""

CALENDAR_GAP_FILLED = f"""
    SELECT date_day, strftime(date_day, '%Y%m%d')::INT AS time_key, year(date_day)::INT AS year,
        isoyear(date_day)::INT AS iso_year, week(date_day)::INT AS week_of_year,
        dayofweek(date_day)::INT AS day_of_week, isodow(date_day) <= 5 AS is_weekday,
        count(incidentdate) AS records, count(*) FILTER {IS_FACT_ELIGIBLE} AS fact_rows
    FROM (SELECT unnest(generate_series(min(incidentdate), max(incidentdate), INTERVAL 1 DAY))::DATE
              AS date_day FROM incident_store)
    LEFT JOIN incident_store ON incidentdate = date_day GROUP BY date_day"""

MONTHLY_TREND = f"""
    WITH counted AS (
        SELECT supervisordistrict AS district_name,
            date_trunc('month', incidentdate)::DATE AS month_start, count(*) AS records
        FROM {FACT_ELIGIBLE_ROWS} GROUP BY ALL),
    months AS (
        SELECT district_name, month_start, coalesce(records, 0) AS total_incidents
        FROM (SELECT district_name,
                  unnest(generate_series(min(counted.month_start), max(counted.month_start),
                                         INTERVAL 1 MONTH))::DATE AS month_start
              FROM counted GROUP BY district_name)
        LEFT JOIN counted USING (district_name, month_start))
    SELECT *,
        (sum(total_incidents) OVER (PARTITION BY district_name, year(month_start)
                                    ORDER BY month_start))::BIGINT AS year_to_date,
        lag(total_incidents, 12) OVER (PARTITION BY district_name ORDER BY month_start)
            AS year_before,
        (total_incidents - year_before) / nullif(year_before, 0) AS growth
    FROM months"""

DAILY_SURGES = """
    WITH days AS (
        SELECT battalion, incidentdate, count(*) AS records,
            min(incidentdate) OVER (PARTITION BY battalion) AS first_day
        FROM incident_store WHERE battalion IS NOT NULL GROUP BY battalion, incidentdate),
    judged AS (
        SELECT today.battalion, today.incidentdate, today.records,
            coalesce(sum(earlier.records), 0) AS total,
            28 * coalesce(sum(earlier.records * earlier.records), 0) - total * total AS spread
        FROM days AS today LEFT JOIN days AS earlier ON earlier.battalion = today.battalion
            AND today.incidentdate - earlier.incidentdate BETWEEN 1 AND 28
        WHERE today.incidentdate - today.first_day >= 28 GROUP BY 1, 2, 3)
    SELECT battalion, incidentdate, records,
        total / 28 AS baseline_mean, sqrt(spread) / 28 AS baseline_stddev
    FROM judged
    WHERE records >= 3 AND (28 * records - total) * abs(28 * records - total) > 9 * spread"""

UNITS_COMMITTED_AT_ALARM = f"""
    SELECT this.incidentnumber, this.battalion, this.alarmdttm,
        count(other.incidentnumber) AS open_incidents,
        coalesce(sum(other.suppressionunits), 0)::BIGINT AS units_out
    FROM {_DISPATCHES} AS this LEFT JOIN {_DISPATCHES} AS other ON other.battalion = this.battalion
        AND other.alarmdttm < this.alarmdttm AND this.alarmdttm < other.closedttm
    WHERE this.battalion IS NOT NULL GROUP BY ALL"""

REPEAT_ADDRESS_HISTORY = f"""
    SELECT this.incidentnumber, this.address, this.alarmdttm,
        max(other.alarmdttm) AS previous_alarm,
        count(*) FILTER (other.alarmdttm >= this.alarmdttm - INTERVAL 30 DAY) AS calls_30d,
        count(*) FILTER (other.alarmdttm >= this.alarmdttm - INTERVAL 365 DAY) AS calls_365d
    FROM {_DISPATCHES} AS this LEFT JOIN {_DISPATCHES} AS other
        ON other.address = this.address AND other.alarmdttm < this.alarmdttm
    WHERE this.address IS NOT NULL GROUP BY ALL"""

UNIT_TIME_BY_WEEKDAY_HOUR = f"""
    SELECT battalion, dayofweek(clock_hour)::INT AS day_of_week,
        hour(clock_hour)::INT AS hour_of_day, count(*) FILTER (clock_hour <= began) AS alarms,
        sum(suppressionunits * date_diff(
            'second', greatest(began, clock_hour), least(ended, clock_hour + INTERVAL 1 HOUR)
        ))::BIGINT AS unit_seconds
    FROM (SELECT *, unnest(range(date_trunc('hour', began), ended, INTERVAL 1 HOUR)) AS clock_hour
          FROM (SELECT battalion, suppressionunits, date_trunc('second', alarmdttm) AS began,
                    date_trunc('second', closedttm) AS ended FROM {_DISPATCHES})
          WHERE battalion IS NOT NULL AND suppressionunits > 0 AND ended > began)
    GROUP BY ALL"""

NEARBY_INCIDENTS = f"""
    WITH calls AS (
        SELECT incidentnumber, alarmdttm, radians(lon) AS lon, radians(lat) AS lat,
            row_number() OVER (ORDER BY alarmdttm, incidentnumber) AS place
        FROM {ROWS_WITH_COORDINATES} WHERE exposurenumber = 0),
    pairs AS (
        SELECT this.incidentnumber, other.incidentnumber AS other_number, other.place,
            epoch_us(this.alarmdttm - other.alarmdttm) // 1000000 AS pause,
            2 * 6371000 * asin(sqrt(least(1, pow(sin((this.lat - other.lat) / 2), 2)
                + cos(this.lat) * cos(other.lat) * pow(sin((this.lon - other.lon) / 2), 2))))
                AS metres
        FROM calls AS this JOIN calls AS other
            ON other.alarmdttm >= this.alarmdttm - INTERVAL 30 MINUTE AND other.place < this.place)
    SELECT incidentnumber, count(*) AS neighbours, arg_max(other_number, place) AS earlier_incident,
        arg_max(pause, place) AS seconds_apart, arg_max(metres, place) AS metres_apart
    FROM pairs WHERE metres <= 200 GROUP BY incidentnumber"""
