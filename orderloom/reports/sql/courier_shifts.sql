-- Time is cut at every start and end. A stretch is busy if a delivery covers it, and a long idle one ends a shift.
WITH trips AS (FROM wh_delivery WHERE delivered_at > delivery_started_at),
instants AS (
    SELECT driver_id, instant, sum(change) AS change, count(*) FILTER (change = 1) AS starts
    FROM (
        SELECT driver_id, delivery_started_at AS instant, 1 AS change FROM trips
        UNION ALL SELECT driver_id, delivered_at, -1 FROM trips
    )
    GROUP BY 1, 2
),
stretches AS (
    SELECT *, date_diff('microsecond', lag(instant) OVER own, instant) AS micros, sum(change) OVER own > change AS busy
    FROM instants
    WINDOW own AS (PARTITION BY driver_id ORDER BY instant)
)
SELECT driver_id, min(instant) AS shift_start, max(instant) AS shift_end, sum(starts)::BIGINT AS delivery_count,
    sum(micros) FILTER (busy) / 6e7 AS busy_minutes
FROM (
    SELECT *, count(*) FILTER (NOT busy AND micros > 120 * 6e7) OVER (PARTITION BY driver_id ORDER BY instant) AS shift
    FROM stretches
)
GROUP BY driver_id, shift
