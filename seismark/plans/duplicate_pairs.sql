-- Each event with the first earlier one of another network within 2 seconds and 10 km.
WITH points AS (SELECT *, epoch_us(event_time) AS t FROM quakes WHERE abs(latitude) <= 90)
SELECT one.event_id, other.event_id AS same_as, one.t - other.t AS gap_micros,
       one.magnitude - other.magnitude AS magnitude_change
FROM points AS one, points AS other
WHERE other.t BETWEEN one.t - 2000000 AND one.t
  AND (other.t < one.t OR other.event_id < one.event_id)
  AND left(one.event_id, 2) <> left(other.event_id, 2)
  AND 2 * 6371 * asin(sqrt(least(1,
      sin(radians(one.latitude - other.latitude) / 2) ** 2
      + cos(radians(one.latitude)) * cos(radians(other.latitude))
      * sin(radians(one.longitude - other.longitude) / 2) ** 2))) <= 10
QUALIFY row_number() OVER (PARTITION BY one.event_id ORDER BY other.t, other.event_id) = 1
