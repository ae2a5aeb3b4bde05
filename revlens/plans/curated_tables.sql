-- Curated tables written as plain SQL CTEs (DuckDB dialect), over the landing
-- tables registered as views under their own names. Every reference query of
-- the plans package starts with this prefix and ends with one SELECT.
WITH biz_latest AS (
  SELECT * FROM biz_raw
  QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY ingested_at DESC) = 1
), business AS (
  SELECT business_id AS b_id, name, city, state, TRY_CAST(review_count AS INTEGER) AS review_count,
         categories, postal_code, latitude, longitude,
         coalesce(CASE WHEN regexp_full_match(trim(attributes.RestaurantsPriceRange2), '[+-]?[0-9]+')
                       THEN TRY_CAST(trim(attributes.RestaurantsPriceRange2) AS INTEGER) END, 0) AS pricerange,
         CAST(stars AS FLOAT) AS b_stars
  FROM biz_latest
  WHERE is_open = 1 AND state IN ('PA', 'NV', 'NC', 'IL', 'OH', 'AZ', 'WI')
    AND strpos(categories, 'Restaurant') > 0
), member_latest AS (
  SELECT * FROM member_raw
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ingested_at DESC) = 1
), users AS (
  SELECT user_id, TRY_CAST(review_count AS INTEGER) AS review_count,
         CASE WHEN regexp_full_match(substr(member_since, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(substr(member_since, 1, 10) AS DATE) END AS member_since,
         CAST(average_stars AS FLOAT) AS average_stars
  FROM member_latest
), income_rows AS (
  SELECT lower(split_part(_c2, ',', 1)) AS head,
         CASE lower(trim(substr(_c2, strpos(_c2, ',') + 1)))
           WHEN 'arizona' THEN 'az' WHEN 'pennsylvania' THEN 'pa' WHEN 'nevada' THEN 'nv'
           WHEN 'north carolina' THEN 'nc' WHEN 'ohio' THEN 'oh' WHEN 'illinois' THEN 'il'
           WHEN 'wisconsin' THEN 'wi' END AS state,
         CASE WHEN regexp_full_match(_c7, '[0-9]+') THEN TRY_CAST(_c7 AS INTEGER) END AS avg_income
  FROM county_income_raw
  WHERE _c2 IS NOT NULL AND _c2 NOT IN ('GEO.display-label', 'Geography') AND strpos(_c2, ',') > 0
), zips AS (
  SELECT zip_code, lower(state) AS state, lower(county) AS county
  FROM zip_county_raw
  WHERE lower(state) IN ('pa', 'nv', 'nc', 'il', 'oh', 'az', 'wi') AND county IS NOT NULL
), income AS (
  SELECT z.zip_code, z.state, z.county, i.avg_income
  FROM zips z JOIN income_rows i
    ON z.county = regexp_replace(i.head, ' county$', '') AND z.state = i.state
  QUALIFY row_number() OVER (PARTITION BY z.zip_code
                             ORDER BY z.county DESC, i.avg_income DESC NULLS LAST, z.state DESC) = 1
), income_first_word AS (
  SELECT z.zip_code, z.state, z.county, i.avg_income
  FROM zips z JOIN income_rows i
    ON z.county = split_part(i.head, ' ', 1) AND z.state = i.state
  QUALIFY row_number() OVER (PARTITION BY z.zip_code
                             ORDER BY i.avg_income DESC NULLS LAST, z.county DESC, z.state DESC) = 1
), review_latest AS (
  SELECT * FROM review_raw
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
), reviews AS (
  SELECT r.review_id, r.business_id, b.postal_code AS zip_code, r.user_id, r.text AS review,
         CASE WHEN r.stars BETWEEN 1 AND 5 AND r.stars = floor(r.stars)
              THEN CAST(r.stars AS INTEGER) END AS r_stars,
         CASE WHEN regexp_full_match(substr(r.date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(substr(r.date, 1, 10) AS DATE) END AS r_date
  FROM review_latest r JOIN business b ON r.business_id = b.b_id
  WHERE b.postal_code IN (SELECT zip_code FROM income)
)
