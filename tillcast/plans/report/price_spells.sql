WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY shop_id, item_id ORDER BY sale_day, row_no) AS place,
           row_number() OVER (PARTITION BY shop_id, item_id, item_price ORDER BY sale_day, row_no) AS place_at_price
    FROM history WHERE sale_day IS NOT NULL AND has_price AND units > 0
), spells AS (
    SELECT shop_id, item_id, item_price, min(place) AS first_place, min(sale_day) AS first_day, sum(units) AS units
    FROM placed GROUP BY shop_id, item_id, item_price, place - place_at_price
)
SELECT shop_id, item_id, (row_number() OVER pair)::INT AS spell_no, item_price, first_day,
       lead(first_day) OVER pair AS next_day, units
FROM spells WINDOW pair AS (PARTITION BY shop_id, item_id ORDER BY first_place)
