WITH totals AS (
    PIVOT all_sales ON date_block_num IN (
        1 AS lag_33, 2 AS lag_32, 3 AS lag_31, 4 AS lag_30, 5 AS lag_29, 6 AS lag_28, 7 AS lag_27, 8 AS lag_26,
        9 AS lag_25, 10 AS lag_24, 11 AS lag_23, 12 AS lag_22, 13 AS lag_21, 14 AS lag_20, 15 AS lag_19, 16 AS lag_18,
        17 AS lag_17, 18 AS lag_16, 19 AS lag_15, 20 AS lag_14, 21 AS lag_13, 22 AS lag_12, 23 AS lag_11, 24 AS lag_10,
        25 AS lag_9, 26 AS lag_8, 27 AS lag_7, 28 AS lag_6, 29 AS lag_5, 30 AS lag_4, 31 AS lag_3, 32 AS lag_2,
        33 AS lag_1, 34 AS label
    ) USING sum(units) GROUP BY shop_id, item_id
)
SELECT shop_id, item_id, levels.mean_3 IS NULL AS is_new,
       least(greatest(coalesce(COLUMNS('^(lag_.*|label)$'), 0), 0), 20)
FROM totals LEFT JOIN levels USING (shop_id, item_id)
