SELECT coded_attributes.*,
       item_cnt_month_1 AS lag_33, item_cnt_month_2 AS lag_32, item_cnt_month_3 AS lag_31, item_cnt_month_4 AS lag_30,
       item_cnt_month_5 AS lag_29, item_cnt_month_6 AS lag_28, item_cnt_month_7 AS lag_27, item_cnt_month_8 AS lag_26,
       item_cnt_month_9 AS lag_25, item_cnt_month_10 AS lag_24, item_cnt_month_11 AS lag_23,
       item_cnt_month_12 AS lag_22, item_cnt_month_13 AS lag_21, item_cnt_month_14 AS lag_20,
       item_cnt_month_15 AS lag_19, item_cnt_month_16 AS lag_18, item_cnt_month_17 AS lag_17,
       item_cnt_month_18 AS lag_16, item_cnt_month_19 AS lag_15, item_cnt_month_20 AS lag_14,
       item_cnt_month_21 AS lag_13, item_cnt_month_22 AS lag_12, item_cnt_month_23 AS lag_11,
       item_cnt_month_24 AS lag_10, item_cnt_month_25 AS lag_9, item_cnt_month_26 AS lag_8, item_cnt_month_27 AS lag_7,
       item_cnt_month_28 AS lag_6, item_cnt_month_29 AS lag_5, item_cnt_month_30 AS lag_4, item_cnt_month_31 AS lag_3,
       item_cnt_month_32 AS lag_2, item_cnt_month_33 AS lag_1
FROM coded_attributes JOIN clipped_months USING (shop_id, item_id)
