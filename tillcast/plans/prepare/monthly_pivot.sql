SELECT * FROM pair_months
