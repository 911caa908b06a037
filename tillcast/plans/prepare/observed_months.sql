SELECT * FROM sparse_months
