SELECT * FROM clipped_months
