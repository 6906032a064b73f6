SELECT DISTINCT category_name FROM clean WHERE category_name IS NOT NULL
