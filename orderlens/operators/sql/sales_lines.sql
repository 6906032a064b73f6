SELECT * FROM sales_lines
