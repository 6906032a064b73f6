WITH m AS (
SELECT 'net_sales' AS base_metric, CASE WHEN regr_count(CAST(net_sales AS DOUBLE), CAST(net_sales AS DOUBLE)) >= 2 AND regr_sxx(CAST(net_sales AS DOUBLE), CAST(net_sales AS DOUBLE)) > 0 AND regr_syy(CAST(net_sales AS DOUBLE), CAST(net_sales AS DOUBLE)) > 0 THEN 1.0 END AS net_sales, CASE WHEN regr_count(CAST(profit AS DOUBLE), CAST(net_sales AS DOUBLE)) >= 2 AND regr_sxx(CAST(profit AS DOUBLE), CAST(net_sales AS DOUBLE)) > 0 AND regr_syy(CAST(profit AS DOUBLE), CAST(net_sales AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(profit AS DOUBLE), CAST(net_sales AS DOUBLE)) / sqrt(regr_sxx(CAST(profit AS DOUBLE), CAST(net_sales AS DOUBLE)) * regr_syy(CAST(profit AS DOUBLE), CAST(net_sales AS DOUBLE))))) END AS profit, CASE WHEN regr_count(CAST(quantity AS DOUBLE), CAST(net_sales AS DOUBLE)) >= 2 AND regr_sxx(CAST(quantity AS DOUBLE), CAST(net_sales AS DOUBLE)) > 0 AND regr_syy(CAST(quantity AS DOUBLE), CAST(net_sales AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(quantity AS DOUBLE), CAST(net_sales AS DOUBLE)) / sqrt(regr_sxx(CAST(quantity AS DOUBLE), CAST(net_sales AS DOUBLE)) * regr_syy(CAST(quantity AS DOUBLE), CAST(net_sales AS DOUBLE))))) END AS quantity, CASE WHEN regr_count(CAST(discount AS DOUBLE), CAST(net_sales AS DOUBLE)) >= 2 AND regr_sxx(CAST(discount AS DOUBLE), CAST(net_sales AS DOUBLE)) > 0 AND regr_syy(CAST(discount AS DOUBLE), CAST(net_sales AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(discount AS DOUBLE), CAST(net_sales AS DOUBLE)) / sqrt(regr_sxx(CAST(discount AS DOUBLE), CAST(net_sales AS DOUBLE)) * regr_syy(CAST(discount AS DOUBLE), CAST(net_sales AS DOUBLE))))) END AS discount, CASE WHEN regr_count(CAST(unit_price AS DOUBLE), CAST(net_sales AS DOUBLE)) >= 2 AND regr_sxx(CAST(unit_price AS DOUBLE), CAST(net_sales AS DOUBLE)) > 0 AND regr_syy(CAST(unit_price AS DOUBLE), CAST(net_sales AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(unit_price AS DOUBLE), CAST(net_sales AS DOUBLE)) / sqrt(regr_sxx(CAST(unit_price AS DOUBLE), CAST(net_sales AS DOUBLE)) * regr_syy(CAST(unit_price AS DOUBLE), CAST(net_sales AS DOUBLE))))) END AS unit_price, CASE WHEN regr_count(CAST(unit_cost AS DOUBLE), CAST(net_sales AS DOUBLE)) >= 2 AND regr_sxx(CAST(unit_cost AS DOUBLE), CAST(net_sales AS DOUBLE)) > 0 AND regr_syy(CAST(unit_cost AS DOUBLE), CAST(net_sales AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(unit_cost AS DOUBLE), CAST(net_sales AS DOUBLE)) / sqrt(regr_sxx(CAST(unit_cost AS DOUBLE), CAST(net_sales AS DOUBLE)) * regr_syy(CAST(unit_cost AS DOUBLE), CAST(net_sales AS DOUBLE))))) END AS unit_cost, CASE WHEN regr_count(CAST(delivery_duration AS DOUBLE), CAST(net_sales AS DOUBLE)) >= 2 AND regr_sxx(CAST(delivery_duration AS DOUBLE), CAST(net_sales AS DOUBLE)) > 0 AND regr_syy(CAST(delivery_duration AS DOUBLE), CAST(net_sales AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(delivery_duration AS DOUBLE), CAST(net_sales AS DOUBLE)) / sqrt(regr_sxx(CAST(delivery_duration AS DOUBLE), CAST(net_sales AS DOUBLE)) * regr_syy(CAST(delivery_duration AS DOUBLE), CAST(net_sales AS DOUBLE))))) END AS delivery_duration FROM filt
UNION ALL
SELECT 'profit' AS base_metric, CASE WHEN regr_count(CAST(net_sales AS DOUBLE), CAST(profit AS DOUBLE)) >= 2 AND regr_sxx(CAST(net_sales AS DOUBLE), CAST(profit AS DOUBLE)) > 0 AND regr_syy(CAST(net_sales AS DOUBLE), CAST(profit AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(net_sales AS DOUBLE), CAST(profit AS DOUBLE)) / sqrt(regr_sxx(CAST(net_sales AS DOUBLE), CAST(profit AS DOUBLE)) * regr_syy(CAST(net_sales AS DOUBLE), CAST(profit AS DOUBLE))))) END AS net_sales, CASE WHEN regr_count(CAST(profit AS DOUBLE), CAST(profit AS DOUBLE)) >= 2 AND regr_sxx(CAST(profit AS DOUBLE), CAST(profit AS DOUBLE)) > 0 AND regr_syy(CAST(profit AS DOUBLE), CAST(profit AS DOUBLE)) > 0 THEN 1.0 END AS profit, CASE WHEN regr_count(CAST(quantity AS DOUBLE), CAST(profit AS DOUBLE)) >= 2 AND regr_sxx(CAST(quantity AS DOUBLE), CAST(profit AS DOUBLE)) > 0 AND regr_syy(CAST(quantity AS DOUBLE), CAST(profit AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(quantity AS DOUBLE), CAST(profit AS DOUBLE)) / sqrt(regr_sxx(CAST(quantity AS DOUBLE), CAST(profit AS DOUBLE)) * regr_syy(CAST(quantity AS DOUBLE), CAST(profit AS DOUBLE))))) END AS quantity, CASE WHEN regr_count(CAST(discount AS DOUBLE), CAST(profit AS DOUBLE)) >= 2 AND regr_sxx(CAST(discount AS DOUBLE), CAST(profit AS DOUBLE)) > 0 AND regr_syy(CAST(discount AS DOUBLE), CAST(profit AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(discount AS DOUBLE), CAST(profit AS DOUBLE)) / sqrt(regr_sxx(CAST(discount AS DOUBLE), CAST(profit AS DOUBLE)) * regr_syy(CAST(discount AS DOUBLE), CAST(profit AS DOUBLE))))) END AS discount, CASE WHEN regr_count(CAST(unit_price AS DOUBLE), CAST(profit AS DOUBLE)) >= 2 AND regr_sxx(CAST(unit_price AS DOUBLE), CAST(profit AS DOUBLE)) > 0 AND regr_syy(CAST(unit_price AS DOUBLE), CAST(profit AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(unit_price AS DOUBLE), CAST(profit AS DOUBLE)) / sqrt(regr_sxx(CAST(unit_price AS DOUBLE), CAST(profit AS DOUBLE)) * regr_syy(CAST(unit_price AS DOUBLE), CAST(profit AS DOUBLE))))) END AS unit_price, CASE WHEN regr_count(CAST(unit_cost AS DOUBLE), CAST(profit AS DOUBLE)) >= 2 AND regr_sxx(CAST(unit_cost AS DOUBLE), CAST(profit AS DOUBLE)) > 0 AND regr_syy(CAST(unit_cost AS DOUBLE), CAST(profit AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(unit_cost AS DOUBLE), CAST(profit AS DOUBLE)) / sqrt(regr_sxx(CAST(unit_cost AS DOUBLE), CAST(profit AS DOUBLE)) * regr_syy(CAST(unit_cost AS DOUBLE), CAST(profit AS DOUBLE))))) END AS unit_cost, CASE WHEN regr_count(CAST(delivery_duration AS DOUBLE), CAST(profit AS DOUBLE)) >= 2 AND regr_sxx(CAST(delivery_duration AS DOUBLE), CAST(profit AS DOUBLE)) > 0 AND regr_syy(CAST(delivery_duration AS DOUBLE), CAST(profit AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(delivery_duration AS DOUBLE), CAST(profit AS DOUBLE)) / sqrt(regr_sxx(CAST(delivery_duration AS DOUBLE), CAST(profit AS DOUBLE)) * regr_syy(CAST(delivery_duration AS DOUBLE), CAST(profit AS DOUBLE))))) END AS delivery_duration FROM filt
UNION ALL
SELECT 'quantity' AS base_metric, CASE WHEN regr_count(CAST(net_sales AS DOUBLE), CAST(quantity AS DOUBLE)) >= 2 AND regr_sxx(CAST(net_sales AS DOUBLE), CAST(quantity AS DOUBLE)) > 0 AND regr_syy(CAST(net_sales AS DOUBLE), CAST(quantity AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(net_sales AS DOUBLE), CAST(quantity AS DOUBLE)) / sqrt(regr_sxx(CAST(net_sales AS DOUBLE), CAST(quantity AS DOUBLE)) * regr_syy(CAST(net_sales AS DOUBLE), CAST(quantity AS DOUBLE))))) END AS net_sales, CASE WHEN regr_count(CAST(profit AS DOUBLE), CAST(quantity AS DOUBLE)) >= 2 AND regr_sxx(CAST(profit AS DOUBLE), CAST(quantity AS DOUBLE)) > 0 AND regr_syy(CAST(profit AS DOUBLE), CAST(quantity AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(profit AS DOUBLE), CAST(quantity AS DOUBLE)) / sqrt(regr_sxx(CAST(profit AS DOUBLE), CAST(quantity AS DOUBLE)) * regr_syy(CAST(profit AS DOUBLE), CAST(quantity AS DOUBLE))))) END AS profit, CASE WHEN regr_count(CAST(quantity AS DOUBLE), CAST(quantity AS DOUBLE)) >= 2 AND regr_sxx(CAST(quantity AS DOUBLE), CAST(quantity AS DOUBLE)) > 0 AND regr_syy(CAST(quantity AS DOUBLE), CAST(quantity AS DOUBLE)) > 0 THEN 1.0 END AS quantity, CASE WHEN regr_count(CAST(discount AS DOUBLE), CAST(quantity AS DOUBLE)) >= 2 AND regr_sxx(CAST(discount AS DOUBLE), CAST(quantity AS DOUBLE)) > 0 AND regr_syy(CAST(discount AS DOUBLE), CAST(quantity AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(discount AS DOUBLE), CAST(quantity AS DOUBLE)) / sqrt(regr_sxx(CAST(discount AS DOUBLE), CAST(quantity AS DOUBLE)) * regr_syy(CAST(discount AS DOUBLE), CAST(quantity AS DOUBLE))))) END AS discount, CASE WHEN regr_count(CAST(unit_price AS DOUBLE), CAST(quantity AS DOUBLE)) >= 2 AND regr_sxx(CAST(unit_price AS DOUBLE), CAST(quantity AS DOUBLE)) > 0 AND regr_syy(CAST(unit_price AS DOUBLE), CAST(quantity AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(unit_price AS DOUBLE), CAST(quantity AS DOUBLE)) / sqrt(regr_sxx(CAST(unit_price AS DOUBLE), CAST(quantity AS DOUBLE)) * regr_syy(CAST(unit_price AS DOUBLE), CAST(quantity AS DOUBLE))))) END AS unit_price, CASE WHEN regr_count(CAST(unit_cost AS DOUBLE), CAST(quantity AS DOUBLE)) >= 2 AND regr_sxx(CAST(unit_cost AS DOUBLE), CAST(quantity AS DOUBLE)) > 0 AND regr_syy(CAST(unit_cost AS DOUBLE), CAST(quantity AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(unit_cost AS DOUBLE), CAST(quantity AS DOUBLE)) / sqrt(regr_sxx(CAST(unit_cost AS DOUBLE), CAST(quantity AS DOUBLE)) * regr_syy(CAST(unit_cost AS DOUBLE), CAST(quantity AS DOUBLE))))) END AS unit_cost, CASE WHEN regr_count(CAST(delivery_duration AS DOUBLE), CAST(quantity AS DOUBLE)) >= 2 AND regr_sxx(CAST(delivery_duration AS DOUBLE), CAST(quantity AS DOUBLE)) > 0 AND regr_syy(CAST(delivery_duration AS DOUBLE), CAST(quantity AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(delivery_duration AS DOUBLE), CAST(quantity AS DOUBLE)) / sqrt(regr_sxx(CAST(delivery_duration AS DOUBLE), CAST(quantity AS DOUBLE)) * regr_syy(CAST(delivery_duration AS DOUBLE), CAST(quantity AS DOUBLE))))) END AS delivery_duration FROM filt
UNION ALL
SELECT 'discount' AS base_metric, CASE WHEN regr_count(CAST(net_sales AS DOUBLE), CAST(discount AS DOUBLE)) >= 2 AND regr_sxx(CAST(net_sales AS DOUBLE), CAST(discount AS DOUBLE)) > 0 AND regr_syy(CAST(net_sales AS DOUBLE), CAST(discount AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(net_sales AS DOUBLE), CAST(discount AS DOUBLE)) / sqrt(regr_sxx(CAST(net_sales AS DOUBLE), CAST(discount AS DOUBLE)) * regr_syy(CAST(net_sales AS DOUBLE), CAST(discount AS DOUBLE))))) END AS net_sales, CASE WHEN regr_count(CAST(profit AS DOUBLE), CAST(discount AS DOUBLE)) >= 2 AND regr_sxx(CAST(profit AS DOUBLE), CAST(discount AS DOUBLE)) > 0 AND regr_syy(CAST(profit AS DOUBLE), CAST(discount AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(profit AS DOUBLE), CAST(discount AS DOUBLE)) / sqrt(regr_sxx(CAST(profit AS DOUBLE), CAST(discount AS DOUBLE)) * regr_syy(CAST(profit AS DOUBLE), CAST(discount AS DOUBLE))))) END AS profit, CASE WHEN regr_count(CAST(quantity AS DOUBLE), CAST(discount AS DOUBLE)) >= 2 AND regr_sxx(CAST(quantity AS DOUBLE), CAST(discount AS DOUBLE)) > 0 AND regr_syy(CAST(quantity AS DOUBLE), CAST(discount AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(quantity AS DOUBLE), CAST(discount AS DOUBLE)) / sqrt(regr_sxx(CAST(quantity AS DOUBLE), CAST(discount AS DOUBLE)) * regr_syy(CAST(quantity AS DOUBLE), CAST(discount AS DOUBLE))))) END AS quantity, CASE WHEN regr_count(CAST(discount AS DOUBLE), CAST(discount AS DOUBLE)) >= 2 AND regr_sxx(CAST(discount AS DOUBLE), CAST(discount AS DOUBLE)) > 0 AND regr_syy(CAST(discount AS DOUBLE), CAST(discount AS DOUBLE)) > 0 THEN 1.0 END AS discount, CASE WHEN regr_count(CAST(unit_price AS DOUBLE), CAST(discount AS DOUBLE)) >= 2 AND regr_sxx(CAST(unit_price AS DOUBLE), CAST(discount AS DOUBLE)) > 0 AND regr_syy(CAST(unit_price AS DOUBLE), CAST(discount AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(unit_price AS DOUBLE), CAST(discount AS DOUBLE)) / sqrt(regr_sxx(CAST(unit_price AS DOUBLE), CAST(discount AS DOUBLE)) * regr_syy(CAST(unit_price AS DOUBLE), CAST(discount AS DOUBLE))))) END AS unit_price, CASE WHEN regr_count(CAST(unit_cost AS DOUBLE), CAST(discount AS DOUBLE)) >= 2 AND regr_sxx(CAST(unit_cost AS DOUBLE), CAST(discount AS DOUBLE)) > 0 AND regr_syy(CAST(unit_cost AS DOUBLE), CAST(discount AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(unit_cost AS DOUBLE), CAST(discount AS DOUBLE)) / sqrt(regr_sxx(CAST(unit_cost AS DOUBLE), CAST(discount AS DOUBLE)) * regr_syy(CAST(unit_cost AS DOUBLE), CAST(discount AS DOUBLE))))) END AS unit_cost, CASE WHEN regr_count(CAST(delivery_duration AS DOUBLE), CAST(discount AS DOUBLE)) >= 2 AND regr_sxx(CAST(delivery_duration AS DOUBLE), CAST(discount AS DOUBLE)) > 0 AND regr_syy(CAST(delivery_duration AS DOUBLE), CAST(discount AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(delivery_duration AS DOUBLE), CAST(discount AS DOUBLE)) / sqrt(regr_sxx(CAST(delivery_duration AS DOUBLE), CAST(discount AS DOUBLE)) * regr_syy(CAST(delivery_duration AS DOUBLE), CAST(discount AS DOUBLE))))) END AS delivery_duration FROM filt
UNION ALL
SELECT 'unit_price' AS base_metric, CASE WHEN regr_count(CAST(net_sales AS DOUBLE), CAST(unit_price AS DOUBLE)) >= 2 AND regr_sxx(CAST(net_sales AS DOUBLE), CAST(unit_price AS DOUBLE)) > 0 AND regr_syy(CAST(net_sales AS DOUBLE), CAST(unit_price AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(net_sales AS DOUBLE), CAST(unit_price AS DOUBLE)) / sqrt(regr_sxx(CAST(net_sales AS DOUBLE), CAST(unit_price AS DOUBLE)) * regr_syy(CAST(net_sales AS DOUBLE), CAST(unit_price AS DOUBLE))))) END AS net_sales, CASE WHEN regr_count(CAST(profit AS DOUBLE), CAST(unit_price AS DOUBLE)) >= 2 AND regr_sxx(CAST(profit AS DOUBLE), CAST(unit_price AS DOUBLE)) > 0 AND regr_syy(CAST(profit AS DOUBLE), CAST(unit_price AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(profit AS DOUBLE), CAST(unit_price AS DOUBLE)) / sqrt(regr_sxx(CAST(profit AS DOUBLE), CAST(unit_price AS DOUBLE)) * regr_syy(CAST(profit AS DOUBLE), CAST(unit_price AS DOUBLE))))) END AS profit, CASE WHEN regr_count(CAST(quantity AS DOUBLE), CAST(unit_price AS DOUBLE)) >= 2 AND regr_sxx(CAST(quantity AS DOUBLE), CAST(unit_price AS DOUBLE)) > 0 AND regr_syy(CAST(quantity AS DOUBLE), CAST(unit_price AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(quantity AS DOUBLE), CAST(unit_price AS DOUBLE)) / sqrt(regr_sxx(CAST(quantity AS DOUBLE), CAST(unit_price AS DOUBLE)) * regr_syy(CAST(quantity AS DOUBLE), CAST(unit_price AS DOUBLE))))) END AS quantity, CASE WHEN regr_count(CAST(discount AS DOUBLE), CAST(unit_price AS DOUBLE)) >= 2 AND regr_sxx(CAST(discount AS DOUBLE), CAST(unit_price AS DOUBLE)) > 0 AND regr_syy(CAST(discount AS DOUBLE), CAST(unit_price AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(discount AS DOUBLE), CAST(unit_price AS DOUBLE)) / sqrt(regr_sxx(CAST(discount AS DOUBLE), CAST(unit_price AS DOUBLE)) * regr_syy(CAST(discount AS DOUBLE), CAST(unit_price AS DOUBLE))))) END AS discount, CASE WHEN regr_count(CAST(unit_price AS DOUBLE), CAST(unit_price AS DOUBLE)) >= 2 AND regr_sxx(CAST(unit_price AS DOUBLE), CAST(unit_price AS DOUBLE)) > 0 AND regr_syy(CAST(unit_price AS DOUBLE), CAST(unit_price AS DOUBLE)) > 0 THEN 1.0 END AS unit_price, CASE WHEN regr_count(CAST(unit_cost AS DOUBLE), CAST(unit_price AS DOUBLE)) >= 2 AND regr_sxx(CAST(unit_cost AS DOUBLE), CAST(unit_price AS DOUBLE)) > 0 AND regr_syy(CAST(unit_cost AS DOUBLE), CAST(unit_price AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(unit_cost AS DOUBLE), CAST(unit_price AS DOUBLE)) / sqrt(regr_sxx(CAST(unit_cost AS DOUBLE), CAST(unit_price AS DOUBLE)) * regr_syy(CAST(unit_cost AS DOUBLE), CAST(unit_price AS DOUBLE))))) END AS unit_cost, CASE WHEN regr_count(CAST(delivery_duration AS DOUBLE), CAST(unit_price AS DOUBLE)) >= 2 AND regr_sxx(CAST(delivery_duration AS DOUBLE), CAST(unit_price AS DOUBLE)) > 0 AND regr_syy(CAST(delivery_duration AS DOUBLE), CAST(unit_price AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(delivery_duration AS DOUBLE), CAST(unit_price AS DOUBLE)) / sqrt(regr_sxx(CAST(delivery_duration AS DOUBLE), CAST(unit_price AS DOUBLE)) * regr_syy(CAST(delivery_duration AS DOUBLE), CAST(unit_price AS DOUBLE))))) END AS delivery_duration FROM filt
UNION ALL
SELECT 'unit_cost' AS base_metric, CASE WHEN regr_count(CAST(net_sales AS DOUBLE), CAST(unit_cost AS DOUBLE)) >= 2 AND regr_sxx(CAST(net_sales AS DOUBLE), CAST(unit_cost AS DOUBLE)) > 0 AND regr_syy(CAST(net_sales AS DOUBLE), CAST(unit_cost AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(net_sales AS DOUBLE), CAST(unit_cost AS DOUBLE)) / sqrt(regr_sxx(CAST(net_sales AS DOUBLE), CAST(unit_cost AS DOUBLE)) * regr_syy(CAST(net_sales AS DOUBLE), CAST(unit_cost AS DOUBLE))))) END AS net_sales, CASE WHEN regr_count(CAST(profit AS DOUBLE), CAST(unit_cost AS DOUBLE)) >= 2 AND regr_sxx(CAST(profit AS DOUBLE), CAST(unit_cost AS DOUBLE)) > 0 AND regr_syy(CAST(profit AS DOUBLE), CAST(unit_cost AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(profit AS DOUBLE), CAST(unit_cost AS DOUBLE)) / sqrt(regr_sxx(CAST(profit AS DOUBLE), CAST(unit_cost AS DOUBLE)) * regr_syy(CAST(profit AS DOUBLE), CAST(unit_cost AS DOUBLE))))) END AS profit, CASE WHEN regr_count(CAST(quantity AS DOUBLE), CAST(unit_cost AS DOUBLE)) >= 2 AND regr_sxx(CAST(quantity AS DOUBLE), CAST(unit_cost AS DOUBLE)) > 0 AND regr_syy(CAST(quantity AS DOUBLE), CAST(unit_cost AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(quantity AS DOUBLE), CAST(unit_cost AS DOUBLE)) / sqrt(regr_sxx(CAST(quantity AS DOUBLE), CAST(unit_cost AS DOUBLE)) * regr_syy(CAST(quantity AS DOUBLE), CAST(unit_cost AS DOUBLE))))) END AS quantity, CASE WHEN regr_count(CAST(discount AS DOUBLE), CAST(unit_cost AS DOUBLE)) >= 2 AND regr_sxx(CAST(discount AS DOUBLE), CAST(unit_cost AS DOUBLE)) > 0 AND regr_syy(CAST(discount AS DOUBLE), CAST(unit_cost AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(discount AS DOUBLE), CAST(unit_cost AS DOUBLE)) / sqrt(regr_sxx(CAST(discount AS DOUBLE), CAST(unit_cost AS DOUBLE)) * regr_syy(CAST(discount AS DOUBLE), CAST(unit_cost AS DOUBLE))))) END AS discount, CASE WHEN regr_count(CAST(unit_price AS DOUBLE), CAST(unit_cost AS DOUBLE)) >= 2 AND regr_sxx(CAST(unit_price AS DOUBLE), CAST(unit_cost AS DOUBLE)) > 0 AND regr_syy(CAST(unit_price AS DOUBLE), CAST(unit_cost AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(unit_price AS DOUBLE), CAST(unit_cost AS DOUBLE)) / sqrt(regr_sxx(CAST(unit_price AS DOUBLE), CAST(unit_cost AS DOUBLE)) * regr_syy(CAST(unit_price AS DOUBLE), CAST(unit_cost AS DOUBLE))))) END AS unit_price, CASE WHEN regr_count(CAST(unit_cost AS DOUBLE), CAST(unit_cost AS DOUBLE)) >= 2 AND regr_sxx(CAST(unit_cost AS DOUBLE), CAST(unit_cost AS DOUBLE)) > 0 AND regr_syy(CAST(unit_cost AS DOUBLE), CAST(unit_cost AS DOUBLE)) > 0 THEN 1.0 END AS unit_cost, CASE WHEN regr_count(CAST(delivery_duration AS DOUBLE), CAST(unit_cost AS DOUBLE)) >= 2 AND regr_sxx(CAST(delivery_duration AS DOUBLE), CAST(unit_cost AS DOUBLE)) > 0 AND regr_syy(CAST(delivery_duration AS DOUBLE), CAST(unit_cost AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(delivery_duration AS DOUBLE), CAST(unit_cost AS DOUBLE)) / sqrt(regr_sxx(CAST(delivery_duration AS DOUBLE), CAST(unit_cost AS DOUBLE)) * regr_syy(CAST(delivery_duration AS DOUBLE), CAST(unit_cost AS DOUBLE))))) END AS delivery_duration FROM filt
UNION ALL
SELECT 'delivery_duration' AS base_metric, CASE WHEN regr_count(CAST(net_sales AS DOUBLE), CAST(delivery_duration AS DOUBLE)) >= 2 AND regr_sxx(CAST(net_sales AS DOUBLE), CAST(delivery_duration AS DOUBLE)) > 0 AND regr_syy(CAST(net_sales AS DOUBLE), CAST(delivery_duration AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(net_sales AS DOUBLE), CAST(delivery_duration AS DOUBLE)) / sqrt(regr_sxx(CAST(net_sales AS DOUBLE), CAST(delivery_duration AS DOUBLE)) * regr_syy(CAST(net_sales AS DOUBLE), CAST(delivery_duration AS DOUBLE))))) END AS net_sales, CASE WHEN regr_count(CAST(profit AS DOUBLE), CAST(delivery_duration AS DOUBLE)) >= 2 AND regr_sxx(CAST(profit AS DOUBLE), CAST(delivery_duration AS DOUBLE)) > 0 AND regr_syy(CAST(profit AS DOUBLE), CAST(delivery_duration AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(profit AS DOUBLE), CAST(delivery_duration AS DOUBLE)) / sqrt(regr_sxx(CAST(profit AS DOUBLE), CAST(delivery_duration AS DOUBLE)) * regr_syy(CAST(profit AS DOUBLE), CAST(delivery_duration AS DOUBLE))))) END AS profit, CASE WHEN regr_count(CAST(quantity AS DOUBLE), CAST(delivery_duration AS DOUBLE)) >= 2 AND regr_sxx(CAST(quantity AS DOUBLE), CAST(delivery_duration AS DOUBLE)) > 0 AND regr_syy(CAST(quantity AS DOUBLE), CAST(delivery_duration AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(quantity AS DOUBLE), CAST(delivery_duration AS DOUBLE)) / sqrt(regr_sxx(CAST(quantity AS DOUBLE), CAST(delivery_duration AS DOUBLE)) * regr_syy(CAST(quantity AS DOUBLE), CAST(delivery_duration AS DOUBLE))))) END AS quantity, CASE WHEN regr_count(CAST(discount AS DOUBLE), CAST(delivery_duration AS DOUBLE)) >= 2 AND regr_sxx(CAST(discount AS DOUBLE), CAST(delivery_duration AS DOUBLE)) > 0 AND regr_syy(CAST(discount AS DOUBLE), CAST(delivery_duration AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(discount AS DOUBLE), CAST(delivery_duration AS DOUBLE)) / sqrt(regr_sxx(CAST(discount AS DOUBLE), CAST(delivery_duration AS DOUBLE)) * regr_syy(CAST(discount AS DOUBLE), CAST(delivery_duration AS DOUBLE))))) END AS discount, CASE WHEN regr_count(CAST(unit_price AS DOUBLE), CAST(delivery_duration AS DOUBLE)) >= 2 AND regr_sxx(CAST(unit_price AS DOUBLE), CAST(delivery_duration AS DOUBLE)) > 0 AND regr_syy(CAST(unit_price AS DOUBLE), CAST(delivery_duration AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(unit_price AS DOUBLE), CAST(delivery_duration AS DOUBLE)) / sqrt(regr_sxx(CAST(unit_price AS DOUBLE), CAST(delivery_duration AS DOUBLE)) * regr_syy(CAST(unit_price AS DOUBLE), CAST(delivery_duration AS DOUBLE))))) END AS unit_price, CASE WHEN regr_count(CAST(unit_cost AS DOUBLE), CAST(delivery_duration AS DOUBLE)) >= 2 AND regr_sxx(CAST(unit_cost AS DOUBLE), CAST(delivery_duration AS DOUBLE)) > 0 AND regr_syy(CAST(unit_cost AS DOUBLE), CAST(delivery_duration AS DOUBLE)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(CAST(unit_cost AS DOUBLE), CAST(delivery_duration AS DOUBLE)) / sqrt(regr_sxx(CAST(unit_cost AS DOUBLE), CAST(delivery_duration AS DOUBLE)) * regr_syy(CAST(unit_cost AS DOUBLE), CAST(delivery_duration AS DOUBLE))))) END AS unit_cost, CASE WHEN regr_count(CAST(delivery_duration AS DOUBLE), CAST(delivery_duration AS DOUBLE)) >= 2 AND regr_sxx(CAST(delivery_duration AS DOUBLE), CAST(delivery_duration AS DOUBLE)) > 0 AND regr_syy(CAST(delivery_duration AS DOUBLE), CAST(delivery_duration AS DOUBLE)) > 0 THEN 1.0 END AS delivery_duration FROM filt
)
SELECT base_metric, 'net_sales' AS metric, net_sales AS correlation FROM m
UNION ALL
SELECT base_metric, 'profit' AS metric, profit AS correlation FROM m
UNION ALL
SELECT base_metric, 'quantity' AS metric, quantity AS correlation FROM m
UNION ALL
SELECT base_metric, 'discount' AS metric, discount AS correlation FROM m
UNION ALL
SELECT base_metric, 'unit_price' AS metric, unit_price AS correlation FROM m
UNION ALL
SELECT base_metric, 'unit_cost' AS metric, unit_cost AS correlation FROM m
UNION ALL
SELECT base_metric, 'delivery_duration' AS metric, delivery_duration AS correlation FROM m
