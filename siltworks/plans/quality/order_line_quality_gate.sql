SELECT DISTINCT sales_order_id, sales_order_detail_id, batch_ts,
       concat_ws(',',
           if(unit_price_discount BETWEEN 0 AND 1, NULL, 'discount'),
           if(unit_price >= 0, NULL, 'price'),
           if(product_id IN (SELECT product_id FROM bronze_product), NULL, 'product'),
           if(order_qty >= 1, NULL, 'quantity'),
           if(line_total IS NULL
              OR abs(line_total - order_qty * unit_price * (1 - unit_price_discount)) > 0.01,
              'total', NULL)) AS failed_rules
FROM bronze_order_detail
WHERE failed_rules <> ''
