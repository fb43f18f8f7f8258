SELECT 'store_purchases' AS table_name, count(*) AS row_count FROM store_purchases
UNION ALL SELECT 'online_purchases', count(*) FROM online_purchases
UNION ALL SELECT 'purchase_details', count(*) FROM purchase_details
UNION ALL SELECT 'purchase_changes', count(*) FROM purchase_changes
UNION ALL SELECT 'store_files', count(*) FROM store_files
UNION ALL SELECT 'online_files', count(*) FROM online_files
UNION ALL SELECT 'detail_files', count(*) FROM detail_files
