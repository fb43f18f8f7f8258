SELECT DISTINCT * FROM purchase_details
